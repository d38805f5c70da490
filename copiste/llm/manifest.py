"""A Merkle manifest of a table: one digest for all rows, a proof for each, and versions with one row changed.

Rows form one tree per part (such as a source), and the roots of the parts form another. Every
``ARITY`` neighbouring nodes have a common parent. The trees are cut into aligned blocks of
``BLOCK`` neighbouring nodes, which different tasks build; the tops of the blocks are the nodes of
the next round, so no task ever holds a whole tree.

Nodes are never altered. Changing a leaf makes a version: new copies of the leaf's ancestors in its
block, which share all other nodes with the original, and from there new ancestors in the rounds above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.words import TEXT_BATCHES
from copiste.session import join_per_file, land

ARITY = 3
BLOCK_LEVELS = 6
BLOCK = ARITY**BLOCK_LEVELS

Node = tuple[str, tuple]


def row_digest(*columns: str | Column) -> Column:
    """Hexadecimal SHA-256 of the values in order, each with its length in bytes, so that none runs into the next."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: int) -> int:
    """Rounds of parents until one node is left, within one block."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _build(digests: list[str], levels: int) -> Node:
    nodes: list[Node] = [(d, ()) for d in digests]
    for _ in range(levels):
        runs = [tuple(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        nodes = [(_hash(*[n[0] for n in run]), run) for run in runs]
    return nodes[0]


def _with_leaf(node: Node, at: int, levels: int, leaf: str) -> Node:
    """The tree with another leaf at ``at``: new ancestors, everything else shared with ``node``."""
    if levels == 0:
        return leaf, ()
    child, below = divmod(at, ARITY ** (levels - 1))
    children = node[1]
    children = (*children[:child], _with_leaf(children[child], below, levels - 1, leaf), *children[child + 1 :])
    return _hash(*[n[0] for n in children]), children


def _way_up(node: Node, at: int, levels: int) -> tuple[list[str], list[tuple[str, str]]]:
    """From the leaf at ``at`` to ``node``: the ancestors, and the siblings before and after each step."""
    ancestors, siblings = [], []
    for level in range(levels - 1, -1, -1):
        child, at = divmod(at, ARITY**level)
        digests = [n[0] for n in node[1]]
        ancestors.append(node[0])
        siblings.append(("".join(digests[:child]), "".join(digests[child + 1 :])))
        node = node[1][child]
    return ancestors[::-1], siblings[::-1]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_build(nodes, _levels(n)) for nodes, n in zip(batch["digests"].to_pylist(), batch["n"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], pa.array([t[0] for t in tops], pa.string())], names=["tree", "at", "digest"]
        )


_ABOVE = "array<struct<before:string,after:string>>"
_SIBLINGS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _ways_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tree, at, above) for every node of the blocks, ``above`` being all siblings up to the top of the tree."""
    for batch in batches:
        for b in batch.to_pylist():
            levels = _levels(b["n"])
            top = _build(b["digests"], levels)
            rest = [(s["before"], s["after"]) for s in b["above"]]
            ways = [_way_up(top, i, levels)[1] + rest for i in range(len(b["digests"]))]
            above = [[{"before": x, "after": y} for x, y in way] for way in ways]
            at = range(b["block"] * BLOCK, b["block"] * BLOCK + len(above))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["tree"]] * len(above), pa.int64()), pa.array(at, pa.int64()), pa.array(above, _SIBLINGS)],
                names=["tree", "at", "above"],
            )


def _versions(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Proof and version of every leaf of the blocks."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, b in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                levels = _levels(b["n"])
                top = _build(b["digests"], levels)
                rest = [(s["before"], s["after"]) for s in b["above"]]
                proofs, roots, copies = [], [], []
                for i, (leaf, changed) in enumerate(zip(b["digests"], b["changed"])):
                    siblings = _way_up(top, i, levels)[1] + rest
                    version = _with_leaf(top, i, levels, changed or leaf)
                    copied = _way_up(version, i, levels)[0]
                    digest = version[0]
                    for before, after in rest:
                        digest = _hash(before, digest, after)
                        copied.append(digest)
                    proofs.append(_hash(*[x for pair in siblings for x in pair]))
                    roots.append(digest)
                    copies.append(copied if changed else None)
                columns = [
                    batch["ids"][row].values,
                    pa.array([b["tree"]] * len(proofs), pa.int64()),
                    pa.array(b["digests"], pa.string()),
                    pa.array(proofs, pa.string()),
                    pa.array(roots, pa.string()),
                    pa.array(copies, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return make


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with their place (from 0) in the given order, without sorting them in one task."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = land(ordered.withColumn("_id", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("_id", 33)
    tasks = ordered.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))  # one row per partition
    before = tasks.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    placed = ordered.withColumn("_task", task).join(F.broadcast(before), "_task")
    number = F.col("_before") + F.col("_id") - F.shiftleft("_task", 33)
    return placed.withColumn(name, number).select(*rows.columns, name)


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """Nodes (tree, at, digest, n) gathered by block; n is the number of nodes of the tree in this round."""
    held = F.array_sort(F.collect_list(F.struct("at", "digest", *more)))
    gathered = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.max("n").alias("n"), held.alias("held"))
    lists = [F.transform("held", lambda x: x[c]).alias(name) for c, name in zip(("digest", *more), ("digests", "ids", "changed"))]
    return gathered.select("tree", "block", "n", *lists)


def _rounds(blocks: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, from the lowest up, and the top of each tree (tree, at, digest)."""
    rounds = [land(blocks, "manifest-blocks")]
    while True:
        blocks = rounds[-1]
        tops = blocks.select("tree", "block", "n", "digests").mapInArrow(_tops, "tree bigint, at bigint, digest string")
        tops = land(tops, "manifest-tops", TEXT_BATCHES)
        if blocks.filter(F.col("n") > BLOCK).isEmpty():
            return rounds, tops
        sizes = blocks.groupBy("tree").agg(F.ceil(F.max("n") / BLOCK).alias("n"))
        rounds.append(land(_blocks(tops.join(sizes, "tree")), "manifest-blocks"))


def _with_above(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """The blocks with the siblings on the way from their top to the root; none for the last block of all."""
    if above is None:
        return blocks.withColumn("above", F.array().cast(_ABOVE))
    return join_per_file(blocks, above.withColumnRenamed("at", "block"), ["tree", "block"], "inner")


def _siblings(rounds: list[DataFrame], above: DataFrame | None) -> DataFrame | None:
    """(tree, at, above) for every node of the lowest of the given rounds."""
    for blocks in reversed(rounds):
        ways = _with_above(blocks, above).mapInArrow(_ways_up, f"tree bigint, at bigint, above {_ABOVE}")
        above = land(ways, "manifest-siblings", TEXT_BATCHES)
    return above


def manifest(rows: DataFrame, id_col: str, part_col: str, leaf: Column, changed: Column | None = None) -> DataFrame:
    """One row per row, with the digests that tie it to the root of all rows.

    ``leaf`` is the digest of a row (see ``row_digest``). Each value of ``part_col`` has a tree,
    ordered by id and then leaf; the parts are ordered bytewise as texts. Null is a value like others
    and comes first in both. Returns the id and

    * leaf, subroot (of the part's tree) and root (of all);
    * proof: digest of the siblings on the way from the leaf to the root;
    * version_root: the root when ``changed`` replaces the leaf, where that is not null. Otherwise
      it is made anew from the leaf and its siblings;
    * copied: the nodes of that version which the original does not share, from the leaf's parent
      to the root; null without a change.

    Repeated rows are a leaf each. Other columns are ignored. An empty table gives an empty result.
    """
    keys = rows.select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(part_col).isNotNull().alias("named"),
        F.col(id_col).alias("id"),
        leaf.alias("digest"),
        F.coalesce(changed if changed is not None else F.lit(None).cast("string"), F.lit("")).alias("changed"),
    )
    placed = _numbered(keys, ["named", "part", "id", "digest"], "number")
    parts = placed.groupBy("named", "part").agg(F.min("number").alias("start"), F.count("*").alias("n"))
    parts = land(_numbered(parts, ["start"], "tree"), "manifest-parts")
    leaves = join_per_file(placed, parts, ["named", "part"], "inner").withColumn("at", F.col("number") - F.col("start"))
    rounds, subroots = _rounds(_blocks(leaves, "id", "changed"))

    n_parts = subroots.count()
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest", F.lit(n_parts).alias("n"))
    part_rounds, root = _rounds(_blocks(tops))
    above = _siblings(part_rounds, None).select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "above")
    above = _siblings(rounds[1:], above)

    kinds = [("id", keys.schema["id"].dataType), ("tree", T.LongType())]
    kinds += [(c, T.StringType()) for c in ("leaf", "proof", "version_root")] + [("copied", T.ArrayType(T.StringType()))]
    schema = T.StructType([T.StructField(c, kind) for c, kind in kinds])
    proofs = land(_with_above(rounds[0], above).mapInArrow(_versions(schema.names), schema), "manifest-proofs", TEXT_BATCHES)
    subroots = subroots.select("tree", F.col("digest").alias("subroot"))
    top = root.first()
    return join_per_file(proofs, subroots, "tree", "inner", n_parts, row_bytes=128).select(
        F.col("id").alias(id_col), "leaf", "subroot", F.lit(top["digest"] if top else None).alias("root"), "proof", "version_root", "copied"
    )
