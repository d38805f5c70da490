"""Nearest neighbours of many vectors, from pruned graphs over shards of the table.

Equal vectors become one node with the smallest ids that have it. Nodes are dealt out to shards
of bounded size by a hash, and a task builds the graph of a shard. Every block of queries is
then sent to every shard, and the best answers of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.graph_index import Graph, build
from copiste.session import land

SHARD_NODES = 8192
BLOCK_QUERIES = 8192


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _each(n: int) -> Column:
    """A row for each number below n."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, of rows whose vector is neither null nor zero and all finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal as keys.
    return vectors.filter(usable).select(F.col(id_col).alias("id"), F.transform(vector, lambda x: x + 0.0).alias("vector"))


def _index(usable: DataFrame, k: int, shard_nodes: int) -> tuple[DataFrame, int]:
    """One row per shard: its vectors, edges and the smallest k + 1 ids of each vector."""
    ranked = usable.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    nodes = ranked.filter(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = land(nodes, "vector-nodes")
    n_shards = max(1, -(-nodes.count() // shard_nodes))

    def graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        vectors = _matrix(table["vector"])
        edges = build(vectors).edges.astype(np.int32)
        ids = table["ids"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int64)
        held = [vectors.tobytes(), edges.tobytes(), ends.tobytes(), ids.flatten().to_numpy().astype(np.int64).tobytes()]
        return pa.table([table["shard"].slice(0, 1), *([x] for x in held)], names=["shard", "vectors", "edges", "ends", "ids"])

    shard = F.pmod(F.xxhash64("vector"), F.lit(n_shards)).cast("int")
    sharded = nodes.withColumn("shard", shard).withColumn("first_id", F.col("ids")[0])
    index = sharded.groupBy("shard").applyInArrow(graph, "shard int, vectors binary, edges binary, ends binary, ids binary")
    return land(index, "vector-index"), n_shards


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 100,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_nodes: int = SHARD_NODES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: query_id, rank, id, score.

    Nearness is the inner product in double precision, the largest first and ties by the
    smaller id; a query's own id is left out. Both tables have ``id_col`` and ``vector_col``.
    Vectors that are null, zero or not finite take no part; the others must be equally long.
    With at most ``beam`` nodes in a shard the result is exact, otherwise a wider beam finds
    more of the true neighbours. ``beam`` must exceed ``k``.
    """
    index, n_shards = _index(usable_vectors(vectors, id_col, vector_col), k, shard_nodes)
    asked = land(usable_vectors(queries, id_col, vector_col), "vector-queries")
    n_blocks = max(1, -(-asked.count() // block_queries))
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    asked = asked.withColumn("block", block).withColumn("shard", _each(n_shards))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "id")] + [T.StructField("score", T.DoubleType())])

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]).empty_table()
        row = {c: shard[c][0].as_py() for c in ("vectors", "edges", "ends", "ids")}
        ends, ids = np.frombuffer(row["ends"], np.int64), np.frombuffer(row["ids"], np.int64)
        points = np.frombuffer(row["vectors"]).reshape(len(ends) - 1, -1)
        edges = np.frombuffer(row["edges"], np.int32).reshape(len(points), -1).astype(np.int64)
        query, query_id = _matrix(block["vector"]), block["id"].to_numpy()
        # Graph and answers rank by the inner product; the graph's extra component is zero in queries.
        graph = Graph(np.column_stack([points, np.zeros(len(points))]).astype(np.float32), edges)
        found, _ = graph.search(np.column_stack([query, np.zeros(len(query))]).astype(np.float32), beam)
        at, place = np.nonzero(found >= 0)
        node = found[at, place]
        score = np.empty(len(at))
        for i in range(0, len(at), 50_000):
            part = slice(i, i + 50_000)
            score[part] = np.einsum("ij,ij->i", query[at[part]], points[node[part]])
        copies = np.diff(ends)[node]
        ids = ids[np.repeat(ends[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
        at, score = np.repeat(at, copies), np.repeat(score, copies)
        other = ids != query_id[at]
        at, ids, score = at[other], ids[other], score[other]
        order = np.lexsort((ids, -score, at))
        at, ids, score = at[order], ids[order], score[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < k
        return pa.table([query_id[at[best]], ids[best], score[best]], names=schema.names)

    found = asked.groupBy("shard", "block").cogroup(index.withColumn("block", _each(n_blocks)).groupBy("shard", "block"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = found.applyInArrow(search, schema).withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
