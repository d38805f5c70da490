"""The manifest's digests against a plain tree that is built whole for every version."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from copiste.llm import manifest, queries
from copiste.session import ship_by_value
from samples import frame


def joined(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def digest(*values) -> str:
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes: list[str], at: int, siblings: list[str]) -> str:
    """Root of the nodes; the siblings on the way from ``at`` are appended."""
    while len(nodes) > 1:
        run = at // 3 * 3
        siblings += [nodes[i] for i in range(run, min(run + 3, len(nodes))) if i != at]
        nodes, at = [joined(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0]


def plain(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, version_root) of rows (id, part, leaf, changed leaf)."""
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: sorted([r for r in rows if r[1] == p], key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for p in parts}
    leaves = {p: [r[2] for r in trees[p]] for p in parts}
    tops = [climb(leaves[p], 0, []) for p in parts]
    out = []
    for number, p in enumerate(parts):
        for at, (i, _, leaf, changed) in enumerate(trees[p]):
            siblings = []
            climb(leaves[p], at, siblings)
            root = climb(tops, number, siblings)
            version = climb([*leaves[p][:at], changed or leaf, *leaves[p][at + 1 :]], 0, [])
            version_root = climb([*tops[:number], version, *tops[number + 1 :]], 0, [])
            out.append((i, leaf, tops[number], root, joined(siblings), version_root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_whole_trees(spark, monkeypatch, levels):
    ship_by_value(manifest.__name__)  # the tasks, too, then see the block size set here
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {"b": 90, None: 1, "a": 28, "é": 3, "": 9, "z": 4}
    ids = [(i, p) for p, n in sizes.items() for i in range(n)] + [(None, "a"), (5, "a"), (5, "a"), (-7, "b")]
    rows = [(i, p, f"text {n % 50}", None if n % 3 else "other") for n, (i, p) in enumerate(ids)]
    table = spark.createDataFrame(rows, "id bigint, part string, text string, changed string").repartition(5)
    change = F.when(F.col("changed").isNotNull(), manifest.row_digest("changed"))
    got = manifest.manifest(table, "id", "part", manifest.row_digest("text"), change).collect()
    expected = plain([(i, p, digest(t), digest(c) if c else None) for i, p, t, c in rows])
    by = lambda r: tuple(str(x) for x in r)
    assert sorted([tuple(r)[:6] for r in got], key=by) == sorted(expected, key=by)
    assert all((r.copied is None) == (r.version_root == r.root) and (r.copied or [r.root])[-1] == r.version_root for r in got)


def test_odd_rows_and_empty_tables(spark):
    leaf = manifest.row_digest("doc_id", "text")
    got = manifest.manifest(frame(spark).unionAll(frame(spark)), "doc_id", "source", leaf).collect()
    assert len(got) == 2 * frame(spark).count() and all(r.version_root == r.root and r.copied is None for r in got)
    assert manifest.manifest(frame(spark, []), "doc_id", "source", leaf).count() == 0
    alone = manifest.manifest(frame(spark).limit(1), "doc_id", "source", leaf).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == joined([])


def test_query_columns(spark, sf0001):
    rows = []
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        others = (r.doc_id, r.source, r.lang, r.n_chars)
        tampered = r.text if r.text is None else r.text.replace("\n", "")
        rows.append((r.doc_id, r.source, digest(*others, r.text), digest(*others, tampered) if crc32(str(r.doc_id).encode()) % 2 == 0 else None))
    got = queries.tamper_proofs(spark, sf0001).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(plain(rows))
    assert all(r.verified == (r.folded_root == r.root) for r in got) and {r.verified for r in got} == {True, False}
