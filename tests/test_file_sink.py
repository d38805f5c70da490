"""Files written by Spark tasks are there whole, once, and all together, or not at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from copiste.sources.file_sink import write_files


def tree(folder) -> dict[str, bytes]:
    found = {}
    for at, _, names in os.walk(folder):
        for name in names:
            if not name.startswith("files-"):
                with open(os.path.join(at, name), "rb") as f:
                    found[os.path.relpath(os.path.join(at, name), folder)] = f.read()
    return found


def lines(spark, n: int, text="é"):
    return spark.range(n).select((F.col("id") % 7).alias("key"), "id", F.concat(F.lit(text), F.col("id").cast("string")).alias("text"))


def path():
    return F.concat(F.lit("exam_id="), F.col("key").cast("string"), F.lit("/list.csv"))


def test_lines_in_order_and_a_list_of_files(spark, tmp_path):
    manifest = write_files(lines(spark, 1000).repartition(9), str(tmp_path), path(), ["id"], "text")
    expected = {f"exam_id={k}/list.csv": "".join(f"é{i}\n" for i in range(k, 1000, 7)).encode() for k in range(7)}
    assert tree(tmp_path) == expected
    assert {r.path: (r.n_parts, r.n_bytes) for r in manifest.collect()} == {p: (t.count(b"\n"), len(t)) for p, t in expected.items()}


def test_a_failed_run_leaves_earlier_files_alone(spark, tmp_path):
    write_files(lines(spark, 70), str(tmp_path), path(), ["id"], "text")
    before = tree(tmp_path)
    broken = lines(spark, 700, "new").withColumn("text", F.when(F.col("id") == 650, F.raise_error(F.lit("made up"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="made up"):
        write_files(broken, str(tmp_path), path(), ["id"], "text")
    assert tree(tmp_path) == before and not [n for n in os.listdir(tmp_path) if n.startswith("_pending")]
    write_files(lines(spark, 700, "new"), str(tmp_path), path(), ["id"], "text")
    assert tree(tmp_path).keys() == before.keys() and all(t.startswith(b"new") for t in tree(tmp_path).values())


def test_binary_parts_and_nothing_to_write(spark, tmp_path):
    parts = spark.createDataFrame([("a/b", 1, bytearray(b"\x00\xff")), ("a/b", 0, bytearray(b"x")), ("a/c", 0, bytearray()), ("d", 0, None)], "path string, n int, content binary")
    assert write_files(parts, str(tmp_path), F.col("path"), ["n"]).count() == 2
    assert tree(tmp_path) == {"a/b": b"x\x00\xff", "a/c": b""}
    assert write_files(parts.limit(0), str(tmp_path), F.col("path"), ["n"]).count() == 0
