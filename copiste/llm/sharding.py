"""Random order for a table too large for any memory, written as equal shards.

First pass: every record goes to a bucket given by a seeded hash of its id. Buckets are
small enough for one task's memory. Second pass: each bucket is shuffled by Fisher-Yates with
a generator seeded for that bucket. The buckets, one after the other, are then one random
permutation of the table, which is cut into shards whose row counts differ by one at most.
The same seed gives the same shards, also when a lost executor's tasks run again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.session import join_per_file

BUCKET_BYTES = 16 << 20


def write_shards(
    records: DataFrame,
    path: str,
    n_shards: int = 16,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the records in random order under ``path``, one folder ``shard=<n>`` per shard.

    Every row is written once, with all its columns and ``slot``, its place in the shard (0,
    1, ... without gaps). ``text_col`` serves to size the buckets; nulls are allowed. Ids
    should be unique: rows that repeat one id all go to one bucket. Columns of the records
    named shard, slot, bucket or first_place are replaced. Returns what was written.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot", "bucket", "first_place")
    total, size = records.agg(F.count("*"), F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()
    n_buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_buckets)).alias("bucket")
    # One row per bucket goes through this window.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        records.select(bucket).groupBy("bucket").count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_place"))
    )
    scattered = join_per_file(records.select("*", bucket), places, "bucket", "inner", n_buckets, row_bytes=32)

    def shuffle(table: pa.Table) -> pa.Table:
        number, first = table["bucket"][0].as_py(), table["first_place"][0].as_py()
        by_id = pc.sort_indices(table[id_col]).to_numpy()
        order = by_id[np.random.default_rng([seed, number]).permutation(len(by_id))]
        place = first + np.arange(len(order), dtype=np.int64)
        shard = place * n_shards // total
        slot = place - -(-shard * total // n_shards)
        shuffled = table.drop_columns(["bucket", "first_place"]).take(pa.array(order))
        return shuffled.append_column("slot", pa.array(slot)).append_column("shard", pa.array(shard.astype(np.int32)))

    schema = T.StructType([*records.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    scattered.groupBy("bucket").applyInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
