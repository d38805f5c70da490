"""Session-level helpers: execution policy, landing intermediates and cutting lineage.

Intermediate tables (the decoded roster grid, the parsed papers, connected-component
labels, incremental stores) are written under the shared folder the cluster names in
``spark.checkpoint.dir``.
When a session has no such folder, an intermediate is persisted in memory and on disk
instead, and recomputed from its lineage if an executor is lost.
"""

from __future__ import annotations

import contextlib
import sys
import tempfile
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime SQL settings the jobs rely on. Adaptive execution re-plans joins from measured
# sizes, splits skewed join partitions and merges small shuffle partitions. Broadcasts
# chosen from plan-time estimates are turned off: a side is broadcast either explicitly,
# after a count has bounded its size, or by adaptive execution once the side's real
# shuffle output has been measured under 32 MB.
EXECUTION_POLICY = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}

# For jobs that land large intermediates one after the other: the shuffle files behind a result go
# as soon as it is there, not when the driver happens to collect its garbage.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Largest side, in bytes, that a count-checked join broadcasts.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


def apply_policy(spark: SparkSession) -> None:
    for key, value in EXECUTION_POLICY.items():
        spark.conf.set(key, value)


def join_per_file(
    big: DataFrame, small: DataFrame, on: str | list[str], how: str, n_files: int | None = None, row_bytes: int = 4096
) -> DataFrame:
    """Join ``big`` to ``small``, a key table of at most ``n_files`` fixed-width rows.

    ``small`` holds one row per upload (or per exam or file of a micro-batch), so a count
    of the upload metadata bounds its rows; without ``n_files`` it is counted itself, and
    ``row_bytes`` bounds one row. When rows times bytes fits the broadcast budget,
    ``small`` is broadcast and ``big`` is not shuffled at all; otherwise both sides are
    shuffled on the key and adaptive execution splits a hot key's partition.
    """
    bound = small.count() if n_files is None else n_files
    if bound * row_bytes <= BROADCAST_BUDGET_BYTES:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("merge"), on, how)


def staging_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def output_folder(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, by the session's default file system as for Spark's own writers.

    On a cluster, a path that would end up on the workers' own disks is an error, unless it
    says ``file://`` itself, as for a folder that all machines mount.
    """
    full = with_scheme(spark, path)
    if "://" not in path and full.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{path} is on each worker's own disk; name a shared folder with its scheme")
    return full


def with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, by the session's default file system when it names none."""
    if "://" not in path:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        full = location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString()
        path = "file://" + full.removeprefix("file:") if full.startswith("file:") else full
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables and files, under the session's checkpoint folder.

    All machines share the checkpoint folder, so the path says its scheme even where the setting
    does not. A local session without one (tests, a single machine) gets a temporary folder; a
    cluster session must configure one.
    """
    path = staging_path(spark, name)
    if path is not None:
        return with_scheme(spark, path)
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"copiste-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")


def staging_path(spark: SparkSession, name: str) -> str | None:
    root = staging_root(spark)
    if root is None:
        return None
    return f"{root}/copiste/{name}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def conf_override(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the actions run inside the block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def land(
    df: DataFrame, name: str, settings: dict[str, str] | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Materialise ``df`` once and return a DataFrame that reads the materialised rows.

    With a checkpoint folder the rows are written there as Parquet and read back, which
    cuts the lineage and lets later plans prune columns and push filters into the scan.
    Without one they are persisted (memory, then disk).
    """
    spark = df.sparkSession
    path = staging_path(spark, name)
    with conf_override(spark, settings or {}):
        if path is not None:
            df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
            landed = spark.read.parquet(path)
            return landed.select(*df.columns)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint between iterations; persist when no checkpoint folder is set."""
    spark = df.sparkSession
    if staging_root(spark) is not None:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(staging_root(spark))
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def ship_by_value(module_name: str) -> None:
    """Send the Python code of a module to the executors with the task itself.

    Functions that run inside ``mapInArrow`` or ``applyInPandas`` are then usable on
    executors where this package is not installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
