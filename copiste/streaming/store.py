"""Append-only stores that incremental jobs build as result files arrive.

Uploads and raw lines are written once, in the micro-batch in which they arrive, under one
partition per batch number (``epoch``). A batch that runs again after a failure overwrites
exactly its own partition, so replays never count double. The register row of a file and its
lines may come in any order and in any number of batches: whenever one of them arrives,
the file is parsed again from all that is known of it. Which uploads are current is decided
when reading, so a re-export that arrives weeks late still replaces the file it supersedes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.operators.uploads import mark_current
from copiste.session import join_per_file
from copiste.sources.results import parse_lines

UPLOAD_COLUMNS = ["file_id", "exam_id", "file_name", "uploaded_at"]
UPLOADS_SCHEMA = "file_id bigint, exam_id bigint, file_name string, uploaded_at timestamp"
LINES_SCHEMA = "file_id bigint, exam_id bigint, line_no int, text string"
FILES_SCHEMA = "file_id bigint"
PAPERS_SCHEMA = (
    "exam_id bigint, file_id bigint, line_no int, read_code string, code string, name string, grade double, "
    "grade_text string, malformed boolean, uploaded_at timestamp"
)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as the partition of one batch, replacing what an earlier try left there."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions written so far, with their ``epoch``; no rows if there are none yet."""
    schema += ", epoch bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ResultStore:
    """Uploads and result lines received so far, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/{table}", schema)

    def ingest(self, arrivals: DataFrame, epoch: int) -> tuple[DataFrame, int]:
        """Store one batch of ``arrivals`` (see ``jobs.arrivals``).

        Returns the uploads that the batch touched, by their register row or by lines, as
        far as their register row is known, and a bound on their number.
        """
        lines = arrivals.filter("is_line").select("file_id", "exam_id", "line_no", "text")
        write_epoch(lines, f"{self.root}/lines", epoch)
        write_epoch(arrivals.filter("NOT is_line").select(*UPLOAD_COLUMNS), f"{self.root}/uploads", epoch)
        with_lines = self._read("lines", LINES_SCHEMA).filter(F.col("epoch") == epoch).select("file_id").distinct()
        write_epoch(with_lines, f"{self.root}/line_files", epoch)
        new = self._read("uploads", UPLOADS_SCHEMA).filter(F.col("epoch") == epoch).select("file_id")
        touched = new.unionAll(self._read("line_files", FILES_SCHEMA).filter(F.col("epoch") == epoch).select("file_id"))
        n = touched.count()
        return join_per_file(self.uploads(), touched.distinct(), "file_id", "left_semi", n, row_bytes=16), n

    def uploads(self) -> DataFrame:
        """Every upload seen; one that was delivered again counts once."""
        return self._read("uploads", UPLOADS_SCHEMA).select(*UPLOAD_COLUMNS).dropDuplicates(["file_id"])

    def current_uploads(self) -> DataFrame:
        current = mark_current(self.uploads(), "results")
        return current.filter("is_current").select("file_id", "exam_id", "uploaded_at")

    def papers(self, uploads: DataFrame, n: int, epoch: int) -> DataFrame:
        """Papers of at most ``n`` uploads, parsed from all their lines that have arrived.

        Lines are read from the batches that brought some of these files only, and they
        are not shuffled as long as the uploads can be broadcast. The papers are written before
        they are used: Spark would otherwise split a line again for every expression on its fields.
        """
        brought = self._read("line_files", FILES_SCHEMA).join(uploads.select("file_id"), "file_id", "left_semi")
        lines = join_per_file(self._read("lines", LINES_SCHEMA), brought, ["file_id", "epoch"], "inner", row_bytes=16)
        write_epoch(parse_lines(lines.drop("epoch"), uploads, n_files=n), f"{self.root}/papers", epoch)
        return self._read("papers", PAPERS_SCHEMA).filter(F.col("epoch") == epoch).drop("epoch")


class LatestRows:
    """Rows by key, of which those from the last batch that refreshed a key count.

    Every ``compact_every`` batches the rows that count are written together as a snapshot.
    Readers take the last snapshot and what came after it, so the cost of reading follows
    the size of the table, not the number of batches. A batch may run again after a failure:
    a snapshot holds only batches before the one that writes it, and counts once it is complete.
    """

    def __init__(self, spark: SparkSession, rows: str, refreshes: str, key: str, schema: str, compact_every: int = 20):
        self.spark, self.rows, self.refreshes, self.key, self.schema = spark, rows, refreshes, key, schema
        self.compact_every = compact_every

    def write(self, rows: DataFrame, keys: DataFrame, epoch: int) -> None:
        """Replace the rows of ``keys``: first the rows, then the record that makes them count.

        A key without rows is recorded too, which removes it.
        """
        if epoch > 0 and epoch - self._last_snapshot(epoch) > self.compact_every:
            write_epoch(self.read(before=epoch), f"{self.rows}_snapshots", epoch - 1)
            write_epoch(self.spark.range(1), f"{self.rows}_snapshots_done", epoch - 1)
        write_epoch(rows, self.rows, epoch)
        write_epoch(keys.select(self.key).distinct(), self.refreshes, epoch)

    def _last_snapshot(self, before: int | None) -> int:
        """The last batch in the last complete snapshot; -2 if there is none, as batches start at -1."""
        done = read_epochs(self.spark, f"{self.rows}_snapshots_done", "id bigint")
        last = done.filter(F.col("epoch") < before) if before is not None else done
        found = last.agg(F.max("epoch")).first()[0]
        return -2 if found is None else found

    def read(self, before: int | None = None) -> DataFrame:
        """The rows that count, as of all batches or of those before ``before``."""
        snapshot = self._last_snapshot(before)
        new = F.col("epoch") > snapshot
        if before is not None:
            new &= F.col("epoch") < before
        refreshed = read_epochs(self.spark, self.refreshes, f"{self.key} bigint").filter(new)
        last = refreshed.groupBy(self.key).agg(F.max("epoch").alias("epoch"))
        rows = read_epochs(self.spark, self.rows, self.schema).filter(new)
        rows = join_per_file(rows, last, [self.key, "epoch"], "left_semi", row_bytes=32).drop("epoch")
        if snapshot == -2:
            return rows
        old = read_epochs(self.spark, f"{self.rows}_snapshots", self.schema).filter(F.col("epoch") == snapshot)
        return rows.unionByName(join_per_file(old.drop("epoch"), last, self.key, "left_anti", row_bytes=32))
