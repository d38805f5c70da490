"""Incremental jobs over the streams of result uploads and of their lines.

Both streams are read as one (``arrivals``). Each micro-batch is handled by ``foreachBatch``:
what arrived is stored, the files it touched are parsed and summed up per file, and the
output is upserted for the exams of those files from the summaries of their current files.
The stream's checkpoint records what was handled, so a restart neither loses nor repeats
anything, and replaying a batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copiste.operators import quality, reconcile
from copiste.session import join_per_file
from copiste.streaming.store import LatestRows, ResultStore


def arrivals(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Register rows and result lines as one table or stream; ``is_line`` tells them apart."""
    return (
        uploads.select("file_id", "exam_id", "file_name", "uploaded_at")
        .withColumn("is_line", F.lit(False))
        .unionByName(
            lines.select("file_id", "exam_id", "line_no", "text").withColumn("is_line", F.lit(True)),
            allowMissingColumns=True,
        )
    )


def table_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


class IncrementalJob:
    """Common handling of one micro-batch. ``root`` may hold what an earlier run left there.

    A subclass sums up the papers of each file (``per_file``), once per file and arrival,
    and makes the output rows of exams from the summaries of their current files (``per_exam``).
    """

    file_schema: str
    output_schema: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = ResultStore(spark, f"{self.root}/store")
        self.files = LatestRows(spark, f"{self.root}/files", f"{self.root}/file_refreshes", "file_id", self.file_schema)
        if self.output_schema:
            self.output = LatestRows(
                spark, f"{self.root}/output", f"{self.root}/exam_refreshes", "exam_id", self.output_schema
            )

    def per_file(self, papers: DataFrame) -> DataFrame:
        raise NotImplementedError

    def per_exam(self, files: DataFrame, exams: DataFrame) -> DataFrame:
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Each exam's rows from the last batch that refreshed it."""
        return self.output.read()

    def process(self, arrived: DataFrame, epoch: int) -> None:
        touched, n = self.store.ingest(arrived, epoch)
        if n == 0:
            return
        self.files.write(self.per_file(self.store.papers(touched, n, epoch)), touched, epoch)
        exams = touched.select("exam_id").distinct()
        current = join_per_file(self.store.current_uploads(), exams, "exam_id", "left_semi", n, row_bytes=16)
        files = join_per_file(self.files.read(), current.drop("exam_id"), "file_id", "inner", row_bytes=32)
        self.output.write(self.per_exam(files, exams), exams, epoch)

    def start(self, arrived: DataFrame, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
        writer = arrived.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint or f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, arrived: DataFrame, checkpoint: str | None = None) -> None:
        """Handle everything available now, then stop."""
        self.start(arrived, checkpoint).awaitTermination()


class AttendanceCounts(IncrementalJob):
    """Per-exam paper counts over current result files."""

    file_schema = "file_id bigint, exam_id bigint, papers bigint, present bigint, unidentified bigint"
    output_schema = "exam_id bigint, files bigint, papers bigint, present bigint, unidentified bigint"

    def per_file(self, papers: DataFrame) -> DataFrame:
        unidentified = quality.is_unidentified(F.col("read_code"))
        return papers.groupBy("file_id", "exam_id").agg(
            F.count("*").alias("papers"),
            F.count_if(~unidentified).alias("present"),
            F.count_if(unidentified).alias("unidentified"),
        )

    def per_exam(self, files: DataFrame, exams: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast("bigint").alias(c) for c in ("papers", "present", "unidentified")]
        return files.groupBy("exam_id").agg(F.count("*").alias("files"), *sums)


class AnomalyAlerts(IncrementalJob):
    """One alert per file with unidentified or mismatched papers, current or not."""

    file_schema = "file_id bigint, exam_id bigint, papers bigint, unidentified bigint, mismatch bigint"

    def per_file(self, papers: DataFrame) -> DataFrame:
        reason = quality.mismatch_reason()
        counts = papers.groupBy("file_id", "exam_id").agg(
            F.count("*").alias("papers"),
            F.count_if(reason == "unidentified").alias("unidentified"),
            F.count_if(reason == "mismatch").alias("mismatch"),
        )
        return counts.filter("unidentified + mismatch > 0")

    def process(self, arrived: DataFrame, epoch: int) -> None:
        touched, n = self.store.ingest(arrived, epoch)
        if n:
            self.files.write(self.per_file(self.store.papers(touched, n, epoch)), touched, epoch)

    def result(self) -> DataFrame:
        return self.files.read()


class LookupMaintenance(IncrementalJob):
    """The grade lookup (one grade per exam and code) kept equal to the lookup of current files."""

    file_schema = "file_id bigint, exam_id bigint, code_key string, grade double, line_no int"
    output_schema = "exam_id bigint, code_key string, grade double, source_file_id bigint, source_line_no int"

    def per_file(self, papers: DataFrame) -> DataFrame:
        clean = quality.split_unidentified(papers).filter("reason IS NULL")
        last = reconcile.lookup_groups(clean.withColumn("upload", F.struct("file_id", "exam_id")), scope="upload")
        return last.select("upload.file_id", "upload.exam_id", "code_key", "grade", F.col("source_line_no").alias("line_no"))

    def lookup(self, files: DataFrame) -> DataFrame:
        """The last grade of each code over the lookups of an exam's files."""
        found = F.struct("grade", F.col("file_id").alias("source_file_id"), F.col("line_no").alias("source_line_no"))
        last = files.groupBy("exam_id", "code_key").agg(F.max_by(found, F.struct("uploaded_at", "file_id")).alias("last"))
        return last.select("exam_id", "code_key", "last.*")

    def per_exam(self, files: DataFrame, exams: DataFrame) -> DataFrame:
        return self.lookup(files)


class GradeTransfer(LookupMaintenance):
    """Transferred grades of every template roster row.

    ``template_rows`` (exam_id, file_id, row_idx, raw_code, old) comes from the rosters,
    read as a table.
    """

    output_schema = "exam_id bigint, file_id bigint, row_idx bigint, code string, grade double"

    def __init__(self, spark: SparkSession, root: str, template_rows: DataFrame):
        super().__init__(spark, root)
        self.template_rows = template_rows

    def _transfer(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return reconcile.transfer_grades(rows, lookup).select("exam_id", "file_id", "row_idx", "code", "grade")

    def initialize(self) -> None:
        """Give every template row an output row without a grade before anything arrives.

        Batch -1 holds these rows; every real batch number is larger, so calling this on
        restart changes nothing.
        """
        nothing = self.spark.createDataFrame([], LookupMaintenance.output_schema)
        self.output.write(self._transfer(self.template_rows, nothing), self.template_rows, -1)

    def start(self, arrived: DataFrame, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
        self.initialize()
        return super().start(arrived, checkpoint, available_now)

    def per_exam(self, files: DataFrame, exams: DataFrame) -> DataFrame:
        rows = join_per_file(self.template_rows, exams, "exam_id", "left_semi", row_bytes=16)
        return self._transfer(rows, self.lookup(files))
