"""Incremental jobs run over everything that is available now.

Each job reads the upload register and the result lines as streams, handles what is there,
stops, and returns its output table. Given the ``root`` folder of an earlier run, it handles
only what is new and merges it into the table there. Run with ``available_now=False`` (see
``copiste.streaming.jobs``) the same jobs keep running and pick up files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copiste.plans.batch import ExamBatch
from copiste.session import land, work_dir
from copiste.streaming.jobs import (
    AnomalyAlerts,
    AttendanceCounts,
    GradeTransfer,
    IncrementalJob,
    LookupMaintenance,
    arrivals,
    table_stream,
)


def arrival_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploads and lines of a folder: the tables themselves and any later deliveries beside them."""
    uploads, lines = (
        table_stream(spark, f"{folder.rstrip('/')}/{table}*.parquet", max_files_per_trigger)
        for table in ("result_files", "result_lines")
    )
    return arrivals(uploads, lines)


def _run(job: IncrementalJob, folder: str) -> DataFrame:
    job.run_available(arrival_stream(job.spark, folder))
    return job.result()


def streaming_attendance_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-exam paper counts over current result files, maintained as files arrive."""
    return _run(AttendanceCounts(spark, root or work_dir(spark, "attendance")), folder)


def streaming_anomaly_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One alert per arriving result file holding unidentified or mismatched papers."""
    return _run(AnomalyAlerts(spark, root or work_dir(spark, "alerts")), folder)


def streaming_grade_transfer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Transferred grades of every template roster row, maintained as result files arrive."""
    # Every batch reads these rows, so they are found in the sheets once.
    rows = land(ExamBatch.open(spark, folder).template_rows, "template_rows")
    return _run(GradeTransfer(spark, root or work_dir(spark, "transfer"), rows), folder)


def grade_lookup_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The grade lookup table maintained by merging batches of result files into it."""
    return _run(LookupMaintenance(spark, root or work_dir(spark, "lookup")), folder)


def merge_upload_batch(spark: SparkSession, uploads: DataFrame, lines: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Merge one batch of uploads and lines into the lookup table kept under ``root``.

    Running a batch again with the same ``batch_id`` leaves the table unchanged. Returns the
    table after the merge.
    """
    job = LookupMaintenance(spark, root)
    job.process(arrivals(uploads, lines), batch_id)
    return job.result()
