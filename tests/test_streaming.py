"""Incremental jobs: any order of arrival, restarts, replays, and equality with the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark
from copiste.operators.quality import mismatch_reason
from copiste.plans import incremental, reports, results
from copiste.plans.batch import ExamBatch
from copiste.sources.results import parse_lines
from copiste.streaming.jobs import AnomalyAlerts, AttendanceCounts, GradeTransfer, LookupMaintenance, arrivals
from copiste.streaming.store import LatestRows

LOOKUP = ["exam_id", "code_key", "grade", "source_file_id", "source_line_no"]
COUNTS = ["exam_id", "files", "papers", "present", "unidentified"]
UPLOADS = "file_id bigint, exam_id bigint, file_name string, uploaded_at timestamp"
LINES = "file_id bigint, exam_id bigint, line_no int, text string"


def deliver(sf_dir: str, landing: str, table: str, key: str, parts: int, first: int = 0) -> None:
    """Cut a table into ``parts`` files in the order of ``key``, as successive deliveries."""
    rows = pq.read_table(f"{sf_dir}/{table}.parquet").sort_by(key)
    step = -(-rows.num_rows // parts)
    os.makedirs(landing, exist_ok=True)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), f"{landing}/{table}-{first + i:03d}.parquet")


def expected_attendance(spark, sf_dir):
    unidentified = F.col("read_code").eqNullSafe(F.lit("NONE"))
    return ExamBatch.open(spark, sf_dir).papers.groupBy("exam_id").agg(
        F.count_distinct("file_id").alias("files"),
        F.count("*").alias("papers"),
        F.count_if(~unidentified).alias("present"),
        F.count_if(unidentified).alias("unidentified"),
    )


def test_counts_when_lines_come_after_the_uploads_and_across_a_restart(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    deliver(sf0001, landing, "result_files", "uploaded_at", 2)
    deliver(sf0001, f"{tmp_path}/lines", "result_lines", "line_no", 3)  # no file arrives whole
    os.link(f"{tmp_path}/lines/result_lines-000.parquet", f"{landing}/result_lines-000.parquet")
    AttendanceCounts(spark, root).run_available(incremental.arrival_stream(spark, landing, 1))
    for i in (1, 2):
        os.link(f"{tmp_path}/lines/result_lines-00{i}.parquet", f"{landing}/result_lines-00{i}.parquet")
    got = incremental.streaming_attendance_counts(spark, landing, root)
    assert_same_rows(rows_of_spark(got, COUNTS), rows_of_spark(expected_attendance(spark, sf0001), COUNTS))


def test_transfer_when_lines_come_before_their_uploads(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    deliver(sf0001, landing, "result_lines", "file_id", 1)
    deliver(sf0001, f"{tmp_path}/late", "result_files", "uploaded_at", 2)
    os.link(f"{tmp_path}/late/result_files-000.parquet", f"{landing}/result_files-000.parquet")
    rows = ExamBatch.open(spark, sf0001).template_rows
    GradeTransfer(spark, root, rows).run_available(incremental.arrival_stream(spark, landing))
    os.link(f"{tmp_path}/late/result_files-001.parquet", f"{landing}/result_files-001.parquet")
    job = GradeTransfer(spark, root, rows)
    job.run_available(incremental.arrival_stream(spark, landing))
    cols = ["exam_id", "file_id", "row_idx", "code", "grade"]
    assert_same_rows(rows_of_spark(job.result(), cols), rows_of_spark(reports.transfer_grades(spark, sf0001), cols))


@pytest.mark.parametrize("job", [AttendanceCounts, AnomalyAlerts, LookupMaintenance])
def test_first_batch_without_papers_does_not_stop_the_job(spark, tmp_path, job):
    at = "2026-01-05 10:00:00"
    # Made-up uploads: the first export has a header only.
    uploads = spark.createDataFrame([(1, 7, "a.csv", at)], UPLOADS.replace("timestamp", "string"))
    more = spark.createDataFrame([(2, 7, "b.csv", at)], UPLOADS.replace("timestamp", "string"))
    stamp = F.col("uploaded_at").cast("timestamp")
    uploads, more = uploads.withColumn("uploaded_at", stamp), more.withColumn("uploaded_at", stamp)
    header = "A:Code;Code;Nom;Note"
    j = job(spark, str(tmp_path))
    j.process(arrivals(uploads, spark.createDataFrame([(1, 7, 0, header)], LINES)), 0)
    assert j.result().collect() == []
    lines = [(2, 7, 0, header), (2, 7, 1, "101;101;X;12"), (2, 7, 2, "NONE;;?;")]
    j.process(arrivals(more, spark.createDataFrame(lines, LINES)), 1)
    expected = {
        AttendanceCounts: [(7, 1, 2, 1, 1)],
        AnomalyAlerts: [(2, 7, 2, 1, 0)],
        LookupMaintenance: [(7, "101", 12.0, 2, 1)],
    }
    assert [tuple(r) for r in j.result().collect()] == expected[job]


def test_lookup_merges_into_an_existing_table_and_replays_change_nothing(spark, sf0001, tmp_path):
    b = ExamBatch.open(spark, sf0001)
    cut = b.result_files.approxQuantile("file_id", [0.5], 0.0)[0]
    root = str(tmp_path / "lookup")
    for batch, part in ((0, F.col("file_id") <= cut), (1, F.col("file_id") > cut), (1, F.col("file_id") > cut)):
        merged = incremental.merge_upload_batch(spark, b.result_files.filter(part), b.result_lines.filter(part), root, batch)
    assert_same_rows(rows_of_spark(merged, LOOKUP), rows_of_spark(results.grade_lookup(spark, sf0001), LOOKUP))


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_transfer_finds_the_roster_rows_in_the_sheets_once(spark, sf0001, monkeypatch):
    jobs = []
    monkeypatch.setattr(incremental, "_run", lambda job, folder: jobs.append(job))
    incremental.streaming_grade_transfer(spark, sf0001)
    rows = ExamBatch.open(spark, sf0001).template_rows
    assert "min_by" in plan(rows) and "min_by" not in plan(jobs[0].template_rows)
    assert jobs[0].template_rows.count() == rows.count()


def test_lines_are_split_once_per_batch(spark, sf0001, tmp_path):
    b = ExamBatch.open(spark, sf0001)
    job = LookupMaintenance(spark, str(tmp_path))
    touched, n = job.store.ingest(arrivals(b.result_files, b.result_lines), 0)
    assert "regexp_extract_all" not in plan(job.per_file(job.store.papers(touched, n, 0)))


def test_one_alert_per_file(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    deliver(sf0001, landing, "result_files", "uploaded_at", 1)
    deliver(sf0001, landing, "result_lines", "line_no", 2)
    job = AnomalyAlerts(spark, str(tmp_path / "job"))
    job.run_available(incremental.arrival_stream(spark, landing, 1))
    b = ExamBatch.open(spark, sf0001)
    papers = parse_lines(b.result_lines, b.result_files).withColumn("reason", mismatch_reason())
    expected = papers.groupBy("file_id", "exam_id").agg(
        F.count("*").alias("papers"),
        F.count_if(F.col("reason") == "unidentified").alias("unidentified"),
        F.count_if(F.col("reason") == "mismatch").alias("mismatch"),
    ).filter("unidentified + mismatch > 0")
    cols = ["file_id", "exam_id", "papers", "unidentified", "mismatch"]
    assert_same_rows(rows_of_spark(job.result(), cols), rows_of_spark(expected, cols))


def test_snapshots_hold_what_counts_and_replays_change_nothing(spark, tmp_path):
    root = str(tmp_path)
    table = LatestRows(spark, f"{root}/rows", f"{root}/keys", "file_id", "file_id bigint, n bigint", compact_every=2)
    rows = lambda data: spark.createDataFrame(data, "file_id bigint, n bigint")
    expected = {}
    for epoch in range(7):
        gone = epoch % 3  # the file loses its rows in this batch
        new = {(epoch + i) % 5: epoch for i in range(2)}
        keys = rows([(k, 0) for k in (*new, gone)])
        for _ in range(2):  # each batch runs twice, as after a failure
            table.write(rows([(k, n) for k, n in new.items() if k != gone]), keys, epoch)
        expected = {k: n for k, n in (expected | new).items() if k != gone}
        assert dict(map(tuple, table.read().collect())) == expected
    assert sorted(p.name for p in (tmp_path / "rows_snapshots").glob("epoch=*")) == ["epoch=0", "epoch=2", "epoch=4"]
