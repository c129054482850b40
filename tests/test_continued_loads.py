"""Loads that stop, continue, or meet damaged input."""

import io
import os
import zipfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import reports
from rosterline.sinks.jdbc import merge_statement
from rosterline.sinks.load import append_new, upsert
from rosterline.sinks.store import TableStore
from rosterline.sources.xlsx import UnreadableWorkbook, first_sheet_rows
from rosterline.streaming import restart

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2025, 10, 1, tzinfo=timezone.utc)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stored_rows_survive_without_success_markers(spark, tmp_folder):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store = TableStore(spark, tmp_folder)
        append_new(store, "t", spark.createDataFrame([("a",)], "k string"), "k")
        assert as_set(append_new(store, "t", spark.createDataFrame([("b",)], "k string"), "k")) == {("a",), ("b",)}
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_rows_without_a_committed_version_are_an_error(spark, tmp_folder):
    spark.range(3).write.parquet(f"{tmp_folder}/t/v00000001")
    with pytest.raises(RuntimeError, match="no committed version"):
        TableStore(spark, tmp_folder).read("t")


def test_stream_reads_a_table_of_many_files(spark, data_root, tmp_folder):
    one = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one}/cme_sheet_rows.parquet").repartition(5).write.parquet(f"{tmp_folder}/cme_sheet_rows.parquet")
    spark.read.parquet(f"{one}/cme_event_store.parquet").write.parquet(f"{tmp_folder}/cme_event_store.parquet")
    store = f"{tmp_folder}/store"
    first = as_set(jobs.streaming_event_ingest(spark, tmp_folder, store_dir=store))
    assert first == as_set(jobs.streaming_event_ingest(spark, one))
    assert as_set(jobs.streaming_event_ingest(spark, tmp_folder, store_dir=store)) == first


def test_a_new_call_continues_a_stopped_load(spark, data_root, tmp_folder):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/cme_sheet_rows.parquet")
    first = restart.pending_files(raw, TableStore(spark, tmp_folder)).where("place < 6")
    files = [r["source_file"] for r in first.orderBy("place").collect()]
    raw = raw.where(F.col("source_file").isin(files))
    base = spark.read.parquet(f"{folder}/cme_event_store.parquet")
    with pytest.raises(restart.StopRequested):
        restart.load_files(spark, raw, TableStore(spark, tmp_folder), base, jobs.RUN_TIME, stop_after=1)
    again = TableStore(spark, tmp_folder)
    assert as_set(again.read(restart.LOADED)) == {(files[0],)}
    restart.load_files(spark, raw, again, base, jobs.RUN_TIME)
    assert as_set(again.read(restart.LOADED)) == {(f,) for f in files}
    assert again.versions("cme_events") == [*range(1, len(files) + 2)]  # the base and one commit a file


def test_damaged_workbooks_are_unreadable_not_fatal():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", "<workbook/>" * 50)
        z.writestr("xl/worksheets/sheet1.xml", "<worksheet/>" * 50)
    whole = buffer.getvalue()
    damaged = bytearray(whole)  # bytes deliberately changed for the test
    at = whole.index(b"xl/workbook.xml") + len("xl/workbook.xml")
    damaged[at:at + 8] = b"\xff" * 8
    encrypted = bytearray(whole)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = whole.find(mark)
        while at >= 0:
            encrypted[at + flags] |= 1
            at = whole.find(mark, at + 1)
    for content in (damaged, encrypted):
        with pytest.raises(UnreadableWorkbook):
            list(first_sheet_rows(bytes(content)))


def test_a_folder_without_a_real_month_is_no_late_file(spark):
    rows = spark.createDataFrame([("landing/cme/2024/13/a.xlsx", "2025-01-01", 1), ("landing/cme/2024/12/b.xlsx", "2025-01-01", 2)],
                                 "source_file string, landed_at string, row_id long")
    late = reports.late_file_report(rows.withColumn("landed_at", F.to_timestamp("landed_at"))).collect()
    assert [r["source_file"] for r in late] == ["landing/cme/2024/12/b.xlsx"]


def test_audit_columns_are_left_to_the_database():
    statement = merge_statement("t", "s", ["k", "v", "created_at", "updated_at"], ["k"])
    assert statement.count("updated_at") == 1 and "created_at" not in statement


def test_rejects_of_every_run_stay(spark, data_root, tmp_folder):
    folder = f"{data_root}/sf0.001"
    expected = as_set(jobs.staging_rejects(spark, folder))
    later = jobs.RUN_TIME + timedelta(days=1)
    jobs.cme_full_load(spark, folder, store_dir=tmp_folder)
    jobs.cme_full_load(spark, folder, store_dir=tmp_folder, run_time=later)
    stored = TableStore(spark, tmp_folder).read("staging_rejects")
    for run_time in (jobs.RUN_TIME, later):
        assert as_set(stored.where(F.col("run_time") == F.lit(run_time)).drop("run_time")) == expected
    assert stored.count() == 2 * len(expected) > 0


def written(folder, table):
    """Rows in each part of a stored table, oldest first."""
    parts = sorted(p for p in os.listdir(f"{folder}/{table}") if p.startswith("part-"))
    return [pq.read_table(f"{folder}/{table}/{p}").num_rows for p in parts]


def test_a_load_writes_its_own_rows_only(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    many = spark.range(1000).selectExpr("string(id) k", "'old' v")
    few = spark.range(990, 1005).selectExpr("string(id) k", "'new' v")
    append_new(store, "a", many, "k")
    assert append_new(store, "a", few, "k").where("v = 'new'").count() == 5
    upsert(store, "u", many, "k", T0)
    out = upsert(store, "u", few, "k", T1)
    assert written(tmp_folder, "a") == [1000, 5] and written(tmp_folder, "u") == [1000, 15]
    rows = as_set(out)
    assert len(rows) == out.count() == 1005 and sum(r[1] == "new" for r in rows) == 15
    # One part holds the same rows afterwards, and later loads go on from it.
    assert sorted(store.compact(most_parts=1)) == ["a", "u"]
    assert store.versions("u") == [3] and as_set(store.read("u")) == rows
    again = upsert(store, "u", few, "k", T1)
    assert as_set(again) == rows


def test_tables_change_together(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    one, two = (spark.createDataFrame([(i,)], "k int") for i in (1, 2))
    store.commit({n: store.add(n, one) for n in "ab"})
    view = store.tables()
    added = {"a": store.add("a", two)}
    assert as_set(store.read("a")) == {(1,)}  # written, but not committed yet
    store.commit(added | {"b": store.add("b", two)})
    assert as_set(store.read("a")) == as_set(store.read("b")) == {(1,), (2,)}
    assert as_set(store.read("a", view)) == as_set(store.read("b", view)) == {(1,)}


def test_a_stopped_load_leaves_all_tables_as_they_were(spark, data_root, tmp_folder, monkeypatch):
    folder = f"{data_root}/sf0.001"
    jobs.cme_full_load(spark, folder, store_dir=tmp_folder)
    before = TableStore(spark, tmp_folder).tables()

    def stopped(self, changes):
        raise KeyboardInterrupt
    with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
        stop.setattr(TableStore, "commit", stopped)
        jobs.cme_full_load(spark, folder, store_dir=tmp_folder)
    assert TableStore(spark, tmp_folder).tables() == before
