"""Jobs without a reference statement, checked against the laws they must
keep and against brute-force versions built from the same tables."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import staging, tables
from rosterline.sources import tables as inputs

DATASETS = ["sf0.001", "odd"]
SPLIT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def keys(df, key="transaction_id"):
    return {r[0] for r in df.select(key).collect()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_load_report_within_five_percent(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    exact = {r.table_name: (r.rows, r.keys) for r in jobs.load_report(spark, d).collect()}
    approx = {r.table_name: (r.rows, r.approx_keys) for r in jobs.approx_load_report(spark, d).collect()}
    assert set(exact) == set(approx)
    for name, (rows, k) in exact.items():
        assert approx[name][0] == rows
        assert abs(approx[name][1] - k) <= 0.05 * k, name


@pytest.mark.parametrize("dataset", DATASETS)
def test_full_load_reports_every_table(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    report = {r.table_name: r for r in jobs.cme_full_load(spark, d).collect()}
    counts = {r.table_name: r for r in jobs.load_report(spark, d).collect()}
    assert len(report) == 9
    for name, r in report.items():
        assert r.status == "success"
        assert r.rows == r.keys == counts[name].rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_incremental_profile_load(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    out = jobs.incremental_profile_load(spark, d)
    assert keys(out) == keys(jobs.hcp_profile(spark, d))
    assert out.count() == len(keys(out))
    raw = inputs.sheet_rows(spark, d)
    late = keys(tables.hcp_profile(staging.stage(raw.filter(F.col("landed_at") >= F.lit(SPLIT)))))
    for r in out.collect():
        created = r.created_at.replace(tzinfo=timezone.utc)
        updated = r.updated_at.replace(tzinfo=timezone.utc)
        if r.transaction_id in late:
            assert updated == jobs.RUN_TIME
        else:
            assert created == updated == SPLIT


def test_incremental_full_load_keys(spark, data_root):
    d = f"{data_root}/odd"
    counts = {r.table_name: r.rows for r in jobs.incremental_full_load(spark, d).collect()}
    built = tables.build_all(staging.stage(inputs.sheet_rows(spark, d)))
    from rosterline.schema import TABLE_KEYS
    for name, df in built.items():
        if name == "cme_events":
            assert counts[name] == jobs.event_append_new(spark, d).count()
        else:
            assert counts[name] == len(keys(df, TABLE_KEYS[name])), name


def test_workbook_full_load_matches_staging_of_scanned_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    report = {r.table_name: r for r in jobs.workbook_full_load(spark, d).collect()}
    from rosterline.sources import workbooks
    raw = workbooks.as_sheet_rows(jobs.workbook_folder_scan(spark, d))
    built = tables.build_all(staging.stage(raw))
    for name, df in built.items():
        assert report[name].status == "success"
        assert report[name].rows == df.count(), name
    # A workbook delivered twice under two paths adds no keys.
    once = raw.filter(~F.col("source_file").contains(" (1)"))
    assert keys(tables.cme_events(staging.stage(once))) == keys(built["cme_events"])
