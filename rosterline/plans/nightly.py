"""Nightly loads that continue stored tables, each taking only new files.

Every file gets the number of the run that first saw it, kept in the store's
table ``taken_files``. A loaded table carries the number of its run in the same
commit as the rows. So a run that was stopped, or one table that
failed, leaves older files due for the next run, and loading them again
changes nothing in the tables that had them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans import pipeline
from rosterline.schema import LOAD_ORDER
from rosterline.sinks.store import TableStore
from rosterline.sources import workbooks

TAKEN = "taken_files"
REPORT_SCHEMA = "run_time timestamp, table_name string, inserted long, updated long, stored long"


def _take(store: TableStore, paths: DataFrame) -> tuple[DataFrame, int]:
    """Record the files not seen before under a new run; the files due, and
    the number of the run."""
    finished = min(int(store.note(name) or 0) for name in LOAD_ORDER)
    run = int(store.note(TAKEN) or 0) + 1
    taken = store.read(TAKEN)
    fresh = paths.distinct()
    if taken is not None:
        fresh = fresh.join(taken, "path", "left_anti")
    store.commit({TAKEN: store.add(TAKEN, fresh.withColumn("run", F.lit(run)), note=str(run))})
    return store.read(TAKEN).filter(F.col("run") > finished).select("path"), run


def _stored_rows(store: TableStore) -> dict[str, int]:
    view = store.tables()
    return {name: pipeline.count_stored(store, name, view).first()["rows"] if name in view else 0 for name in LOAD_ORDER}


def load_new_files(spark: SparkSession, files: DataFrame, sheet_rows: Callable[[DataFrame], DataFrame],
                   store: TableStore, run_folder: str, run_time: datetime, source: str = "cme",
                   therapeutic_area: str = "oncology") -> DataFrame:
    """One run over the inputs whose ``path`` no earlier run took.
    ``sheet_rows`` turns the inputs taken into raw sheet rows. Reports, per
    table, the keys added, the keys of the run stored before (activities
    stay untouched and count none) and the rows now stored."""
    before = _stored_rows(store)
    due, run = _take(store, files.select("path"))
    built, after = {}, before
    if not due.isEmpty():
        report = pipeline.full_load(spark, sheet_rows(files.join(due, "path", "left_semi")), store, run_folder,
                                    run_time, source=source, therapeutic_area=therapeutic_area, note=str(run))
        built = {r["table_name"]: r["keys"] or 0 for r in report.collect() if r["status"] == "success"}
        store.compact()
        after = _stored_rows(store)
    rows = []
    for name in LOAD_ORDER:
        inserted = after[name] - before[name]
        updated = 0 if name == "cme_events" else built.get(name, 0) - inserted
        rows.append((run_time, name, inserted, updated, after[name]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def decoded_once(spark: SparkSession, store: TableStore, folder: str) -> Callable[[DataFrame], DataFrame]:
    """Reads workbooks into sheet rows, decoding each once, and stores the
    files that cannot be loaded as ``quarantined_files``."""
    def read(files: DataFrame) -> DataFrame:
        workbooks.decode_workbooks(files).write.parquet(f"{folder}/decoded")
        decoded = spark.read.parquet(f"{folder}/decoded")
        store.commit({"quarantined_files": store.add("quarantined_files", workbooks.quarantine(decoded), "path")})
        return workbooks.as_sheet_rows(workbooks.folder_scan(decoded))
    return read
