"""Restartable file-by-file load of activities.

Roster files are loaded in order of landing time (then path). The activities of
a file are appended to the stored activity table (keys not yet stored only), and
the file to the table ``loaded_files``, with one commit. So a stop at any
point leaves whole files stored, and a restarted run takes those that are missing.

The activities of all files due are built in one pass, one row per commit and key;
each commit then stores its own. ``files_per_commit`` and ``rows_per_commit`` store
several consecutive files at once, to cut overhead when files are many and small; the
result is the same for any number, because each key still takes its row from the first
file holding it (ordering rows by place of the file, then row_id).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.plans import staging, tables
from rosterline.schema import STORED_EVENT_COLUMNS
from rosterline.session import new_run_folder
from rosterline.sinks.load import typed_events, unseen
from rosterline.sinks.store import TableStore

LOADED = "loaded_files"


class StopRequested(Exception):
    """Raised by ``load_files`` after ``stop_after`` files, to emulate a stop."""


def pending_files(raw: DataFrame, store: TableStore, files_per_commit: int = 1,
                  rows_per_commit: int | None = None) -> DataFrame:
    """``source_file`` and ``place`` of the files not loaded yet, in load order
    (landing time, then path) from 0, and the ``commit`` that stores each.

    A commit takes ``files_per_commit`` files, or with ``rows_per_commit`` as many times
    that number as hold about so many rows."""
    files = raw.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    loaded = store.read(LOADED)
    if loaded is not None:
        files = files.join(loaded, "source_file", "left_anti")
    # One small row per file is all that one task sorts here.
    place = F.row_number().over(Window.orderBy("landed_at", "source_file")) - 1
    files = files.withColumn("place", place).withColumn("commit", F.floor(F.col("place") / files_per_commit))
    if rows_per_commit:
        up_to_here = F.sum("rows").over(Window.orderBy("commit"))
        files = files.withColumn("commit", F.floor((up_to_here - 1) / rows_per_commit))
    return files.select("source_file", "place", "commit")


def load_files(spark: SparkSession, raw: DataFrame, store: TableStore, base: DataFrame,
               run_time: datetime, source: str = "cme", therapeutic_area: str = "oncology",
               files_per_commit: int = 1, stop_after: int | None = None,
               rows_per_commit: int | None = None) -> DataFrame:
    """Load every file not yet recorded, in order, and return the stored
    activity table. ``stop_after`` stops (raising ``StopRequested``) after
    that many files have been loaded in this call."""
    if not store.has("cme_events"):
        store.write("cme_events", base.select(*STORED_EVENT_COLUMNS))
    folder = new_run_folder(spark, "restart")
    pending_files(raw, store, files_per_commit, rows_per_commit).write.parquet(f"{folder}/pending")
    pending = spark.read.parquet(f"{folder}/pending")
    sizes = [(r["commit"], r["count"]) for r in pending.groupBy("commit").count().orderBy("commit").collect()]
    n, loaded, commits = sum(files for _, files in sizes), 0, []
    for commit, files in sizes:
        commits.append(commit)
        loaded += files
        if stop_after is not None and loaded >= stop_after:
            break
    if commits:
        # Copy removal within a file never changes which row of the file comes
        # first for a key, so identified rows stand in for per-file staging.
        due = pending.filter(F.col("commit") <= commits[-1])
        rows = raw.join(F.broadcast(due), "source_file").withColumn("row_id", F.struct("place", "row_id"))
        events = tables.cme_events(staging.identified_rows(rows, source, keep=("commit",)), therapeutic_area, within=("commit",))
        events = typed_events(events, run_time, keep=("commit",))
        # Rows of one commit go to one file: they are few, one per activity.
        events.repartition("commit").write.partitionBy("commit").parquet(f"{folder}/events")
        events = spark.read.schema(events.schema).parquet(f"{folder}/events")
    for commit in commits:
        new = unseen(store, "cme_events", events.filter(F.col("commit") == commit).select(*STORED_EVENT_COLUMNS), "transaction_id")
        files = pending.filter(F.col("commit") == commit).select("source_file")
        store.commit({"cme_events": store.add("cme_events", new), LOADED: store.add(LOADED, files)})
        store.compact()
    if loaded < n:
        raise StopRequested(f"stopped after {loaded} files")
    return store.read("cme_events")
