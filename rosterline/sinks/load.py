"""Keyed loads into a ``TableStore``: append-new and upsert.

Both write the batch alone, as a further part of the table. Appending reads only
the stored keys, to leave out rows whose key is stored. An upsert reads nothing: the
store takes the newest row of each key when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.years import year_date
from rosterline.sinks.store import TableStore


def typed_events(events: DataFrame, run_time: datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Activity rows in stored form: the year as 1 January of a four-digit
    year text (else null), audit times set to the run time. Texts are not
    cut to length; ``constraint_violations`` reports long ones. ``keep`` names
    further columns to keep."""
    t = F.lit(run_time).cast("timestamp")
    return events.select(
        "transaction_id", "therapeutic_area", "sponsor", "cme_name", "topic",
        year_date("year").alias("year"), "cme_url",
        t.alias("created_at"), t.alias("updated_at"), *keep)


def with_audit(df: DataFrame, run_time: datetime) -> DataFrame:
    t = F.lit(run_time).cast("timestamp")
    return df.withColumns({"created_at": t, "updated_at": t})


def unseen(store: TableStore, name: str, batch: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose key the table does not have."""
    stored = store.read(name)
    return batch if stored is None else batch.join(stored.select(key), key, "left_anti").select(*stored.columns)


def append_new(store: TableStore, name: str, batch: DataFrame, key: str,
               note: str | None = None) -> DataFrame:
    """Append unseen keys of ``batch`` to stored table ``name``; a rerun of
    the same batch adds nothing. ``note`` is committed with the rows."""
    store.commit({name: store.add(name, unseen(store, name, batch, key), note=note)})
    return store.read(name)


def upsert(store: TableStore, name: str, batch: DataFrame, key: str, run_time: datetime,
           note: str | None = None) -> DataFrame:
    """Upsert ``batch``, one row per ``key``, into stored table ``name``: its
    rows are added or replace those of the same key, and nothing is deleted.
    ``updated_at`` is the run time and ``created_at`` that of the key's first
    run; ``note`` is committed with the rows."""
    store.commit({name: store.add(name, with_audit(batch, run_time), key, note)})
    return store.read(name)
