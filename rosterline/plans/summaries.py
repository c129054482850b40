"""Counts of distinct people, activities and institutions from stored summaries.

A load adds one small sketch per landing month and kind of key. Sketches merge, so the
distinct keys of any span of months follow from those of its months, whatever loads
they came with, and no row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.plans import recipes
from rosterline.plans.reports import utc_date
from rosterline.sinks.store import TableStore

TABLE = "landing_summaries"
KINDS = ["people", "activities", "institutions"]
# 2^14 registers, 16 KB: a standard error of 0.8%.
LOG_REGISTERS = 14


def monthly_summaries(rows: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """One row per landing month (UTC) of identified rows that kept ``landed_at``:
    ``month`` and a sketch of each kind of key. Rows without a landing time have no month."""
    keys = (rows.filter(F.col("landed_at").isNotNull())
            .withColumns({"activities": recipes.event_key(therapeutic_area), **recipes.folded_location()})
            .select(F.trunc(utc_date("landed_at"), "month").alias("month"), F.col("source_id").alias("people"),
                    "activities", recipes.affiliation_id().alias("institutions")))
    return keys.groupBy("month").agg(*[F.hll_sketch_agg(k, LOG_REGISTERS).alias(k) for k in KINDS])


def add_summaries(store: TableStore, rows: DataFrame, therapeutic_area: str = "oncology") -> None:
    """Store the summaries of a load beside those of earlier loads. Rows that were
    loaded before change no count."""
    store.commit({TABLE: store.add(TABLE, monthly_summaries(rows, therapeutic_area))})


def span_counts(summaries: DataFrame) -> DataFrame:
    """Per span of months, ``first_month`` to ``last_month``, about how many distinct
    keys of each kind its rows have. Spans begin and end in months that have rows."""
    months = summaries.groupBy("month").agg(*[F.hll_union_agg(k).alias(k) for k in KINDS])
    first = summaries.agg(F.min("month").alias("_from"))
    starts = months.select(F.col("month").alias("first_month"))
    # Each month counts in the spans that begin in it or before; one pass over the
    # months from a start merges them one by one.
    reach = months.join(F.broadcast(first), F.col("month") >= F.col("_from")).select(
        "month", *KINDS, F.explode(F.sequence("_from", "month", F.expr("interval 1 month"))).alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return reach.join(starts, "first_month", "left_semi").select(
        "first_month", F.col("month").alias("last_month"),
        *[F.hll_sketch_estimate(F.hll_union_agg(k).over(so_far)).cast("double").alias(k) for k in KINDS])
