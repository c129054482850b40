"""Copy removal and keyed tables move no more than they need, with the same rows."""

import re
import tracemalloc

from pyspark.sql import functions as F

from rosterline.functions.keys import hash_key, packed, unpacked
from rosterline.operators.dedup import distinct_keep_least, distinct_long_rows, first_texts_per_key, one_copy_each
from rosterline.plans import staging
from rosterline.schema import SHEET_ROW_COLUMNS
from rosterline.sinks.store import Table, newer_parts
from rosterline.sources import workbooks
from tests.test_workbooks import large_workbook


def test_first_texts_keep_nulls_cuts_and_order(spark):
    rows = [("p", 3, "ab", "c"), ("p", 2, "a", "bc"), ("p", 5, "x", "None"), ("p", 4, "x", None), ("q", 1, "é", "")]
    df = spark.createDataFrame(rows, "id string, row_id long, a string, b string")
    out = first_texts_per_key(df, ["id"], {"a": "", "b": "None"}, "row_id")
    assert {tuple(r) for r in out.collect()} == {("p", "a", "bc"), ("p", "x", None), ("q", "é", "")}
    # No row is sorted: the aggregation combines numbers in a hash table.
    assert "SortAggregate" not in out._jdf.queryExecution().toString()


def test_packed_keys_come_back(spark):
    keys = spark.range(3).select(hash_key(F.col("id").cast("string")).alias("k"))
    assert keys.filter(unpacked(packed("k")) == F.col("k")).count() == 3
    assert keys.filter(F.octet_length(packed("k")) == 32).count() == 3


def test_copies_go_to_more_tasks_than_splits(spark):
    df = spark.createDataFrame([(i % 50, str(i % 50)) for i in range(200)], "row_id long, v string").coalesce(2)
    out = one_copy_each(df, "row_id")
    assert out.rdd.getNumPartitions() == 16
    assert sorted(map(tuple, out.collect())) == [(i, str(i)) for i in range(50)]


def test_file_records_hold_no_rows():
    content = large_workbook(19_000)
    tracemalloc.start()
    records = list(workbooks.file_record("a", 0, content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["status"] for r in records] == ["ok"] and peak < 2_000_000
    damaged = list(workbooks.file_record("a", 0, large_workbook(50, "<row")))
    assert [r["status"] for r in damaged] == ["unreadable"]


def test_newer_parts():
    before = {"t": Table((1, 2)), "u": Table((1,))}
    after = {"t": Table((1, 2, 3)), "u": Table((2,)), "v": Table((1,))}
    assert {n: t.parts for n, t in newer_parts(before, after).items()} == {"t": (3,), "u": (2,), "v": (1,)}


def test_long_rows_are_compared_by_digest(spark):
    rows = [(4, "x", None), (2, "x", None), (2, "x", None), (3, None, "x"), (5, "y", "z")]
    df = spark.createDataFrame(rows, "row_id long, a string, b string")
    out = distinct_long_rows(df, ["a", "b"], "row_id", F.sha2(F.to_json(F.struct("a", "b")), 256))
    expected = [("x", None, 2), (None, "x", 3), ("y", "z", 5)]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[2]) == expected
    assert sorted(map(tuple, distinct_keep_least(df, ["a", "b"], "row_id").collect()), key=lambda r: r[2]) == expected


def hashed_texts(df):
    """The grouping keys of the hash tables in a plan, which hold every distinct value of a task."""
    return re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())


def two_copies(spark):
    return spark.createDataFrame([(i, *["text"] * len(SHEET_ROW_COLUMNS)) for i in (2, 1)],
                                 ", ".join(["row_id long", *[f"{c} string" for c in SHEET_ROW_COLUMNS]]))


def test_staging_holds_no_texts_of_an_input_split(spark):
    raw = two_copies(spark)
    staged = staging.stage(raw)
    assert [r.row_id for r in staged.collect()] == [1]
    keys = hashed_texts(staged) + hashed_texts(staging.staging_rejects(raw))
    assert keys and not any("overview" in k for k in keys)
    # Whole rows are compared only after they were dealt to more tasks.
    plan = staging.distinct_sheet_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan[plan.rindex("Exchange"):].partition("HashAggregate")[2]
