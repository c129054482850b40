"""Column expressions against the Python string semantics they mirror."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterline.functions import (
    canonical_number_text,
    clean_name_part,
    fold,
    has_text,
    name_parts,
    name_parts_as_written,
    null_marker,
    specialty_items,
    strip,
    year_date,
)

# Python's str.strip() and str.isspace() are the reference for white space.
TEXTS = [" a ", "\ta ", " x y　", "a\n", "\x1cb\x1f", "", "  ", "plain"]


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr.alias("r")).first().r


@pytest.mark.parametrize("text", TEXTS)
def test_strip_matches_python(spark, text):
    assert one(spark, strip(F.col("v")), text) == text.strip()
    assert one(spark, fold(F.col("v")), text) == text.lower().strip()
    assert one(spark, has_text(F.col("v")), text) == (text.strip() != "")


def test_clean_name_part(spark):
    assert one(spark, clean_name_part(F.col("v")), " José ") == "jos"
    assert one(spark, clean_name_part(F.col("v")), "O'Neil-Smith.") == "oneilsmith"
    assert one(spark, clean_name_part(F.col("v")), "明") == ""
    assert one(spark, clean_name_part(F.col("v")), None) is None


@pytest.mark.parametrize("name,parts", [
    ("Ann B. Lee", ("ann", "b", "lee")),
    ("Dr. Kim Lee Jr.", ("dr", "kim", "jr")),
    ("  Kim\tRoe ", ("kim", None, "roe")),
    ("Cher", ("cher", None, "cher")),
])
def test_name_parts(spark, name, parts):
    cols = name_parts(F.col("v"))
    row = spark.createDataFrame([(name,)], "v string").select(*[c.alias(k) for k, c in cols.items()]).first()
    assert tuple(row) == parts


def test_name_parts_as_written(spark):
    cols = name_parts_as_written(F.col("v"))
    row = spark.createDataFrame([("Sam Roe ",)], "v string").select(*[c.alias(k) for k, c in cols.items()]).first()
    assert tuple(row) == ("sam", "roe", "")


@pytest.mark.parametrize("text,items", [
    ("Oncology, and Hematology", ["oncology", "hematology"]),
    ("Radiology and,", ["radiology"]),
    (", ,", []),
    ("Head and Neck Surgery", ["head and neck surgery"]),
    ("and gland surgery", ["gland surgery"]),
])
def test_specialty_items(spark, text, items):
    assert one(spark, specialty_items(F.col("v")), text) == items


@pytest.mark.parametrize("raw,text,date", [
    ("2021", "2021", "2021-01-01"), ("2021.0", "2021", "2021-01-01"),
    ("TBD", "TBD", None), (" 2021", " 2021", None), ("12.0", "12", None),
])
def test_years(spark, raw, text, date):
    assert one(spark, canonical_number_text(F.col("v")), raw) == text
    got = one(spark, year_date(canonical_number_text(F.col("v"))), raw)
    assert (str(got) if got else None) == date


def test_markers_are_exact(spark):
    for marker in ["N/A", "nan", "None", "", "#N/A N/A"]:
        assert one(spark, null_marker(F.col("v")), marker) is None
    for kept in ["none", " N/A", "TBD", "  "]:
        assert one(spark, null_marker(F.col("v")), kept) == kept


ALPHABET = "aBz09 .-'\t\n\r\x0b\x0c\xa0 　 \x1c\x1f\x85ÉéßİΣς明Kx"


def python_parts(name):
    tokens = name.strip().split()

    def clean(t):
        return None if t is None else re.sub(r"[^A-Za-z0-9\s]", "", t.lower().strip())

    return (clean(tokens[0]), clean(tokens[1] if len(tokens) > 2 else None), clean(tokens[-1]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=40, max_size=40))
def test_expressions_follow_python_string_semantics(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parts = name_parts(F.col("v"))
    rows = df.select(
        "v", strip(F.col("v")).alias("s"), fold(F.col("v")).alias("f"), has_text(F.col("v")).alias("h"),
        clean_name_part(F.col("v")).alias("c"),
        *[F.when(has_text(F.col("v")), c).alias(k) for k, c in parts.items()]).collect()
    for r in rows:
        v = r.v
        assert r.s == v.strip(), repr(v)
        assert r.f == v.lower().strip(), repr(v)
        assert r.h == (v.strip() != ""), repr(v)
        assert r.c == re.sub(r"[^A-Za-z0-9\s]", "", v.lower().strip()), repr(v)
        if v.strip():
            assert (r.hcp_first_name, r.hcp_middle_name, r.hcp_last_name) == python_parts(v), repr(v)
