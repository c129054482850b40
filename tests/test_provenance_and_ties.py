"""Key provenance and sponsor ties against plain recomputation."""

import re

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import disclosures, provenance, staging, tables
from rosterline.schema import TABLE_KEYS
from rosterline.sources.tables import sheet_rows


def table_keys(raw):
    """All (table, key) of the nine tables built from raw rows."""
    out = None
    for name, table in tables.build_all(staging.stage(raw)).items():
        keys = table.select(F.lit(name).alias("t"), F.col(TABLE_KEYS[name]).alias("k"))
        out = keys if out is None else out.union(keys)
    return {tuple(r) for r in out.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawing_a_file_loses_its_own_keys(spark, data_root, folder):
    raw = sheet_rows(spark, f"{data_root}/{folder}").cache()
    impact = provenance.file_withdrawal_impact(raw).collect()
    files = sorted({r["source_file"] for r in impact})
    everything = table_keys(raw)
    for file in (files[0], files[len(files) // 2]):
        own, rest = table_keys(raw.where(F.col("source_file") == file)), table_keys(raw.where(F.col("source_file") != file))
        found = {r["table_name"]: (r["keys"], r["only_here"]) for r in impact if r["source_file"] == file}
        lost = everything - rest
        assert found == {t: (sum(k[0] == t for k in own), sum(k[0] == t for k in lost)) for t in {k[0] for k in own}}
    raw.unpersist()


def test_replayed_rows_change_nothing(spark, data_root):
    raw = sheet_rows(spark, f"{data_root}/sf0.001").limit(300)
    once, twice = provenance.file_withdrawal_impact(raw), provenance.file_withdrawal_impact(raw.union(raw))
    assert {tuple(r) for r in once.collect()} == {tuple(r) for r in twice.collect()}


def names(sponsor, text):
    return any((i == 0 or not text[i - 1].isalnum()) and not text[i + len(sponsor):][:1].isalnum()
               for i in (m.start() for m in re.finditer(f"(?={re.escape(sponsor)})", text)))


def plain_ties(rows):
    """rows: (person, activity, sponsor, disclosure), the texts folded."""
    told = {}
    for person, _, _, text in rows:
        told.setdefault(person, set()).add(text or "")
    out = {}
    for person, activity, sponsor, text in rows:
        if sponsor and any(names(sponsor, t) for t in told[person]):
            key = (person, activity, sponsor)
            out[key] = out.get(key, False) or names(sponsor, text or "")
    return {(*k, v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ties_equal_a_full_comparison(spark, data_root, folder):
    staged = jobs._staged(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in disclosures.appearances(staged).collect()]
    got = [tuple(r) for r in jobs.sponsor_tie_disclosures(spark, f"{data_root}/{folder}").collect()]
    assert len(set(got)) == len(got) and set(got) == plain_ties(rows) and got


def test_ties_of_odd_names(spark):
    # Invented sponsors and disclosures.
    rows = [("p1", "a1", "norvale health", "consultant: norvale health, speaker"), ("p1", "a2", "norvale health", "none"),
            ("p1", "a3", "norvale", None), ("p1", "a3", "vale", "x"), ("p2", "a1", "a.b+ (c)", "from a.b+ (c)."),
            ("p2", "a1", "a.b+ (c", "a.b+ (c2"), ("p3", "a1", "&&", "with && partly"), ("p3", "a2", "é&co", "caf\u00e9&co é&co"),
            ("p4", "a1", "one two three four", "one two three five"), ("p4", "a2", "one two three four", "one two three four"),
            ("p5", "a1", None, "norvale health"), ("p5", "a1", r"x\e y", r"is x\e y")]
    df = spark.createDataFrame(rows, "source_id string, transaction_id string, sponsor string, disclosure string")
    got = disclosures.sponsor_ties(df, disclosures.named_sponsors(df))
    assert {tuple(r) for r in got.collect()} == plain_ties(rows)
