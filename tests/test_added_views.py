"""The crosswalk, key map, preview and headcount views against results worked
out by hand or recounted in plain Python. All names and numbers are made up."""

import collections
import datetime

from rosterline import jobs
from rosterline.plans import audits, reports, tables

EVENT = ("transaction_id string, therapeutic_area string, sponsor string, cme_name string, topic string, "
         "year date, cme_url string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_credentials_split_into_degrees(spark):
    staged = spark.createDataFrame(
        [("a", "MD, PhD"), ("a", "md,phd"), ("b", " PhD, and MD "), ("c", "PA-C"), ("d", " \t"), ("e", None)],
        "source_id string, credential string")
    assert rows_of(tables.credential_items(staged)) == [
        ("a", "md"), ("a", "phd"), ("b", "md"), ("b", "phd"), ("c", "pa-c")]


def test_provider_numbers_show_split_and_merged_people(spark):
    staged = spark.createDataFrame(
        [("1234567890", "a"), (" 1234567890.0 ", "a"), ("1234567890", "b"), ("9999999999", "b"),
         ("123", "a"), ("12345678901", "a"), (None, "c"), ("n/a", "c")], "npi string, source_id string")
    assert rows_of(audits.npi_crosswalk(audits.provider_numbers(staged))) == [
        ("1234567890", "a", 2, 2, 1), ("1234567890", "b", 1, 2, 2), ("9999999999", "b", 1, 1, 2)]


def test_keys_split_by_white_space_map_to_the_first(spark):
    def row(i, title, place, city=None):
        return (i, "Norvale", title, None, "2021", None, place, city, None, None)
    rows = spark.createDataFrame(
        [row(5, "Lung Forum", "Elm  Clinic"), row(3, "Lung  Forum ", "Elm Clinic"), row(4, "lung forum", None),
         row(1, "Other", "Oak", "Bern"), row(2, None, "Oak")],
        "row_id long, sponsor string, cme_name string, topic string, year string, cme_url string, "
        "affiliation string, city string, state string, country string")
    found = collections.defaultdict(set)
    for table, key, kept in rows_of(audits.split_key_map(rows)):
        found[table, kept].add(key)
    assert {table: len(keys) for (table, _), keys in found.items()} == {"cme_events": 2, "affiliation_master": 2}
    assert all(kept in keys for (_, kept), keys in found.items())
    first = tables.cme_events(rows.filter("row_id = 3")).first()["transaction_id"]
    assert ("cme_events", first) in found


def test_preview_names_new_changed_and_missing_activities(spark):
    year = datetime.date(2021, 1, 1)
    stored = [("same", "o", "s", None, "t", year, None), ("old", "o", "s", "n", "t", year, "u"),
              ("both", "o", "s", "n", None, None, "u")]
    built = [stored[0], ("both", "o", "S", "n", None, year, "u"), ("fresh", "o", None, "n", "t", None, None)]
    out = reports.event_load_preview(spark.createDataFrame(stored, EVENT), spark.createDataFrame(built, EVENT))
    assert rows_of(out) == [("both", "changed", ["sponsor", "year"]), ("fresh", "new", []), ("old", "stored_only", [])]


def test_headcount_equals_a_plain_recount(spark, data_root):
    folder = f"{data_root}/sf0.001"
    people, served = collections.defaultdict(set), collections.defaultdict(set)
    for r in jobs.hcp_affiliation(spark, folder).filter("affiliation_id is not null").collect():
        people[r["affiliation_id"]].add(r["source_id"])
    for r in jobs.hcp_membership(spark, folder).collect():
        served[r["source_id"]].add(r["member_of"])
    expected = sorted((a, len(p), len(set().union(*(served[x] for x in p)))) for a, p in people.items())
    assert rows_of(jobs.institution_headcount(spark, folder)) == expected


def test_preview_of_the_given_tables_agrees_with_the_append(spark, data_root):
    folder = f"{data_root}/sf0.001"
    new = jobs.event_load_preview(spark, folder).filter("change = 'new'").count()
    stored = spark.read.parquet(f"{folder}/cme_event_store.parquet").count()
    assert jobs.event_append_new(spark, folder).count() == stored + new
