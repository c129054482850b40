"""Nightly loads of a workbook folder. The rosters are made up for the test."""

from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import tables
from rosterline.schema import LOAD_ORDER, SHEET_HEADERS
from rosterline.sinks.store import TableStore
from tests.test_workbooks import workbook


def put(folder, name, people):
    rows = [(1, list(SHEET_HEADERS))]
    rows += [(i + 2, [f"{person} {i}" for i in range(len(SHEET_HEADERS))]) for i, person in enumerate(people)]
    with open(f"{folder}/{name}", "wb") as out:
        out.write(workbook(rows))


def counts(report):
    return {r["table_name"]: (r["inserted"], r["updated"], r["stored"]) for r in report.collect()}


def test_a_run_takes_only_new_files_and_retries_a_failed_table(spark, tmp_path, monkeypatch):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    landing.mkdir()
    put(landing, "a.xlsx", ["ann", "bob"])
    (landing / "notes.txt").write_text("not a workbook")
    with monkeypatch.context() as broken:
        build = tables.hcp_contact
        broken.setattr(tables, "hcp_contact", lambda *a: build(*a).withColumn(
            "contact", F.raise_error(F.lit("this table fails")).cast("string")))
        first = counts(jobs.landing_folder_load(spark, str(landing), store_dir=store))
    assert first.pop("hcp_contact") == (0, 0, 0)
    assert len(first) == 8 and all(n > 0 and n == stored and old == 0 for n, old, stored in first.values())

    second = counts(jobs.landing_folder_load(spark, str(landing), store_dir=store))
    assert second.pop("hcp_contact") == (2, 0, 2)
    assert {name: (n, stored) for name, (n, _, stored) in second.items()} == {
        name: (0, stored) for name, (*_, stored) in first.items()}

    put(landing, "b.xlsx", ["bob", "cid", "dee"])
    third = counts(jobs.landing_folder_load(spark, str(landing), store_dir=store))
    assert third["hcp_profile"][0] + third["hcp_profile"][1] == 3
    fourth = counts(jobs.landing_folder_load(spark, str(landing), store_dir=store))
    assert fourth == {name: (0, 0, third[name][2]) for name in LOAD_ORDER}
    assert [r["path"].rsplit("/", 1)[1] for r in TableStore(spark, store).read("quarantined_files").collect()] == ["notes.txt"]
