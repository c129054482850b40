"""Stored tables: append-new, keyed upsert with audit times, typed years,
constraint checks, and the streaming and restartable activity loads."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.plans import reports
from rosterline.sinks.load import append_new, typed_events, upsert
from rosterline.sinks.store import TableStore
from rosterline.sources import tables as inputs
from rosterline.streaming import event_ingest, restart

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2025, 10, 1, tzinfo=timezone.utc)


def test_append_new_twice_adds_nothing(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    batch = spark.createDataFrame([("k1", "a"), ("k2", "b")], "k string, v string")
    first = append_new(store, "t", batch, "k")
    again = append_new(store, "t", batch.withColumn("v", F.lit("changed")), "k")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert store.versions("t") == [1, 2]


def test_upsert_keeps_creation_time(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    upsert(store, "t", spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string"), "k", T0)
    out = upsert(store, "t", spark.createDataFrame([("2", "B"), ("3", "c")], "k string, v string"), "k", T1)
    got = {r.k: (r.v, r.created_at, r.updated_at) for r in out.collect()}
    as_utc = {k: (v, c.replace(tzinfo=timezone.utc), u.replace(tzinfo=timezone.utc))
              for k, (v, c, u) in got.items()}
    assert as_utc == {"1": ("a", T0, T0), "2": ("B", T0, T1), "3": ("c", T1, T1)}
    assert out.columns == ["k", "v", "created_at", "updated_at"]


def test_typed_years(spark):
    events = spark.createDataFrame(
        [("a", "oncology", "s", "n", "t", "2021", "u"), ("b", "oncology", "s", "n", "t", "2021.0", "u"),
         ("c", "oncology", "s", "n", "t", "TBD", "u"), ("d", "oncology", "s", "n", "t", None, "u")],
        "transaction_id string, therapeutic_area string, sponsor string, cme_name string, topic string, "
        "year string, cme_url string")
    from rosterline.functions.text import canonical_number_text
    events = events.withColumn("year", canonical_number_text("year"))
    years = {r.transaction_id: r.year for r in typed_events(events, T1).collect()}
    assert [str(years[k]) if years[k] else None for k in "abcd"] == ["2021-01-01", "2021-01-01", None, None]


def test_constraint_violations(spark):
    rows = [(None, "oncology", "s"), ("k", "oncology", "s"), ("k", "oncology", "s"),
            ("m", "oncology", "x" * 256)]
    df = spark.createDataFrame(rows, "transaction_id string, therapeutic_area string, sponsor string")
    got = {(r.kind, r.column_name, r.transaction_id, r.n) for r in reports.constraint_violations(df).collect()}
    assert got == {("null_key", "transaction_id", None, 1), ("duplicate_key", "transaction_id", "k", 2),
                   ("too_long", "sponsor", "m", 256)}


def _batch_result(spark, data_dir):
    return sorted(map(tuple, jobs.restart_after_stop(spark, data_dir).collect()), key=repr)


@pytest.mark.parametrize("dataset,files_per_commit,stop_after", [("sf0.001", 1, 1), ("odd", 5, 6)])
def test_restart_result_does_not_depend_on_stops(spark, data_root, tmp_folder, dataset,
                                                 files_per_commit, stop_after):
    data_dir = f"{data_root}/{dataset}"
    raw = inputs.sheet_rows(spark, data_dir)
    base = inputs.event_store(spark, data_dir)
    store = TableStore(spark, tmp_folder)
    stops = 0
    while True:
        try:
            out = restart.load_files(spark, raw, store, base, T1, files_per_commit=files_per_commit,
                                     stop_after=stop_after)
            break
        except restart.StopRequested:
            stops += 1
    assert stops >= 1
    got = sorted(map(tuple, out.drop("created_at", "updated_at").collect()), key=repr)
    assert got == _batch_result(spark, data_dir)
    # A further run finds every file recorded and changes nothing.
    again = restart.load_files(spark, raw, store, base, T1)
    assert again.count() == out.count()


def test_restart_commits_by_rows_not_by_number_of_files(spark, data_root, tmp_folder):
    data_dir = f"{data_root}/sf0.01"
    raw, base = inputs.sheet_rows(spark, data_dir), inputs.event_store(spark, data_dir)
    store = TableStore(spark, tmp_folder)
    with pytest.raises(restart.StopRequested):
        restart.load_files(spark, raw, store, base, T1, stop_after=2)
    assert store.read(restart.LOADED).count() == 2
    out = restart.load_files(spark, raw, store, base, T1, rows_per_commit=5000)
    files = raw.select("source_file").distinct().count()
    # Two commits of the first call, and the others by rows: far fewer than files.
    assert 4 <= len(store.versions(restart.LOADED)) <= 2 + raw.count() // 5000 + 1 < files
    loaded = [r.source_file for r in store.read(restart.LOADED).collect()]
    assert len(loaded) == len(set(loaded)) == files
    assert sorted(map(tuple, out.drop("created_at", "updated_at").collect()), key=repr) == _batch_result(spark, data_dir)


def test_streaming_ingest_is_order_and_replay_independent(spark, data_root, tmp_folder):
    data_dir = f"{data_root}/sf0.001"
    raw = inputs.sheet_rows(spark, data_dir)
    landing = f"{tmp_folder}/landing"
    # Land the rows as several files, latest first, then replay one file.
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy(F.desc("source_file")).collect()]
    for i, f in enumerate(files + files[:1]):
        raw.filter(F.col("source_file") == f).write.parquet(f"{landing}/part{i:03d}")
    stream = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    ingest = event_ingest.EventIngest(spark, TableStore(spark, f"{tmp_folder}/store"),
                                      inputs.event_store(spark, data_dir))
    event_ingest.run_ingest(spark, stream, ingest, f"{tmp_folder}/checkpoint")
    got = sorted(map(tuple, ingest.result().collect()), key=repr)
    expected = sorted(map(tuple, jobs.streaming_event_ingest(spark, data_dir).collect()), key=repr)
    assert got == expected
    # Restarting with the same checkpoint processes nothing new.
    event_ingest.run_ingest(spark, stream, ingest, f"{tmp_folder}/checkpoint")
    assert sorted(map(tuple, ingest.result().collect()), key=repr) == expected


def test_jdbc_merge_statement():
    from rosterline.sinks.jdbc import insert_new_statement, merge_statement
    stmt = merge_statement("hcp_profile", "hcp_profile_staging", ["transaction_id", "source_id"],
                           ["transaction_id"])
    assert stmt == ('INSERT INTO hcp_profile ("transaction_id", "source_id") SELECT "transaction_id", '
                    '"source_id" FROM hcp_profile_staging ON CONFLICT ("transaction_id") DO UPDATE SET '
                    '"source_id" = EXCLUDED."source_id", "updated_at" = now()')
    assert insert_new_statement("e", "s", ["k"], ["k"]).endswith('ON CONFLICT ("k") DO NOTHING')


def test_jdbc_table_ddl():
    from rosterline.sinks.jdbc import table_ddl
    ddl = table_ddl("cme_events")
    assert ddl.startswith('CREATE TABLE IF NOT EXISTS cme_events ("cme_name" text, ')
    assert '"year" date' in ddl and '"sponsor" varchar(255)' in ddl
    assert '"transaction_id" varchar(255) NOT NULL' in ddl and ddl.endswith('PRIMARY KEY ("transaction_id"))')
    assert 'PRIMARY KEY ("affiliation_id")' in table_ddl("affiliation_master")


def test_upsert_keeps_the_stored_column_order(spark, tmp_folder):
    store = TableStore(spark, tmp_folder)
    schema = "v string, k string"
    upsert(store, "t", spark.createDataFrame([("a", "1")], schema), "k", T0)
    out = upsert(store, "t", spark.createDataFrame([("b", "2")], schema), "k", T1)
    assert out.columns == ["v", "k", "created_at", "updated_at"]


def test_run_folders_live_under_the_configured_checkpoint_folder(spark):
    from rosterline.session import checkpoint_root, new_run_folder
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(configured.rstrip("/") + "/") and first != second
