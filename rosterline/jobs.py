"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``
(``cme_sheet_rows``, ``cme_workbook_files``, ``cme_event_store``). Jobs use
source ``cme`` and therapeutic area ``oncology``; jobs that store tables
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators.dedup import one_copy_each
from rosterline.plans import (audits, disclosures, faculty, nightly, pipeline, provenance, reports, staging, summaries,
                              tables)
from rosterline.schema import EVENT_FIELDS, LOAD_ORDER, STAGED_COLUMNS, STORED_EVENT_COLUMNS
from rosterline.session import new_run_folder
from rosterline.sinks.load import append_new, typed_events, upsert
from rosterline.sinks.store import TableStore, newer_parts
from rosterline.sources import tables as inputs
from rosterline.sources import workbooks
from rosterline.streaming import event_ingest, restart

SOURCE = "cme"
THERAPEUTIC_AREA = "oncology"
RUN_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)
SPLIT_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
INSTITUTION_FIELDS = ["affiliation", "city", "state", "country"]


def _staged(spark: SparkSession, data_dir: str, columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    return staging.stage(inputs.sheet_rows(spark, data_dir), SOURCE, columns)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified rows: enough for the tables and set-based views, which come
    out the same as from staged rows (see ``staging.identified_rows``)."""
    return staging.identified_rows(inputs.sheet_rows(spark, data_dir), SOURCE)


# Staging -------------------------------------------------------------------

def missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.sheet_rows(spark, data_dir).drop("source_file", "sheet_row", "landed_at")
    return staging.missing_markers(one_copy_each(raw, "row_id"))


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.conform_headers(inputs.sheet_rows(spark, data_dir))


def distinct_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.distinct_sheet_rows(inputs.sheet_rows(spark, data_dir))


def stage_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_rejects(inputs.sheet_rows(spark, data_dir))


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.name_parts_table(inputs.sheet_rows(spark, data_dir))


def person_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.person_identity(inputs.sheet_rows(spark, data_dir))


def canonical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.canonical_year(inputs.sheet_rows(spark, data_dir))


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.event_keys(_staged(spark, data_dir, EVENT_FIELDS), THERAPEUTIC_AREA)


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.location_keys(_staged(spark, data_dir, INSTITUTION_FIELDS))


def specialty_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.specialty_items(inputs.sheet_rows(spark, data_dir))


# The nine tables ------------------------------------------------------------

def cme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cme_events(_rows(spark, data_dir), THERAPEUTIC_AREA)


def hcp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_profile(_rows(spark, data_dir), SOURCE)


def hcp_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_membership(_rows(spark, data_dir), SOURCE, THERAPEUTIC_AREA)


def affiliation_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.affiliation_master(_rows(spark, data_dir), SOURCE)


def hcp_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_affiliation(_rows(spark, data_dir), SOURCE)


def hcp_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_specialization(_rows(spark, data_dir), SOURCE)


def hcp_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_contact(_rows(spark, data_dir), SOURCE)


def hcp_credential(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_credential(_rows(spark, data_dir), SOURCE)


def hcp_add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_add_features(_rows(spark, data_dir), SOURCE)


def hcp_profile_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_profile_as_written(_rows(spark, data_dir), SOURCE)


def hcp_membership_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_membership_as_written(_rows(spark, data_dir), SOURCE, THERAPEUTIC_AREA)


def hcp_affiliation_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _rows(spark, data_dir)
    return tables.hcp_affiliation_as_written(staged, tables.affiliation_master(staged, SOURCE), SOURCE)


def hcp_specialization_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hcp_specialization_as_written(_rows(spark, data_dir), SOURCE)


# Audits ---------------------------------------------------------------------

def merged_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.merged_identity_audit(
        _staged(spark, data_dir, ["hcp_full_name", "hcp_first_name", "hcp_last_name", "source_id"]))


def event_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.event_title_variants(_staged(spark, data_dir, EVENT_FIELDS), THERAPEUTIC_AREA)


def institution_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.institution_spelling_variants(_staged(spark, data_dir, INSTITUTION_FIELDS))


def hash_part_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.hash_part_collisions(_rows(spark, data_dir), THERAPEUTIC_AREA)


def profile_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.profile_url_conflicts(_rows(spark, data_dir))


def contact_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.contact_case_variants(tables.hcp_contact(_rows(spark, data_dir), SOURCE))


# Reports --------------------------------------------------------------------

def _written_stage(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Staged rows written once to the job's run folder and read back, so
    jobs that combine several tables stage the raw rows once instead of once
    per table they read."""
    folder = new_run_folder(spark, job)
    return pipeline.stage_once(spark, inputs.sheet_rows(spark, data_dir), f"{folder}/staged", SOURCE)


def _built(spark: SparkSession, data_dir: str, job: str,
           names: Sequence[str] = tuple(LOAD_ORDER)) -> dict[str, DataFrame]:
    """The named tables. What they need of the identified rows is written once to the
    job's run folder and read back."""
    folder = f"{new_run_folder(spark, job)}/rows"
    tables.needed_columns(_rows(spark, data_dir), names).write.option("compression", "zstd").parquet(folder)
    return tables.build_all(spark.read.parquet(folder), SOURCE, THERAPEUTIC_AREA, names)


def event_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built(spark, data_dir, "event_roster", ["cme_events", "hcp_profile", "hcp_membership"])
    return reports.event_roster(t["cme_events"], t["hcp_profile"], t["hcp_membership"])


def hcp_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hcp_directory(_built(spark, data_dir, "hcp_directory", reports.DIRECTORY_TABLES))


def event_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built(spark, data_dir, "event_participation", ["cme_events", "hcp_membership"])
    return reports.event_participation(t["cme_events"], t["hcp_membership"])


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.sheet_rows(spark, data_dir)
    staged = _written_stage(spark, data_dir, "load_report")
    return reports.load_report(raw, staged, tables.build_all(staged, SOURCE, THERAPEUTIC_AREA))


def approx_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.sheet_rows(spark, data_dir)
    staged = _written_stage(spark, data_dir, "approx_load_report")
    return reports.load_report(raw, staged, tables.build_all(staged, SOURCE, THERAPEUTIC_AREA),
                               approx=True)


def dangling_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dangling_reference_check(_built(spark, data_dir, "dangling_reference_check"))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_file_report(inputs.sheet_rows(spark, data_dir))


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.file_load_summary(inputs.sheet_rows(spark, data_dir))


def new_events_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_events_by_landing_day(inputs.sheet_rows(spark, data_dir), THERAPEUTIC_AREA)


# Stored forms and loads -------------------------------------------------------

def typed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(cme_events(spark, data_dir), RUN_TIME)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.constraint_violations(typed_event_table(spark, data_dir))


def _store(spark: SparkSession, job: str, store_dir: str | None = None) -> tuple[TableStore, str]:
    """The stored tables and a folder for this run's own files. With
    ``store_dir`` a run continues what earlier runs stored there."""
    folder = new_run_folder(spark, job)
    return TableStore(spark, store_dir or f"{folder}/store"), folder


def event_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _store(spark, "event_append_new")
    store.write("cme_events", inputs.event_store(spark, data_dir).select(*STORED_EVENT_COLUMNS))
    batch = typed_event_table(spark, data_dir).select(*STORED_EVENT_COLUMNS)
    return append_new(store, "cme_events", batch, "transaction_id")


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _store(spark, "event_store_merge")
    store.write("cme_events", inputs.event_store(spark, data_dir).select(*STORED_EVENT_COLUMNS))
    batch = typed_event_table(spark, data_dir).drop("created_at", "updated_at")
    return upsert(store, "cme_events", batch, "transaction_id", RUN_TIME)


def incremental_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _store(spark, "incremental_profile_load")
    raw = inputs.sheet_rows(spark, data_dir)
    for part_rows, run_time in ((raw.filter(F.col("landed_at") < F.lit(SPLIT_TIME)), SPLIT_TIME),
                                (raw.filter(F.col("landed_at") >= F.lit(SPLIT_TIME)), RUN_TIME)):
        batch = tables.hcp_profile(staging.identified_rows(part_rows, SOURCE), SOURCE)
        out = upsert(store, "hcp_profile", batch, "transaction_id", run_time)
    return out


def cme_full_load(spark: SparkSession, data_dir: str, store_dir: str | None = None, source: str = SOURCE,
                  therapeutic_area: str = THERAPEUTIC_AREA, run_time: datetime = RUN_TIME) -> DataFrame:
    """The whole load; ``store_dir`` keeps the nine tables for the next run."""
    store, folder = _store(spark, "cme_full_load", store_dir)
    return pipeline.full_load(spark, inputs.sheet_rows(spark, data_dir), store, folder, run_time,
                              stored_events=inputs.event_store(spark, data_dir),
                              source=source, therapeutic_area=therapeutic_area)


def _load_in_two_runs(spark: SparkSession, data_dir: str, job: str) -> tuple[TableStore, dict]:
    """The rows landed before ``SPLIT_TIME`` and the others, loaded by two runs into
    one store; with it the view of its tables between the runs."""
    store, folder = _store(spark, job)
    raw = inputs.sheet_rows(spark, data_dir)
    events = inputs.event_store(spark, data_dir)
    pipeline.full_load(spark, raw.filter(F.col("landed_at") < F.lit(SPLIT_TIME)), store,
                       f"{folder}/run1", SPLIT_TIME, stored_events=events,
                       source=SOURCE, therapeutic_area=THERAPEUTIC_AREA)
    between = store.tables()
    pipeline.full_load(spark, raw.filter(F.col("landed_at") >= F.lit(SPLIT_TIME)), store,
                       f"{folder}/run2", RUN_TIME, source=SOURCE, therapeutic_area=THERAPEUTIC_AREA)
    return store, between


def incremental_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _load_in_two_runs(spark, data_dir, "incremental_full_load")
    return pipeline.stored_row_counts(spark, store)


def directory_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the second of two loads added to the directory, for systems that follow it."""
    store, between = _load_in_two_runs(spark, data_dir, "directory_change_feed")
    after = store.tables()
    # Rows of parts that both views have are in both directories, so the later one is
    # read where it differs.
    before, changed = ({n: store.read(n, view) for n in reports.DIRECTORY_TABLES}
                       for view in (between, newer_parts(between, after)))
    return reports.directory_changes(before, changed)


# Workbooks ------------------------------------------------------------------

def _decoded(spark: SparkSession, data_dir: str, rows: bool = True) -> DataFrame:
    return workbooks.decode_workbooks(inputs.workbook_files(spark, data_dir), rows=rows)


def workbook_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.folder_scan(_decoded(spark, data_dir))


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.quarantine(_decoded(spark, data_dir, rows=False))


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.header_drift(_decoded(spark, data_dir, rows=False))


def workbook_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store, folder = _store(spark, "workbook_full_load")
    decoded = _decoded(spark, data_dir)
    # Decode once: the scan feeds staging, and the file records stay
    # available for quarantine reporting.
    decoded.write.parquet(f"{folder}/decoded")
    decoded = spark.read.parquet(f"{folder}/decoded")
    raw = workbooks.as_sheet_rows(workbooks.folder_scan(decoded))
    return pipeline.full_load(spark, raw, store, folder, RUN_TIME,
                              stored_events=inputs.event_store(spark, data_dir),
                              source=SOURCE, therapeutic_area=THERAPEUTIC_AREA)


def landing_folder_load(spark: SparkSession, folder: str, store_dir: str | None = None, source: str = SOURCE,
                        therapeutic_area: str = THERAPEUTIC_AREA, run_time: datetime | None = None) -> DataFrame:
    """Load the workbooks of a folder that no earlier run on ``store_dir`` took."""
    store, run_folder = _store(spark, "landing_folder_load", store_dir)
    return nightly.load_new_files(spark, workbooks.read_landing_folder(spark, folder),
                                  nightly.decoded_once(spark, store, run_folder), store, run_folder,
                                  run_time or datetime.now(timezone.utc), source, therapeutic_area)


def nightly_folder_load(spark: SparkSession, data_dir: str, store_dir: str | None = None, source: str = SOURCE,
                        therapeutic_area: str = THERAPEUTIC_AREA, run_time: datetime = RUN_TIME) -> DataFrame:
    """Three nights on one store: the backlog of decoded rows, the landed
    workbooks, and the same workbooks again, of which none is new."""
    root = store_dir or f"{new_run_folder(spark, 'nightly_folder_load')}/store"
    store, _ = _store(spark, "nightly_folder_load", root)
    if not store.has("cme_events"):
        store.write("cme_events", inputs.event_store(spark, data_dir).select(*STORED_EVENT_COLUMNS))
    backlog = inputs.sheet_rows(spark, data_dir).withColumn("path", F.col("source_file"))
    landed = inputs.workbook_files(spark, data_dir)
    reports_by_night = []
    for night, files in enumerate((backlog, landed, landed)):
        store, folder = _store(spark, "nightly_folder_load", root)
        read = nightly.decoded_once(spark, store, folder) if night else lambda rows: rows.drop("path")
        reports_by_night.append(nightly.load_new_files(
            spark, files, read, store, folder, run_time + timedelta(days=night), source, therapeutic_area))
    first, second, third = reports_by_night
    return first.union(second).union(third)


# Streaming and restartable loads ------------------------------------------------

def streaming_event_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """With ``store_dir`` the stream's progress is kept beside the tables, and a
    later call goes on from there."""
    store, folder = _store(spark, "streaming_event_ingest", store_dir)
    schema = inputs.sheet_rows(spark, data_dir).schema
    stream = event_ingest.sheet_row_stream(spark, inputs.table_path(data_dir, "cme_sheet_rows"), schema)
    ingest = event_ingest.EventIngest(spark, store, inputs.event_store(spark, data_dir),
                                      THERAPEUTIC_AREA)
    event_ingest.run_ingest(spark, stream, ingest, f"{store_dir or folder}/checkpoint")
    return ingest.result()


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _store(spark, "restart_after_stop")
    raw = inputs.sheet_rows(spark, data_dir)
    base = inputs.event_store(spark, data_dir)
    args = dict(source=SOURCE, therapeutic_area=THERAPEUTIC_AREA, files_per_commit=4)
    try:
        # A first run that stops part-way; the second run resumes from the
        # progress record and finishes.
        restart.load_files(spark, raw, store, base, RUN_TIME, stop_after=8, **args)
    except restart.StopRequested:
        pass
    out = restart.load_files(spark, raw, store, base, RUN_TIME, rows_per_commit=1_000_000, **args)
    return out.drop("created_at", "updated_at")


# Added views --------------------------------------------------------------------

def specialty_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.specialty_headcount(tables.hcp_specialization(_rows(spark, data_dir), SOURCE))


def sponsor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built(spark, data_dir, "sponsor_summary", ["cme_events", "hcp_membership"])
    return reports.sponsor_summary(t["cme_events"], t["hcp_membership"])


def hcp_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hcp_activity_timeline(
        tables.hcp_membership(_rows(spark, data_dir), SOURCE, THERAPEUTIC_AREA))


def credential_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.credential_items(_rows(spark, data_dir))


def npi_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = f"{new_run_folder(spark, 'npi_crosswalk')}/pairs"
    audits.provider_numbers(_staged(spark, data_dir, ["npi", "source_id"])).write.parquet(folder)
    return audits.npi_crosswalk(spark.read.parquet(folder))


def file_withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.sheet_rows(spark, data_dir)
    return provenance.file_withdrawal_impact(raw, SOURCE, THERAPEUTIC_AREA)


def sponsor_tie_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's disclosed ties to the sponsors of activities they appear at."""
    staged = _staged(spark, data_dir, [*EVENT_FIELDS, "source_id", "cme_disclosure"])
    folder = new_run_folder(spark, "sponsor_tie_disclosures")
    disclosures.appearances(staged, THERAPEUTIC_AREA).write.parquet(f"{folder}/appearances")
    rows = spark.read.parquet(f"{folder}/appearances")
    disclosures.named_sponsors(rows).write.parquet(f"{folder}/named")
    return disclosures.sponsor_ties(rows, spark.read.parquet(f"{folder}/named"))


def split_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.split_key_map(_rows(spark, data_dir), THERAPEUTIC_AREA)


def event_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_load_preview(inputs.event_store(spark, data_dir), typed_event_table(spark, data_dir))


def institution_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built(spark, data_dir, "institution_headcount", ["affiliation_master", "hcp_affiliation", "hcp_membership"])
    # Activity numbers are written once: they must not change when a lost task runs again.
    folder = f"{new_run_folder(spark, 'institution_headcount')}/numbers"
    reports.numbered_activities(t["hcp_membership"]).write.parquet(folder)
    return reports.institution_headcount(t["affiliation_master"], t["hcp_affiliation"], t["hcp_membership"],
                                         spark.read.parquet(folder))


def _landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified rows, copies included, with their landing time."""
    return staging.identified_rows(inputs.sheet_rows(spark, data_dir), SOURCE, keep=("landed_at",))


def series_faculty_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return faculty.series_faculty_turnover(tables.cme_events(rows, THERAPEUTIC_AREA),
                                           tables.hcp_membership(rows, SOURCE, THERAPEUTIC_AREA))


def topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built(spark, data_dir, "topic_experts", ["cme_events", "hcp_membership", "hcp_profile"])
    return faculty.topic_experts(t["cme_events"], t["hcp_membership"], t["hcp_profile"])


def current_contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return faculty.current_contact_sheet(_landed_rows(spark, data_dir))


def landing_span_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """With ``store_dir`` the summaries of earlier loads count too."""
    store, _ = _store(spark, "landing_span_counts", store_dir)
    summaries.add_summaries(store, _landed_rows(spark, data_dir), THERAPEUTIC_AREA)
    return summaries.span_counts(store.read(summaries.TABLE))
