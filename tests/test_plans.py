"""Physical plans stay on the JVM and never pair rows blindly."""

import pytest

from rosterline import jobs

# Jobs whose plans are built without writing anything.
PLAN_JOBS = [
    "stage_sheet_rows", "cme_events", "hcp_profile", "hcp_membership", "hcp_membership_as_written",
    "affiliation_master", "hcp_affiliation", "hcp_affiliation_as_written", "hcp_specialization",
    "hcp_contact", "hcp_credential", "hcp_add_features", "event_roster", "hcp_directory",
    "event_participation", "dangling_reference_check", "file_load_summary", "load_report",
    "new_events_by_landing_day", "hash_part_collisions",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["merged_identity_audit", "event_title_variants", "institution_spelling_variants",
                                  "event_keys", "location_keys", "file_load_summary", "staging_rejects"])
def test_biographies_stay_out_of_shuffles(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    exchanges = [line for line in plan_text(df).split("\n") if "Exchange" in line]
    keys = [line for line in plan_text(df).split("\n") if "Aggregate(keys=" in line]
    assert exchanges and keys
    if name != "staging_rejects":
        assert not [line for line in keys + exchanges if "overview" in line or "cme_disclosure" in line]


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.late_file_report(spark, f"{data_root}/sf0.001"))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "source_file" in schema and "landed_at" in schema and "row_id" in schema
    assert "bio" not in schema and "hcp_full_name" not in schema
