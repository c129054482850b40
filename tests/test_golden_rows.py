"""Eight hand-written roster rows with results worked out by hand.

All names, emails and links below are made up for the test. Row 2 repeats
row 1 except for a curator note; row 7 is entirely empty; row 8 repeats
row 4 without a name. The people are A (rows 1 and 3), B (row 4, dedup
id 2), J (row 5) and S (row 6, with a trailing space in the name).
"""

import hashlib

import pytest

from rosterline.plans import staging, tables
from rosterline.schema import SHEET_ROW_COLUMNS

COLS = ["hcp_full_name", "hcp_dedup", "credential", "specialty", "institution", "city", "state",
        "country", "role", "topic", "cme_name", "year", "sponsor", "disclosures", "source_link",
        "email", "bio", "source_for_hcp_affliation_or_bio"]

ROW1 = ["Ann B. Lee", None, "MD", "Oncology, and Hematology", "North Clinic", "Boston", "MA", "USA",
        "Chair", "Lung", "Lung Update", "2021", "Acme", "None declared", "u1", "Ann@example.org",
        "Bio A", None]
ROW3 = ["ann b lee", None, " md ", "hematology", "NORTH CLINIC", " boston ", "ma", "usa", "Faculty",
        "LUNG", "Lung Update", "2021", "ACME", None, "u2", "ann@example.org", None, "s1"]
ROW4 = ["Ann B. Lee", "2", "MD, PhD", "and gland surgery", "south clinic", "austin", "tx", "usa",
        "Faculty", "skin", "skin forum", "2022", "beta", "Grant", "u3", " ", "Bio B", "s2"]
ROW5 = ["José Núñez", None, None, None, None, None, None, None, None, "skin", "skin forum", "2022",
        "beta", "Grant", "u3", None, None, None]
ROW6 = ["Sam Roe ", None, " ", ",", "south clinic", "austin", None, "usa", "Speaker", "skin",
        "skin forum", None, "beta", None, "u3", None, "Bio C", None]


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def raw(spark):
    def row(row_id, values, notes=None):
        d = dict.fromkeys(SHEET_ROW_COLUMNS)
        if values is not None:
            d.update(zip(COLS, values))
        d["notes"] = notes
        return (row_id, *[d[c] for c in SHEET_ROW_COLUMNS])

    rows = [row(1, ROW1), row(2, ROW1, notes="checked"), row(3, ROW3), row(4, ROW4), row(5, ROW5),
            row(6, ROW6), row(7, None), row(8, [None] + ROW4[1:])]
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in SHEET_ROW_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def staged(raw):
    return staging.stage(raw, "cme").cache()


A = sha("annbleenan")
B = sha("annblee2")
J = sha("josNoneneznan")
S = sha("samNoneroenan")


def test_staged_rows_and_rejects(raw, staged):
    assert sorted(r.row_id for r in staged.collect()) == [1, 3, 4, 5, 6]
    assert [tuple(r) for r in staging.staging_rejects(raw).collect()] == [(8, "missing_name")]


def test_key_digests(staged):
    ids = {r.row_id: r.source_id for r in staged.collect()}
    assert ids[1] == ids[3] == A == "f96d03ff53362ea136972ade4366030a8624f1f235f5006e555a94e2322f4f09"
    assert ids[4] == B == "6ce2733bdbefb9127d1520d6b2c28946589dc0cead50285bd736a98e8739d5c3"
    assert ids[5] == J == "b2a6ba7eac6e99e1016a457e1e51495372e1b3c6bf87e4996097816ec11b3ea2"
    keys = {r.row_id: r.transaction_id for r in staging.event_keys(staged).collect()}
    assert keys[1] == "9038d200d9ed7df52b63d8066cdb32275e8633fafb1f2beebbd373a89f89a074"
    assert keys[6] == "8e1051678b0d90578a8450100e974a15bc010752b042b5be10d9c686a3581b43"
    loc = {r.row_id: r.affiliation_id for r in staging.location_keys(staged).collect()}
    assert loc[1] == loc[3] == "e005e22a62ab69a48d41c6c727c14a9d5232b2ea286e85d3f553e1257bdc3bb0"
    assert loc[6] == "b33ebdf4e71e056392a0d6836434e2b07783e5a1e2bc8af7414b1127c5481d2c"


def test_events(staged):
    rows = {(r.cme_name, r.year, r.cme_url) for r in tables.cme_events(staged).collect()}
    assert rows == {("Lung Update", "2021", "u1"), ("skin forum", "2022", "u3"), ("skin forum", None, "u3")}


def test_profiles(staged):
    got = {r.source_id: (r.hcp_first_name, r.hcp_middle_name, r.hcp_last_name, r.source_url)
           for r in tables.hcp_profile(staged).collect()}
    assert got == {A: ("ann", "b", "lee", "s1"), B: ("ann", "b", "lee", "s2"),
                   J: ("jos", None, "nez", None), S: ("sam", None, "roe", None)}
    written = {(r.hcp_first_name, r.hcp_middle_name, r.hcp_last_name)
               for r in tables.hcp_profile_as_written(staged).collect()}
    assert ("sam", "roe", None) in written


def test_memberships(staged):
    got = {(r.source_id, r.designation) for r in tables.hcp_membership(staged).collect()}
    assert got == {(A, "chair"), (A, "faculty"), (B, "faculty"), (S, "speaker")}
    written = {(r.source_id, r.designation) for r in tables.hcp_membership_as_written(staged).collect()}
    assert written == {(B, "faculty")}


def test_institutions_and_links(staged):
    master = tables.affiliation_master(staged)
    got = {(r.affiliation, r.city, r.state, r.country) for r in master.collect()}
    assert got == {("North Clinic", "boston", "ma", "usa"), ("south clinic", "austin", "tx", "usa"),
                   ("south clinic", "austin", None, "usa")}
    links = {r.source_id: r.affiliation_id for r in tables.hcp_affiliation(staged).collect()}
    assert len(links) == 4 and [k for k, v in links.items() if v is None] == [J]
    written = {r.source_id: r.affiliation_id
               for r in tables.hcp_affiliation_as_written(staged, master).collect()}
    assert [k for k, v in written.items() if v is not None] == [B]


def test_specialties(staged):
    got = {(r.source_id, r.specialization) for r in tables.hcp_specialization(staged).collect()}
    assert got == {(A, "oncology"), (A, "hematology"), (B, "gland surgery")}
    written = {(r.source_id, r.specialization)
               for r in tables.hcp_specialization_as_written(staged).collect()}
    assert (B, "gl surgery") in written


def test_contacts_credentials_features(staged):
    contacts = {(r.source_id, r.contact) for r in tables.hcp_contact(staged).collect()}
    assert contacts == {(A, "Ann@example.org"), (A, "ann@example.org"), (B, None)}
    creds = {(r.source_id, r.credential) for r in tables.hcp_credential(staged).collect()}
    assert creds == {(A, "md"), (B, "md, phd"), (S, None)}
    feats = {(r.source_id, r.overview, r.cme_disclosure)
             for r in tables.hcp_add_features(staged).collect()}
    assert feats == {(A, "bio a", "none declared"), (B, "bio b", "grant"), (S, "bio c", None)}


def test_missing_required_header_is_named(raw):
    with pytest.raises(staging.MissingHeaderError, match="sponsor"):
        staging.conform(raw.drop("sponsor"))


def test_repartitioning_does_not_change_tables(raw, staged):
    again = staging.stage(raw.repartition(5), "cme")
    for name, build in [("cme_events", tables.cme_events), ("hcp_profile", tables.hcp_profile)]:
        assert (sorted(map(tuple, build(staged).collect()), key=repr)
                == sorted(map(tuple, build(again).collect()), key=repr)), name
