"""Reference SQL (DuckDB dialect) stating what the staging and table jobs
return, over the input tables registered as views under their names.

The tests run each statement in DuckDB and compare it with the Spark job of
the same name. The statements are written for clarity, not speed: windows
and sorts where the Spark plans use partial aggregation.
"""

from __future__ import annotations

# One white-space character as Python's str.isspace() sees it, for RE2.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_NOT_WS = _WS.replace("[", "[^", 1)
_NOT_NAME = (r"[^A-Za-z0-9\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}"
             r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

_MARKERS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
            "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
            "'nan', 'null'")

_SHEET = [
    "hcp_full_name", "hcp_dedup", "credential", "specialty", "institution",
    "city", "state", "country", "role", "topic", "cme_name", "year", "sponsor",
    "disclosures", "source_link", "email", "notes", "prof_or_assoc_prof_etc",
    "bio", "source_for_hcp_affliation_or_bio", "npi", "completed_by",
    "source_link_for_hcp_affiliation_and_bio",
]

_KEPT = [
    "hcp_full_name", "dedup_id", "credential", "specialization", "affiliation",
    "city", "state", "country", "designation", "topic", "cme_name", "year",
    "sponsor", "cme_disclosure", "cme_url", "contact", "overview",
    "source_url", "npi",
]

_RENAMED = ("hcp_full_name, hcp_dedup AS dedup_id, credential, specialty AS specialization, "
            "institution AS affiliation, city, state, country, role AS designation, topic, "
            "cme_name, year, sponsor, disclosures AS cme_disclosure, source_link AS cme_url, "
            "email AS contact, bio AS overview, source_for_hcp_affliation_or_bio AS source_url, npi")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fold(x: str) -> str:
    return _strip(f"lower({x})")


def _clean(x: str) -> str:
    return f"regexp_replace({_fold(x)}, '{_NOT_NAME}', '', 'g')"


def _has_text(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{_NOT_WS}'), false)"


def _canon(x: str) -> str:
    return f"regexp_replace({x}, '^([0-9]+)\\.0$', '\\1')"


def _nz(cols) -> str:
    return ", ".join(f"nullif({c}, '') AS {c}" for c in cols)


_MARKED = ("marked AS (SELECT DISTINCT row_id, "
           + ", ".join(f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" for c in _SHEET)
           + " FROM cme_sheet_rows)")

_DISTINCT = (f"conformed AS (SELECT row_id, {_RENAMED} FROM marked), "
             f"distinct_rows AS (SELECT min(row_id) AS row_id, count(DISTINCT row_id) AS copies, "
             f"{', '.join(_KEPT)} FROM conformed GROUP BY {', '.join(_KEPT)} "
             f"HAVING coalesce({', '.join(_KEPT)}) IS NOT NULL)")

_TOKENS = f"string_split_regex({_strip('hcp_full_name')}, '{_WS}+')"

_STAGED = (
    "kept AS (SELECT row_id, " + ", ".join(
        _canon(c) + f" AS {c}" if c in ("year", "dedup_id") else c for c in _KEPT)
    + f", {_TOKENS} AS tok FROM distinct_rows WHERE {_has_text('hcp_full_name')}), "
    "parts AS (SELECT *, " + _clean("tok[1]") + " AS hcp_first_name, "
    + _clean("CASE WHEN len(tok) > 2 THEN tok[2] END") + " AS hcp_middle_name, "
    + _clean("tok[len(tok)]") + " AS hcp_last_name FROM kept), "
    "staged AS (SELECT row_id, " + ", ".join(_KEPT)
    + ", hcp_first_name, hcp_middle_name, hcp_last_name, 'cme' AS source, "
    "sha256(hcp_first_name || coalesce(hcp_middle_name, 'None') || hcp_last_name "
    "|| coalesce(lower(dedup_id), 'nan')) AS source_id FROM parts)"
)

_PREFIX = f"WITH {_MARKED}, {_DISTINCT}, {_STAGED}"

_EVENT_KEY = ("CASE WHEN coalesce(cme_name, cme_url, sponsor, topic, year) IS NOT NULL THEN "
              "sha256('oncology' || coalesce(lower(sponsor), 'nan') || coalesce(lower(cme_name), 'nan') "
              "|| coalesce(lower(topic), 'nan') || coalesce(year, 'None')) END")

_LOCATION = (f"{_fold('city')} AS fcity, {_fold('state')} AS fstate, {_fold('country')} AS fcountry")
_AFF_ID = ("sha256(lower(affiliation) || coalesce(fcity, 'none') || coalesce(fstate, 'none') "
           "|| coalesce(fcountry, 'none'))")
_PROFILE_KEY = "sha256('cme' || source_id)"

MISSING_MARKERS = f"WITH {_MARKED} SELECT * FROM marked"

CONFORM_HEADERS = f"SELECT DISTINCT row_id, {_RENAMED} FROM cme_sheet_rows"

DISTINCT_SHEET_ROWS = (f"WITH {_MARKED}, {_DISTINCT} SELECT row_id, {', '.join(_KEPT)}, copies "
                       "FROM distinct_rows")

STAGE_SHEET_ROWS = f"{_PREFIX} SELECT * FROM staged"

STAGING_REJECTS = (f"WITH {_MARKED}, {_DISTINCT} SELECT row_id, CASE WHEN hcp_full_name IS NULL "
                   f"THEN 'missing_name' ELSE 'empty_name' END AS reason FROM distinct_rows "
                   f"WHERE NOT {_has_text('hcp_full_name')}")

NAME_PARTS = (f"WITH {_MARKED}, names AS (SELECT DISTINCT hcp_full_name, {_TOKENS} AS tok FROM marked "
              f"WHERE {_has_text('hcp_full_name')}) SELECT hcp_full_name, "
              + _clean("tok[1]") + " AS hcp_first_name, "
              + _clean("CASE WHEN len(tok) > 2 THEN tok[2] END") + " AS hcp_middle_name, "
              + _clean("tok[len(tok)]") + " AS hcp_last_name FROM names")

PERSON_IDENTITY = (f"WITH {_MARKED}, pairs AS (SELECT DISTINCT hcp_full_name, hcp_dedup AS dedup_id, "
                   f"{_TOKENS} AS tok FROM marked WHERE {_has_text('hcp_full_name')}) "
                   "SELECT hcp_full_name, dedup_id, sha256(" + _clean("tok[1]") + " || coalesce("
                   + _clean("CASE WHEN len(tok) > 2 THEN tok[2] END") + ", 'None') || "
                   + _clean("tok[len(tok)]") + " || coalesce(" + _canon("lower(dedup_id)")
                   + ", 'nan')) AS source_id FROM pairs")

CANONICAL_YEAR = (f"WITH {_MARKED}, y AS (SELECT DISTINCT year AS year_raw, {_canon('year')} AS year_text "
                  "FROM marked WHERE year IS NOT NULL) SELECT year_raw, year_text, "
                  "CASE WHEN regexp_full_match(year_text, '[0-9]{4}') AND year_text <> '0000' "
                  "THEN make_date(CAST(year_text AS INTEGER), 1, 1) END AS year_date FROM y")

EVENT_KEYS = f"{_PREFIX} SELECT row_id, {_EVENT_KEY} AS transaction_id FROM staged"

LOCATION_KEYS = (f"{_PREFIX}, loc AS (SELECT row_id, affiliation, {_LOCATION} FROM staged "
                 f"WHERE affiliation IS NOT NULL) SELECT row_id, fcity AS city, fstate AS state, "
                 f"fcountry AS country, {_AFF_ID} AS affiliation_id FROM loc")

_ITEM = ("regexp_replace(regexp_replace(regexp_replace(" + _strip("x") + ", '^and ', ''), ' and$', ''), "
         f"'^{_WS}+|{_WS}+$', '', 'g')")

SPECIALTY_ITEMS = (f"WITH {_MARKED}, s AS (SELECT DISTINCT specialty AS specialty_raw FROM marked "
                   "WHERE specialty IS NOT NULL) SELECT specialty_raw, list_filter(list_transform("
                   f"string_split(lower(specialty_raw), ','), lambda x: {_ITEM}), lambda x: x <> '') "
                   "AS items FROM s")

# Each table as a named CTE fragment over ``staged``; internal CTE names
# carry the table's prefix so fragments combine in one statement.
_ONE = "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_id) = 1"
_FIRST = "arg_min({c}, row_id) FILTER (WHERE {c} IS NOT NULL)"

_T_EVENTS = (f"ev_rows AS (SELECT row_id, cme_name, cme_url, lower(sponsor) AS sponsor, "
             f"lower(topic) AS topic, year, {_EVENT_KEY} AS transaction_id FROM staged "
             "WHERE coalesce(cme_name, cme_url, sponsor, topic, year) IS NOT NULL "
             f"{_ONE}), cme_events AS (SELECT {_nz(['cme_name', 'cme_url', 'sponsor', 'topic', 'year'])}, "
             "'oncology' AS therapeutic_area, transaction_id FROM ev_rows)")

_PROFILE_FROM = ("SELECT source_id, 'cme' AS source, "
                 + ", ".join(f"nullif({_FIRST.format(c=c)}, '') AS {c}" for c in
                             ["hcp_first_name", "hcp_middle_name", "hcp_last_name", "source_url"])
                 + f", {_PROFILE_KEY} AS transaction_id FROM {{src}} GROUP BY source_id")

_T_PROFILE = "hcp_profile AS (" + _PROFILE_FROM.format(src="staged") + ")"

_T_PROFILE_AS_WRITTEN = (
    "pw_tok AS (SELECT *, string_split(hcp_full_name, ' ') AS awt FROM staged), "
    "pw_parts AS (SELECT row_id, source_url, dedup_id, " + _clean("awt[1]") + " AS hcp_first_name, "
    + _clean("CASE WHEN len(awt) > 2 THEN awt[2] END") + " AS hcp_middle_name, "
    + _clean("awt[len(awt)]") + " AS hcp_last_name FROM pw_tok), "
    "pw_ids AS (SELECT *, sha256(hcp_first_name || coalesce(hcp_middle_name, 'None') || hcp_last_name "
    "|| coalesce(lower(dedup_id), 'nan')) AS source_id FROM pw_parts), "
    "hcp_profile_as_written AS (" + _PROFILE_FROM.format(src="pw_ids") + ")")

_MEMBER_SELECT = ("SELECT 'cme' AS source, source_id, nullif(designation, '') AS designation, "
                  "year, 'oncology' AS therapeutic_area, member_of, "
                  f"{_PROFILE_KEY} AS hcp_profile_transaction_id, sha256('cme' || source_id || member_of "
                  "|| designation || coalesce(year, 'None')) AS transaction_id FROM {src} " + _ONE)

_T_MEMBERSHIP = (f"mb_rows AS (SELECT row_id, source_id, lower(designation) AS designation, year, "
                 f"{_EVENT_KEY} AS member_of FROM staged WHERE designation IS NOT NULL), "
                 "hcp_membership AS (" + _MEMBER_SELECT.format(src="mb_rows WHERE member_of IS NOT NULL") + ")")

_T_MEMBERSHIP_AS_WRITTEN = (
    "mw_cme AS (SELECT DISTINCT lower(sponsor) AS s, cme_name AS n, lower(topic) AS t, year AS y "
    "FROM staged WHERE coalesce(cme_name, cme_url, sponsor, topic, year) IS NOT NULL), "
    f"mw_rows AS (SELECT row_id, source_id, lower(designation) AS designation, year, {_EVENT_KEY} AS member_of "
    "FROM staged WHERE designation IS NOT NULL AND EXISTS (SELECT 1 FROM mw_cme WHERE mw_cme.s = lower(staged.sponsor) "
    "AND mw_cme.n = lower(staged.cme_name) AND mw_cme.t = lower(staged.topic) AND mw_cme.y = staged.year)), "
    "hcp_membership_as_written AS (" + _MEMBER_SELECT.format(src="mw_rows") + ")")

_T_MASTER = (f"am_loc AS (SELECT row_id, affiliation, {_LOCATION} FROM staged WHERE affiliation IS NOT NULL), "
             f"am_rows AS (SELECT affiliation, fcity, fstate, fcountry, {_AFF_ID} AS affiliation_id FROM am_loc "
             f"QUALIFY row_number() OVER (PARTITION BY {_AFF_ID} ORDER BY row_id) = 1), "
             "affiliation_master AS (SELECT 'cme' AS reference, nullif(affiliation, '') AS affiliation, "
             "nullif(fcity, '') AS city, nullif(fstate, '') AS state, nullif(fcountry, '') AS country, "
             "affiliation_id FROM am_rows)")

_LINK_SELECT = ("SELECT 'cme' AS source, source_id, CASE WHEN affiliation_id IS NOT NULL "
                "THEN 'cme' END AS reference, affiliation_id, "
                f"{_PROFILE_KEY} AS hcp_profile_transaction_id, "
                "sha256('cme' || source_id || coalesce(affiliation_id, 'nan')) AS transaction_id FROM {src} " + _ONE)

_T_AFFILIATION = (f"ha_loc AS (SELECT row_id, source_id, affiliation, {_LOCATION} FROM staged), "
                  f"ha_ids AS (SELECT row_id, source_id, CASE WHEN affiliation IS NOT NULL THEN {_AFF_ID} END "
                  "AS affiliation_id FROM ha_loc), "
                  "hcp_affiliation AS (" + _LINK_SELECT.format(src="ha_ids") + ")")

_T_AFFILIATION_AS_WRITTEN = (
    "aw_ids AS (SELECT s.row_id, s.source_id, m.affiliation_id FROM staged s LEFT JOIN affiliation_master m "
    "ON s.affiliation = m.affiliation AND s.city = m.city AND s.state = m.state AND s.country = m.country), "
    "hcp_affiliation_as_written AS (" + _LINK_SELECT.format(src="aw_ids") + ")")

_SPEC_SELECT = ("SELECT 'cme' AS source, source_id, specialization, "
                f"{_PROFILE_KEY} AS hcp_profile_transaction_id, "
                "sha256('cme' || source_id || specialization) AS transaction_id FROM {src} "
                "WHERE specialization <> '' " + _ONE)

_T_SPECIALIZATION = (
    "sp_items AS (SELECT row_id, source_id, unnest(string_split(lower(specialization), ',')) AS x "
    f"FROM staged WHERE specialization IS NOT NULL), sp_clean AS (SELECT row_id, source_id, {_ITEM} "
    "AS specialization FROM sp_items), hcp_specialization AS (" + _SPEC_SELECT.format(src="sp_clean") + ")")

_T_SPECIALIZATION_AS_WRITTEN = (
    f"sw_items AS (SELECT row_id, source_id, {_strip('x0')} AS x FROM (SELECT row_id, source_id, "
    "unnest(string_split(lower(specialization), ',')) AS x0 FROM staged WHERE specialization IS NOT NULL)), "
    "sw_clean AS (SELECT row_id, source_id, CASE WHEN starts_with(x, 'and ') OR ends_with(x, ' and') THEN "
    + _strip("replace(x, 'and', '')") + " ELSE x END AS specialization FROM sw_items), "
    "hcp_specialization_as_written AS (" + _SPEC_SELECT.format(src="sw_clean") + ")")

_T_CONTACT = (f"ct_rows AS (SELECT row_id, source_id, nullif({_strip('contact')}, '') AS contact FROM staged "
              "WHERE contact IS NOT NULL), hcp_contact AS (SELECT 'cme' AS source, source_id, contact, "
              f"{_PROFILE_KEY} AS hcp_profile_transaction_id, 'email' AS contact_type, "
              "sha256('cme' || source_id || 'email' || coalesce(contact, 'None')) AS transaction_id "
              f"FROM ct_rows {_ONE})")

_T_CREDENTIAL = (f"cr_rows AS (SELECT row_id, source_id, nullif({_fold('credential')}, '') AS credential "
                 "FROM staged WHERE credential IS NOT NULL), hcp_credential AS (SELECT 'cme' AS source, "
                 f"source_id, credential, {_PROFILE_KEY} AS hcp_profile_transaction_id, "
                 "sha256('cme' || source_id || coalesce(credential, 'none')) AS transaction_id "
                 f"FROM cr_rows {_ONE})")

_T_ADD_FEATURES = (f"af_rows AS (SELECT row_id, source_id, nullif({_fold('overview')}, '') AS overview, "
                   f"nullif({_fold('cme_disclosure')}, '') AS cme_disclosure FROM staged "
                   "WHERE overview IS NOT NULL), hcp_add_features AS (SELECT 'cme' AS source, source_id, "
                   f"cme_disclosure, overview, {_PROFILE_KEY} AS hcp_profile_transaction_id, "
                   "sha256('cme' || source_id || coalesce(overview, 'none') || coalesce(cme_disclosure, 'none')) "
                   f"AS transaction_id FROM af_rows {_ONE})")

_TABLES = {
    "cme_events": _T_EVENTS,
    "hcp_profile": _T_PROFILE,
    "hcp_membership": _T_MEMBERSHIP,
    "affiliation_master": _T_MASTER,
    "hcp_affiliation": _T_AFFILIATION,
    "hcp_specialization": _T_SPECIALIZATION,
    "hcp_contact": _T_CONTACT,
    "hcp_credential": _T_CREDENTIAL,
    "hcp_add_features": _T_ADD_FEATURES,
}

_ALL_TABLES = f"{_PREFIX}, " + ", ".join(_TABLES.values())


def _table(name: str, fragment: str) -> str:
    return f"{_PREFIX}, {fragment} SELECT * FROM {name}"


CME_EVENTS = _table("cme_events", _T_EVENTS)
HCP_PROFILE = _table("hcp_profile", _T_PROFILE)
HCP_PROFILE_AS_WRITTEN = _table("hcp_profile_as_written", _T_PROFILE_AS_WRITTEN)
HCP_MEMBERSHIP = _table("hcp_membership", _T_MEMBERSHIP)
HCP_MEMBERSHIP_AS_WRITTEN = _table("hcp_membership_as_written", _T_MEMBERSHIP_AS_WRITTEN)
AFFILIATION_MASTER = _table("affiliation_master", _T_MASTER)
HCP_AFFILIATION = _table("hcp_affiliation", _T_AFFILIATION)
HCP_AFFILIATION_AS_WRITTEN = _table("hcp_affiliation_as_written",
                                    f"{_T_MASTER}, {_T_AFFILIATION_AS_WRITTEN}")
HCP_SPECIALIZATION = _table("hcp_specialization", _T_SPECIALIZATION)
HCP_SPECIALIZATION_AS_WRITTEN = _table("hcp_specialization_as_written", _T_SPECIALIZATION_AS_WRITTEN)
HCP_CONTACT = _table("hcp_contact", _T_CONTACT)
HCP_CREDENTIAL = _table("hcp_credential", _T_CREDENTIAL)
HCP_ADD_FEATURES = _table("hcp_add_features", _T_ADD_FEATURES)


def _sorted_set(x: str) -> str:
    """Distinct non-null values sorted by code point; never null."""
    return f"coalesce(list_sort(list_distinct(list({x}) FILTER (WHERE {x} IS NOT NULL))), [])"


MERGED_IDENTITY_AUDIT = (
    f"{_PREFIX} SELECT * FROM (SELECT source_id, {_sorted_set('lower(' + _strip('hcp_full_name') + ')')} AS names, "
    "bool_or(hcp_first_name = '' AND hcp_last_name = '') AS empty_name, count(*) AS rows "
    "FROM staged GROUP BY source_id) WHERE len(names) >= 2 OR empty_name")

EVENT_TITLE_VARIANTS = (
    f"{_PREFIX}, k AS (SELECT row_id, cme_name, {_EVENT_KEY} AS transaction_id FROM staged) "
    "SELECT * FROM (SELECT transaction_id, nullif(arg_min_null(cme_name, row_id), '') AS kept_name, "
    f"{_sorted_set('cme_name')} AS variants, count(*) AS rows FROM k WHERE transaction_id IS NOT NULL "
    "GROUP BY transaction_id) WHERE len(variants) >= 2")

INSTITUTION_SPELLING_VARIANTS = (
    f"{_PREFIX}, k AS (SELECT row_id, affiliation, {_LOCATION} FROM staged WHERE affiliation IS NOT NULL), "
    f"k2 AS (SELECT row_id, affiliation, {_AFF_ID} AS affiliation_id FROM k) "
    "SELECT * FROM (SELECT affiliation_id, nullif(arg_min_null(affiliation, row_id), '') AS kept_name, "
    f"{_sorted_set('affiliation')} AS variants, count(*) AS rows FROM k2 GROUP BY affiliation_id) "
    "WHERE len(variants) >= 2")

HASH_PART_COLLISIONS = (
    f"{_PREFIX}, p AS (SELECT DISTINCT 'source_id' AS key_name, source_id AS key_value, hcp_first_name AS a, "
    "hcp_middle_name AS b, hcp_last_name AS c, lower(dedup_id) AS d FROM staged "
    f"UNION SELECT DISTINCT 'activity', {_EVENT_KEY}, lower(sponsor), lower(cme_name), lower(topic), year "
    f"FROM staged WHERE {_EVENT_KEY} IS NOT NULL) "
    "SELECT key_name, key_value, count(*) AS tuples FROM p GROUP BY key_name, key_value HAVING count(*) >= 2")

PROFILE_URL_CONFLICTS = (
    f"{_PREFIX} SELECT * FROM (SELECT source_id, arg_min(source_url, row_id) AS kept_url, "
    f"{_sorted_set('source_url')} AS urls FROM staged GROUP BY source_id) WHERE len(urls) >= 2")

CONTACT_CASE_VARIANTS = (
    f"{_PREFIX}, {_T_CONTACT} SELECT source_id, contact_lower, contacts FROM (SELECT source_id, "
    f"lower(contact) AS contact_lower, {_sorted_set('contact')} AS contacts, count(*) AS n FROM hcp_contact "
    "WHERE contact IS NOT NULL GROUP BY source_id, lower(contact)) WHERE n >= 2")

EVENT_ROSTER = (
    f"{_ALL_TABLES} SELECT m.member_of, e.cme_name, e.year, m.source_id, p.hcp_first_name, p.hcp_last_name, "
    "m.designation FROM hcp_membership m JOIN cme_events e ON e.transaction_id = m.member_of "
    "JOIN hcp_profile p ON p.source_id = m.source_id")

HCP_DIRECTORY = (
    f"{_ALL_TABLES} SELECT p.source_id, p.hcp_first_name, p.hcp_middle_name, p.hcp_last_name, "
    "coalesce((SELECT list_sort(list_distinct(list(specialization))) FROM hcp_specialization x "
    "WHERE x.source_id = p.source_id AND specialization IS NOT NULL), []) AS specializations, "
    "coalesce((SELECT list_sort(list_distinct(list(credential))) FROM hcp_credential x "
    "WHERE x.source_id = p.source_id AND credential IS NOT NULL), []) AS credentials, "
    "coalesce((SELECT list_sort(list_distinct(list(contact))) FROM hcp_contact x "
    "WHERE x.source_id = p.source_id AND contact IS NOT NULL), []) AS contacts, "
    "coalesce((SELECT list_sort(list_distinct(list(affiliation_id))) FROM hcp_affiliation x "
    "WHERE x.source_id = p.source_id AND affiliation_id IS NOT NULL), []) AS affiliation_ids, "
    "(SELECT count(DISTINCT member_of) FROM hcp_membership x WHERE x.source_id = p.source_id) AS activities "
    "FROM hcp_profile p")

EVENT_PARTICIPATION = (
    f"{_ALL_TABLES} SELECT e.transaction_id, e.cme_name, e.year, "
    "(SELECT count(DISTINCT source_id) FROM hcp_membership m WHERE m.member_of = e.transaction_id) AS people, "
    "coalesce((SELECT list_sort(list_distinct(list(designation))) FROM hcp_membership m "
    "WHERE m.member_of = e.transaction_id AND designation IS NOT NULL), []) AS roles FROM cme_events e")

_COUNTS = [("raw", "cme_sheet_rows", "row_id", 27), ("staged", "staged", "source_id", 25),
           ("cme_events", "cme_events", "transaction_id", 7), ("hcp_profile", "hcp_profile", "transaction_id", 7),
           ("hcp_membership", "hcp_membership", "transaction_id", 8),
           ("affiliation_master", "affiliation_master", "affiliation_id", 6),
           ("hcp_affiliation", "hcp_affiliation", "transaction_id", 6),
           ("hcp_specialization", "hcp_specialization", "transaction_id", 5),
           ("hcp_contact", "hcp_contact", "transaction_id", 6),
           ("hcp_credential", "hcp_credential", "transaction_id", 5),
           ("hcp_add_features", "hcp_add_features", "transaction_id", 6)]

LOAD_REPORT = f"{_ALL_TABLES} " + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS keys, {c} AS columns FROM {t}"
    for n, t, k, c in _COUNTS)

_FKS = [("hcp_membership", "member_of", "cme_events", "transaction_id"),
        ("hcp_affiliation", "affiliation_id", "affiliation_master", "affiliation_id")] + [
    (c, "hcp_profile_transaction_id", "hcp_profile", "transaction_id")
    for c in ("hcp_membership", "hcp_affiliation", "hcp_specialization", "hcp_contact",
              "hcp_credential", "hcp_add_features")]

DANGLING_REFERENCE_CHECK = f"{_ALL_TABLES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {pk} FROM {p})) AS dangling, "
    f"count(*) FILTER (WHERE x.{col} IS NULL) AS nulls FROM {c} x"
    for c, col, p, pk in _FKS)

_RUN_TIME = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
_YEAR_DATE = ("CASE WHEN regexp_full_match(year, '[0-9]{4}') AND year <> '0000' "
              "THEN make_date(CAST(year AS INTEGER), 1, 1) END")

_T_TYPED = (f"typed AS (SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, {_YEAR_DATE} AS year, "
            f"cme_url, {_RUN_TIME} AS created_at, {_RUN_TIME} AS updated_at FROM cme_events)")

TYPED_EVENT_TABLE = f"{_PREFIX}, {_T_EVENTS}, {_T_TYPED} SELECT * FROM typed"

CONSTRAINT_VIOLATIONS = (
    f"{_PREFIX}, {_T_EVENTS}, {_T_TYPED} "
    "SELECT 'null_key' AS kind, 'transaction_id' AS column_name, NULL::VARCHAR AS transaction_id, count(*) AS n "
    "FROM typed WHERE transaction_id IS NULL HAVING count(*) > 0 "
    "UNION ALL SELECT 'duplicate_key', 'transaction_id', transaction_id, count(*) FROM typed "
    "WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1 "
    + " ".join(f"UNION ALL SELECT 'too_long', '{c}', transaction_id, length({c}) FROM typed "
               f"WHERE length({c}) > 255" for c in ("transaction_id", "therapeutic_area", "sponsor")))

EVENT_APPEND_NEW = (
    f"{_PREFIX}, {_T_EVENTS}, {_T_TYPED} SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, "
    "year, cme_url, created_at, updated_at FROM cme_event_store UNION ALL SELECT * FROM typed "
    "WHERE transaction_id NOT IN (SELECT transaction_id FROM cme_event_store)")

EVENT_STORE_MERGE = (
    f"{_PREFIX}, {_T_EVENTS}, {_T_TYPED} SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, "
    "year, cme_url, created_at, updated_at FROM cme_event_store "
    "WHERE transaction_id NOT IN (SELECT transaction_id FROM typed) "
    "UNION ALL SELECT t.transaction_id, t.therapeutic_area, t.sponsor, t.cme_name, t.topic, t.year, t.cme_url, "
    f"coalesce(s.created_at, {_RUN_TIME}), {_RUN_TIME} FROM typed t "
    "LEFT JOIN cme_event_store s ON s.transaction_id = t.transaction_id")

_MARKED_ROWS = ("marked_all AS (SELECT row_id, source_file, landed_at, "
                + ", ".join(f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" for c in _SHEET)
                + " FROM cme_sheet_rows)")

_NOT_BLANK = ("coalesce(hcp_full_name, hcp_dedup, credential, specialty, institution, city, state, country, "
              "role, topic, cme_name, year, sponsor, disclosures, source_link, email, bio, "
              "source_for_hcp_affliation_or_bio, npi) IS NOT NULL")

NEW_EVENTS_BY_LANDING_DAY = (
    f"WITH {_MARKED_ROWS}, r AS (SELECT landed_at, cme_name, source_link AS cme_url, sponsor, topic, "
    f"{_canon('year')} AS year FROM marked_all WHERE {_NOT_BLANK} AND {_has_text('hcp_full_name')}), "
    f"k AS (SELECT {_EVENT_KEY} AS k, landed_at FROM r), f AS (SELECT k, min(landed_at) AS first FROM k "
    "WHERE k IS NOT NULL GROUP BY k) SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*) AS new_keys "
    "FROM f GROUP BY 1")

LATE_FILE_REPORT = (
    "WITH f AS (SELECT source_file, min(landed_at) AS landed_at, count(DISTINCT row_id) AS rows, "
    "make_date(CAST(regexp_extract(source_file, 'cme/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER), "
    "CAST(regexp_extract(source_file, 'cme/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER), 1) AS folder_month "
    "FROM cme_sheet_rows GROUP BY source_file), g AS (SELECT *, "
    "epoch_us(landed_at) - CAST(date_diff('day', DATE '1970-01-01', folder_month + INTERVAL 1 MONTH) AS BIGINT) "
    "* 86400000000 AS late_us FROM f) SELECT source_file, folder_month, landed_at, "
    "CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late, rows FROM g WHERE late_us >= 0")

FILE_LOAD_SUMMARY = (
    f"WITH {_MARKED_ROWS}, ids AS (SELECT DISTINCT ON (row_id) * FROM marked_all ORDER BY row_id), "
    "c AS (SELECT *, min(row_id) OVER (PARTITION BY hcp_full_name, hcp_dedup, credential, specialty, institution, "
    "city, state, country, role, topic, cme_name, year, sponsor, disclosures, source_link, email, bio, "
    "source_for_hcp_affliation_or_bio, npi) AS first_id FROM ids), "
    f"o AS (SELECT source_file, CASE WHEN NOT ({_NOT_BLANK}) THEN 'blank' WHEN row_id <> first_id THEN 'copy' "
    f"WHEN {_has_text('hcp_full_name')} THEN 'staged' ELSE 'rejected' END AS outcome FROM c), "
    "per AS (SELECT source_file, count(*) AS ids, count(*) FILTER (WHERE outcome = 'staged') AS staged, "
    "count(*) FILTER (WHERE outcome = 'rejected') AS rejected, count(*) FILTER (WHERE outcome = 'blank') AS blank, "
    "count(*) FILTER (WHERE outcome = 'copy') AS copies FROM o GROUP BY source_file), "
    "r AS (SELECT source_file, count(*) AS rows FROM cme_sheet_rows GROUP BY source_file) "
    "SELECT r.source_file, r.rows, per.ids, per.staged, per.rejected, per.blank, per.copies FROM r "
    "JOIN per USING (source_file)")

# Activities an append-only feed stores: stored rows plus, per new key, the
# columns of the row that landed first (ties: least row_id).
STREAMING_EVENT_INGEST = (
    f"WITH {_MARKED_ROWS}, r AS (SELECT row_id, landed_at, cme_name, source_link AS cme_url, sponsor, topic, "
    f"{_canon('year')} AS year FROM marked_all WHERE {_NOT_BLANK} AND {_has_text('hcp_full_name')}), "
    f"k AS (SELECT {_EVENT_KEY} AS transaction_id, * FROM r), "
    "first AS (SELECT * FROM k WHERE transaction_id IS NOT NULL AND transaction_id NOT IN "
    "(SELECT transaction_id FROM cme_event_store) QUALIFY row_number() OVER (PARTITION BY transaction_id "
    "ORDER BY landed_at, row_id) = 1) "
    "SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, year, cme_url FROM cme_event_store "
    "UNION ALL SELECT transaction_id, 'oncology', nullif(lower(sponsor), ''), nullif(cme_name, ''), "
    f"nullif(lower(topic), ''), {_YEAR_DATE}, nullif(cme_url, '') FROM first")

# The file-by-file load: per new key, the row of the first file holding it
# (files ordered by landing time, then path), least row_id within the file.
RESTART_AFTER_STOP = (
    f"WITH {_MARKED_ROWS}, fo AS (SELECT source_file, min(landed_at) AS fl FROM cme_sheet_rows GROUP BY 1), "
    "r AS (SELECT m.row_id, fo.fl, m.source_file, cme_name, source_link AS cme_url, sponsor, topic, "
    f"{_canon('year')} AS year FROM marked_all m JOIN fo USING (source_file) "
    f"WHERE {_NOT_BLANK} AND {_has_text('hcp_full_name')}), "
    f"k AS (SELECT {_EVENT_KEY} AS transaction_id, * FROM r), "
    "first AS (SELECT * FROM k WHERE transaction_id IS NOT NULL AND transaction_id NOT IN "
    "(SELECT transaction_id FROM cme_event_store) QUALIFY row_number() OVER (PARTITION BY transaction_id "
    "ORDER BY fl, source_file, row_id) = 1) "
    "SELECT transaction_id, therapeutic_area, sponsor, cme_name, topic, year, cme_url FROM cme_event_store "
    "UNION ALL SELECT transaction_id, 'oncology', nullif(lower(sponsor), ''), nullif(cme_name, ''), "
    f"nullif(lower(topic), ''), {_YEAR_DATE}, nullif(cme_url, '') FROM first")

SPECIALTY_HEADCOUNT = (f"{_PREFIX}, {_T_SPECIALIZATION} SELECT specialization, count(DISTINCT source_id) "
                       "AS people FROM hcp_specialization GROUP BY specialization")

SPONSOR_SUMMARY = (
    f"{_ALL_TABLES}, ev AS (SELECT transaction_id, sponsor, CASE WHEN regexp_full_match(year, '[0-9]{{4}}') "
    "THEN CAST(year AS INTEGER) END AS y FROM cme_events) SELECT e.sponsor, count(*) AS activities, "
    "min(y) AS first_year, max(y) AS last_year, "
    "coalesce(sum((SELECT count(*) FROM hcp_membership m WHERE m.member_of = e.transaction_id)), 0) "
    "AS memberships, (SELECT count(DISTINCT m.source_id) FROM hcp_membership m JOIN ev e2 "
    "ON e2.transaction_id = m.member_of WHERE e2.sponsor IS NOT DISTINCT FROM e.sponsor) AS people "
    "FROM ev e GROUP BY e.sponsor")

_SPLIT = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
_PROFILE_COLUMNS = "source_id, source, hcp_first_name, hcp_middle_name, hcp_last_name, source_url, transaction_id"


def _profile_of(condition: str) -> str:
    """hcp_profile built from the rows landed under ``condition`` only."""
    prefix = _PREFIX.replace("FROM cme_sheet_rows)", f"FROM cme_sheet_rows WHERE {condition})", 1)
    return f"{prefix}, {_T_PROFILE} SELECT * FROM hcp_profile"


# Run 1 stores the profiles of rows landed before the split at the split
# time; run 2 upserts those landed from the split on at the run time.
INCREMENTAL_PROFILE_LOAD = (
    f"WITH r1 AS ({_profile_of('landed_at < ' + _SPLIT)}), r2 AS ({_profile_of('landed_at >= ' + _SPLIT)}) "
    f"SELECT {_PROFILE_COLUMNS}, CASE WHEN transaction_id IN (SELECT transaction_id FROM r1) THEN {_SPLIT} "
    f"ELSE {_RUN_TIME} END AS created_at, {_RUN_TIME} AS updated_at FROM r2 "
    f"UNION ALL SELECT {_PROFILE_COLUMNS}, {_SPLIT}, {_SPLIT} FROM r1 "
    "WHERE transaction_id NOT IN (SELECT transaction_id FROM r2)")

_NINE = [(n, t, k) for n, t, k, _ in _COUNTS[2:]]

# The nightly load reports each table as built; every load succeeds.
CME_FULL_LOAD = f"{_ALL_TABLES} " + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS keys, 'success' AS status FROM {t}"
    for n, t, k in _NINE)

# After two runs split by landing time the stored tables hold the keys of one
# run over all rows; the activity table also keeps every stored activity.
INCREMENTAL_FULL_LOAD = f"{_ALL_TABLES} " + " UNION ALL ".join(
    ("SELECT 'cme_events' AS table_name, count(*) AS rows FROM (SELECT transaction_id FROM cme_event_store "
     "UNION SELECT transaction_id FROM cme_events)") if n == "cme_events" else
    f"SELECT '{n}', count(DISTINCT {k}) FROM {t}" for n, t, k in _NINE)

HCP_ACTIVITY_TIMELINE = (
    f"{_PREFIX}, {_T_MEMBERSHIP} SELECT source_id, year, count(DISTINCT member_of) AS activities, "
    f"{_sorted_set('designation')} AS roles FROM hcp_membership GROUP BY source_id, year")

# Job name -> reference statement.
REFERENCE_SQL = {
    "missing_markers": MISSING_MARKERS,
    "conform_headers": CONFORM_HEADERS,
    "distinct_sheet_rows": DISTINCT_SHEET_ROWS,
    "stage_sheet_rows": STAGE_SHEET_ROWS,
    "staging_rejects": STAGING_REJECTS,
    "name_parts": NAME_PARTS,
    "person_identity": PERSON_IDENTITY,
    "canonical_year": CANONICAL_YEAR,
    "event_keys": EVENT_KEYS,
    "location_keys": LOCATION_KEYS,
    "specialty_items": SPECIALTY_ITEMS,
    "cme_events": CME_EVENTS,
    "hcp_profile": HCP_PROFILE,
    "hcp_profile_as_written": HCP_PROFILE_AS_WRITTEN,
    "hcp_membership": HCP_MEMBERSHIP,
    "hcp_membership_as_written": HCP_MEMBERSHIP_AS_WRITTEN,
    "affiliation_master": AFFILIATION_MASTER,
    "hcp_affiliation": HCP_AFFILIATION,
    "hcp_affiliation_as_written": HCP_AFFILIATION_AS_WRITTEN,
    "hcp_specialization": HCP_SPECIALIZATION,
    "hcp_specialization_as_written": HCP_SPECIALIZATION_AS_WRITTEN,
    "hcp_contact": HCP_CONTACT,
    "hcp_credential": HCP_CREDENTIAL,
    "hcp_add_features": HCP_ADD_FEATURES,
    "merged_identity_audit": MERGED_IDENTITY_AUDIT,
    "event_title_variants": EVENT_TITLE_VARIANTS,
    "institution_spelling_variants": INSTITUTION_SPELLING_VARIANTS,
    "hash_part_collisions": HASH_PART_COLLISIONS,
    "profile_url_conflicts": PROFILE_URL_CONFLICTS,
    "contact_case_variants": CONTACT_CASE_VARIANTS,
    "event_roster": EVENT_ROSTER,
    "hcp_directory": HCP_DIRECTORY,
    "event_participation": EVENT_PARTICIPATION,
    "load_report": LOAD_REPORT,
    "dangling_reference_check": DANGLING_REFERENCE_CHECK,
    "typed_event_table": TYPED_EVENT_TABLE,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "event_append_new": EVENT_APPEND_NEW,
    "event_store_merge": EVENT_STORE_MERGE,
    "new_events_by_landing_day": NEW_EVENTS_BY_LANDING_DAY,
    "late_file_report": LATE_FILE_REPORT,
    "file_load_summary": FILE_LOAD_SUMMARY,
    "streaming_event_ingest": STREAMING_EVENT_INGEST,
    "restart_after_stop": RESTART_AFTER_STOP,
    "specialty_headcount": SPECIALTY_HEADCOUNT,
    "sponsor_summary": SPONSOR_SUMMARY,
    "incremental_profile_load": INCREMENTAL_PROFILE_LOAD,
    "cme_full_load": CME_FULL_LOAD,
    "incremental_full_load": INCREMENTAL_FULL_LOAD,
    "hcp_activity_timeline": HCP_ACTIVITY_TIMELINE,
}
