"""Sheet headers, column names and the output column lists of every table."""

from __future__ import annotations

import re

# The 23 roster sheet headers, in the order of the roster layout.
SHEET_HEADERS = [
    "HCP Full Name",
    "HCP Dedup",
    "Credential",
    "Specialty",
    "Institution",
    "City",
    "State",
    "Country",
    "Role",
    "Topic",
    "CME name",
    "Year",
    "Sponsor",
    "Source Link",
    "Disclosures",
    "email",
    "Bio",
    "Source for HCP affliation or bio",
    "NPI",
    "Notes",
    "Prof or Assoc Prof etc",
    "Completed by",
    "Source Link for HCP Affiliation and Bio",
]

# Headers a workbook may lack; every other sheet header is required.
OPTIONAL_HEADERS = [
    "NPI",
    "Notes",
    "Prof or Assoc Prof etc",
    "Completed by",
    "Source Link for HCP Affiliation and Bio",
]

REQUIRED_HEADERS = [h for h in SHEET_HEADERS if h not in OPTIONAL_HEADERS]


def header_column(header: str) -> str:
    """Raw column name of a sheet header: lower case, every run of characters
    other than letters and digits replaced by ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


# Raw column names, in the order of SHEET_HEADERS.
RAW_SHEET_COLUMNS = [header_column(h) for h in SHEET_HEADERS]

# Column order of the decoded sheet-row table (the 23 sheet columns).
SHEET_ROW_COLUMNS = [
    "hcp_full_name", "hcp_dedup", "credential", "specialty", "institution",
    "city", "state", "country", "role", "topic", "cme_name", "year", "sponsor",
    "disclosures", "source_link", "email", "notes", "prof_or_assoc_prof_etc",
    "bio", "source_for_hcp_affliation_or_bio", "npi", "completed_by",
    "source_link_for_hcp_affiliation_and_bio",
]

# Raw column -> conformed column; columns not listed keep their name.
RENAMES = {
    "hcp_dedup": "dedup_id",
    "specialty": "specialization",
    "institution": "affiliation",
    "role": "designation",
    "disclosures": "cme_disclosure",
    "source_link": "cme_url",
    "email": "contact",
    "bio": "overview",
    "source_for_hcp_affliation_or_bio": "source_url",
}

# Curator columns the load ignores.
DROPPED_COLUMNS = [
    "notes",
    "prof_or_assoc_prof_etc",
    "completed_by",
    "source_link_for_hcp_affiliation_and_bio",
]

# The 19 kept columns under their conformed names, in output order.
KEPT_COLUMNS = [
    "hcp_full_name", "dedup_id", "credential", "specialization", "affiliation",
    "city", "state", "country", "designation", "topic", "cme_name", "year",
    "sponsor", "cme_disclosure", "cme_url", "contact", "overview",
    "source_url", "npi",
]

# Raw names of the kept columns that must be present (all but npi).
REQUIRED_RAW_COLUMNS = [
    c for c in SHEET_ROW_COLUMNS if c not in DROPPED_COLUMNS and c != "npi"
]

NAME_PART_COLUMNS = ["hcp_first_name", "hcp_middle_name", "hcp_last_name"]

STAGED_COLUMNS = ["row_id"] + KEPT_COLUMNS + NAME_PART_COLUMNS + ["source", "source_id"]

EVENT_FIELDS = ["cme_name", "cme_url", "sponsor", "topic", "year"]

# Output columns of the nine tables, and the key column of each.
TABLE_COLUMNS = {
    "cme_events": ["cme_name", "cme_url", "sponsor", "topic", "year",
                   "therapeutic_area", "transaction_id"],
    "hcp_profile": ["source_id", "source", "hcp_first_name", "hcp_middle_name",
                    "hcp_last_name", "source_url", "transaction_id"],
    "hcp_membership": ["source", "source_id", "designation", "year",
                       "therapeutic_area", "member_of",
                       "hcp_profile_transaction_id", "transaction_id"],
    "affiliation_master": ["reference", "affiliation", "city", "state",
                           "country", "affiliation_id"],
    "hcp_affiliation": ["source", "source_id", "reference", "affiliation_id",
                        "hcp_profile_transaction_id", "transaction_id"],
    "hcp_specialization": ["source", "source_id", "specialization",
                           "hcp_profile_transaction_id", "transaction_id"],
    "hcp_contact": ["source", "source_id", "contact",
                    "hcp_profile_transaction_id", "contact_type",
                    "transaction_id"],
    "hcp_credential": ["source", "source_id", "credential",
                       "hcp_profile_transaction_id", "transaction_id"],
    "hcp_add_features": ["source", "source_id", "cme_disclosure", "overview",
                         "hcp_profile_transaction_id", "transaction_id"],
}

TABLE_KEYS = {name: "transaction_id" for name in TABLE_COLUMNS}
TABLE_KEYS["affiliation_master"] = "affiliation_id"

# Parents first: a child table is loaded only after the tables it points at.
LOAD_ORDER = [
    "cme_events",
    "hcp_profile",
    "affiliation_master",
    "hcp_membership",
    "hcp_affiliation",
    "hcp_specialization",
    "hcp_contact",
    "hcp_credential",
    "hcp_add_features",
]

# Stored form of the activity table.
STORED_EVENT_COLUMNS = ["transaction_id", "therapeutic_area", "sponsor",
                        "cme_name", "topic", "year", "cme_url",
                        "created_at", "updated_at"]
