"""Key recipes of the data model.

Each key hashes its parts with ``hash_key`` (SHA-256 of the concatenation,
no separator). The text hashed for a missing part differs by key, since the
stored keys were first made by code that printed a missing value as 'None',
'nan' or 'none' depending on where it came from; the tokens below keep
those keys stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.keys import hash_key, part
from rosterline.functions.text import col_of, fold
from rosterline.schema import EVENT_FIELDS


def source_id(first="hcp_first_name", middle="hcp_middle_name",
              last="hcp_last_name", dedup="dedup_id") -> Column:
    """Person identity: first, middle ?? 'None', last, lower(dedup) ?? 'nan'."""
    return hash_key(col_of(first), part(middle, "None"), col_of(last),
                    part(F.lower(col_of(dedup)), "nan"))


def event_parts() -> list[Column]:
    """Activity key parts after the area: lower(sponsor) ?? 'nan',
    lower(cme_name) ?? 'nan', lower(topic) ?? 'nan', year ?? 'None'."""
    return [
        part(F.lower("sponsor"), "nan"),
        part(F.lower("cme_name"), "nan"),
        part(F.lower("topic"), "nan"),
        part(F.col("year"), "None"),
    ]


def has_event(row_fields=EVENT_FIELDS) -> Column:
    """True unless the five activity fields are all null."""
    return F.greatest(*[F.col(c).isNotNull() for c in row_fields])


def event_key(therapeutic_area: str) -> Column:
    """Activity key of a staged row; null when its five activity fields are
    all null. The URL is not part of the key."""
    key = hash_key(F.lower(F.lit(therapeutic_area)), *event_parts())
    return F.when(has_event(), key)


def folded_location() -> dict[str, Column]:
    """City, state and country lowercased and stripped (null stays null)."""
    return {c: fold(c) for c in ("city", "state", "country")}


def affiliation_id(affiliation="affiliation") -> Column:
    """Institution id: lower(name) unstripped, then the folded city, state and
    country, each ?? 'none'. Expects folded location columns; null when the
    institution name is null."""
    a = F.col(affiliation)
    key = hash_key(F.lower(a), part(F.col("city"), "none"),
                   part(F.col("state"), "none"), part(F.col("country"), "none"))
    return F.when(a.isNotNull(), key)


def profile_key(source: str, source_id_col="source_id") -> Column:
    """Profile key: lower(source), source_id."""
    return hash_key(F.lower(F.lit(source)), F.col(source_id_col))


def membership_key(source: str) -> Column:
    """Membership key: lower(source), source_id, member_of, designation (in lower
    case already), year ?? 'None'."""
    return hash_key(F.lower(F.lit(source)), F.col("source_id"), F.col("member_of"), F.col("designation"),
                    part("year", "None"))


def affiliation_link_key(source: str) -> Column:
    """Person-institution link key: lower(source), source_id, affiliation_id ?? 'nan'."""
    return hash_key(F.lower(F.lit(source)), F.col("source_id"), part("affiliation_id", "nan"))


def attribute_key(source: str, *values: Column) -> Column:
    """Key of a person's attribute: source, source_id, then the values."""
    return hash_key(F.lit(source), F.col("source_id"), *values)
