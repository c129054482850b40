"""The nine keyed tables built from staged rows.

Link and attribute tables deduplicate with one keyed aggregation each
(``first_texts_per_key``), so each costs a single shuffle that Spark combines
map-side, however many rows one person or one activity holds. The shuffle carries what a
key is made of, ids as bytes; keys and constants are added after it. Keys hash a
missing value as a token text ('none', 'None', 'nan'), so a null and that
text typed by a curator share a key; the row with the least row_id wins.

Every builder takes the staged rows (``plans.staging.stage``) and returns a
table unique on its key, empty text turned to null. Foreign keys to the
profile and activity tables are pure functions of columns every staged row
carries, so children compute them directly instead of joining their parents:
that saves six shuffles of the largest tables and cannot dangle when parent
and child come from the same batch (``dangling_reference_check`` verifies).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.keys import packed, part, unpacked
from rosterline.functions.lists import clean_item, clean_item_as_written, raw_items
from rosterline.functions.names import name_parts_as_written
from rosterline.functions.text import empty_to_null, fold, strip
from rosterline.operators.dedup import (
    first_non_null_per_column,
    first_row_per_key,
    first_texts_per_key,
)
from rosterline.plans import recipes
from rosterline.schema import EVENT_FIELDS, NAME_PART_COLUMNS, TABLE_COLUMNS

_INSTITUTION = ["affiliation", "city", "state", "country"]

# Columns that each table is built from, besides row_id and source_id.
BUILT_FROM = {
    "cme_events": EVENT_FIELDS,
    "hcp_profile": [*NAME_PART_COLUMNS, "source_url"],
    "affiliation_master": _INSTITUTION,
    "hcp_membership": ["designation", *EVENT_FIELDS],
    "hcp_affiliation": _INSTITUTION,
    "hcp_specialization": ["specialization"],
    "hcp_contact": ["contact"],
    "hcp_credential": ["credential"],
    "hcp_add_features": ["overview", "cme_disclosure"],
}


def _finish(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Output columns of table ``name`` in order, empty text as null, and those to keep."""
    return df.select(*[empty_to_null(c).alias(c) for c in TABLE_COLUMNS[name]], *keep)


def _person_link(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("hcp_profile_transaction_id", recipes.profile_key(source))


def _links(df: DataFrame, ids: Sequence[str], texts: Mapping[str, str], source: str) -> DataFrame:
    """One row per person, further ``ids`` and ``texts`` (see ``first_texts_per_key``),
    with the source and the key of the profile."""
    ids = ["source_id", *ids]
    df = first_texts_per_key(df.withColumns({c: packed(c) for c in ids}), ids, texts, "row_id")
    return _person_link(df.withColumns({c: unpacked(c) for c in ids}), source).withColumn("source", F.lit(source))


def cme_events(staged: DataFrame, therapeutic_area: str = "oncology", within: Sequence[str] = ()) -> DataFrame:
    """Activities: one row per activity key, taken whole from its row with
    the least row_id. Sponsor and topic are lowercased; the title keeps its
    case and the URL (not in the key) is that row's. With ``within`` there is one
    row per key and value of those columns, which the result keeps."""
    df = staged.filter(recipes.has_event()).select(
        "row_id", *within, "cme_name", "cme_url",
        F.lower("sponsor").alias("sponsor"), F.lower("topic").alias("topic"), "year",
        recipes.event_key(therapeutic_area).alias("transaction_id"))
    df = first_row_per_key(df, "transaction_id", "row_id",
                           ["cme_name", "cme_url", "sponsor", "topic", "year"], within)
    return _finish(df.withColumn("therapeutic_area", F.lit(therapeutic_area)), "cme_events", within)


def hcp_profile(staged: DataFrame, source: str = "cme") -> DataFrame:
    """Professionals: one row per source_id; each name part and the bio
    source URL come, independently, from the earliest row where they are
    not null."""
    df = first_non_null_per_column(staged.withColumn("source_id", packed("source_id")), "source_id", "row_id",
                                   NAME_PART_COLUMNS + ["source_url"])
    df = df.withColumn("source_id", unpacked("source_id"))
    df = df.withColumns({"source": F.lit(source),
                         "transaction_id": recipes.profile_key(source)})
    return _finish(df, "hcp_profile")


def hcp_profile_as_written(staged: DataFrame, source: str = "cme") -> DataFrame:
    """Professionals with name parts from a split on single spaces without
    stripping, so stray spaces shift the parts and the identity."""
    df = staged.withColumns(name_parts_as_written("hcp_full_name"))
    df = df.withColumn("source_id", recipes.source_id())
    return hcp_profile(df, source)


def _membership_rows(staged: DataFrame, source: str, therapeutic_area: str) -> DataFrame:
    return staged.filter(F.col("designation").isNotNull()).select(
        "row_id", "source_id", F.lower("designation").alias("designation"), "year",
        recipes.event_key(therapeutic_area).alias("member_of"),
        "sponsor", "cme_name", "topic")


def _membership_table(rows: DataFrame, source: str, therapeutic_area: str) -> DataFrame:
    df = rows.select("row_id", "source_id", "designation", "year", "member_of")
    df = _links(df, ["member_of"], {"designation": "", "year": "None"}, source).withColumns({
        "therapeutic_area": F.lit(therapeutic_area),
        "transaction_id": recipes.membership_key(source),
    })
    return _finish(df, "hcp_membership")


def hcp_membership(staged: DataFrame, source: str = "cme",
                   therapeutic_area: str = "oncology") -> DataFrame:
    """Person-activity links: one row per person, activity, role and year.
    The role is lowercased but not stripped; rows without a role or without
    any activity field are left out."""
    rows = _membership_rows(staged, source, therapeutic_area)
    return _membership_table(rows.filter(F.col("member_of").isNotNull()), source, therapeutic_area)


def hcp_membership_as_written(staged: DataFrame, source: str = "cme",
                              therapeutic_area: str = "oncology") -> DataFrame:
    """Memberships with the literal activity match: a row survives only if
    some staged row with the same lowercased sponsor and topic and the same
    year has a title exactly equal to this row's lowercased title. A title
    only ever typed with capitals matches nothing; null parts never match."""
    rows = _membership_rows(staged, source, therapeutic_area).filter(
        F.col("sponsor").isNotNull() & F.col("cme_name").isNotNull()
        & F.col("topic").isNotNull() & F.col("year").isNotNull())
    rows = rows.select("*", F.lower("sponsor").alias("_s"), F.lower("cme_name").alias("_n"),
                       F.lower("topic").alias("_t"))
    # A matching title equals a lowercased title, so only titles already in
    # lower case can match: the lookup side stays as small as that set.
    titles = (staged.filter(F.col("cme_name") == F.lower("cme_name"))
              .select(F.lower("sponsor").alias("_s"), F.col("cme_name").alias("_n"),
                      F.lower("topic").alias("_t"), F.col("year").alias("_y"))
              .filter(F.col("_s").isNotNull() & F.col("_t").isNotNull() & F.col("_y").isNotNull())
              .distinct())
    cond = ((rows["_s"] == titles["_s"]) & (rows["_n"] == titles["_n"])
            & (rows["_t"] == titles["_t"]) & (rows["year"] == titles["_y"]))
    kept = rows.join(titles, cond, "left_semi")
    return _membership_table(kept, source, therapeutic_area)


def affiliation_master(staged: DataFrame, source: str = "cme") -> DataFrame:
    """Institutions: one row per institution id, taken whole from its row with
    the least row_id, so the name keeps the first spelling seen. The location
    is folded; the name is lowercased for the id but not stripped."""
    df = staged.filter(F.col("affiliation").isNotNull()).select(
        "row_id", "affiliation", *[v.alias(k) for k, v in recipes.folded_location().items()])
    df = df.withColumn("affiliation_id", recipes.affiliation_id())
    df = first_row_per_key(df, "affiliation_id", "row_id",
                           ["affiliation", "city", "state", "country"])
    return _finish(df.withColumn("reference", F.lit(source)), "affiliation_master")


def _affiliation_links(df: DataFrame, source: str) -> DataFrame:
    """Links from (source_id, affiliation_id) pairs."""
    # An id is never the text that stands for a missing one, so each pair is a key.
    df = df.select(packed("source_id").alias("source_id"), packed("affiliation_id").alias("affiliation_id")).distinct()
    df = df.withColumns({c: unpacked(c) for c in df.columns})
    df = _person_link(df, source).withColumns({
        "source": F.lit(source),
        "reference": F.when(F.col("affiliation_id").isNotNull(), F.lit(source)),
        "transaction_id": recipes.affiliation_link_key(source),
    })
    return _finish(df, "hcp_affiliation")


def hcp_affiliation(staged: DataFrame, source: str = "cme") -> DataFrame:
    """Person-institution links from every staged row; a row without an
    institution gives the person one link with a null institution id."""
    df = staged.select("row_id", "source_id", "affiliation",
                       *[v.alias(k) for k, v in recipes.folded_location().items()])
    return _affiliation_links(df.withColumn("affiliation_id", recipes.affiliation_id()), source)


def hcp_affiliation_as_written(staged: DataFrame, master: DataFrame,
                               source: str = "cme") -> DataFrame:
    """Links with the literal lookup: a row finds the institution table row
    whose name, city, state and country equal its own raw, unfolded texts
    (all four non-null; null never matches), else gets a null id."""
    m = master.select(F.col("affiliation").alias("_a"), F.col("city").alias("_c"),
                      F.col("state").alias("_st"), F.col("country").alias("_co"),
                      "affiliation_id")
    cond = ((F.col("affiliation") == F.col("_a")) & (F.col("city") == F.col("_c"))
            & (F.col("state") == F.col("_st")) & (F.col("country") == F.col("_co")))
    rows = staged.select("row_id", "source_id", "affiliation", "city", "state", "country")
    # Rows with a null lookup column can match nothing; keeping them out of
    # the join keeps their null keys from piling into one shuffle partition.
    complete = (F.col("affiliation").isNotNull() & F.col("city").isNotNull()
                & F.col("state").isNotNull() & F.col("country").isNotNull())
    matched = rows.filter(complete).join(m, cond, "left").select("row_id", "source_id", "affiliation_id")
    unmatched = rows.filter(~complete).select(
        "row_id", "source_id", F.lit(None).cast("string").alias("affiliation_id"))
    df = matched.unionByName(unmatched)
    return _affiliation_links(df, source)


def _specialization(staged: DataFrame, source: str, cleaner) -> DataFrame:
    df = staged.filter(F.col("specialization").isNotNull()).select(
        "row_id", "source_id", F.explode(raw_items("specialization")).alias("item"))
    df = df.select("row_id", "source_id", cleaner("item").alias("specialization"))
    df = df.filter(F.col("specialization") != F.lit(""))
    df = _links(df, [], {"specialization": ""}, source).withColumn(
        "transaction_id", recipes.attribute_key(source, F.col("specialization")))
    return _finish(df, "hcp_specialization")


def hcp_specialization(staged: DataFrame, source: str = "cme") -> DataFrame:
    """One row per person and single specialty: lists are lowercased, split on
    commas and stripped; a leading 'and ' and a trailing ' and' are dropped;
    empty items are dropped."""
    return _specialization(staged, source, clean_item)


def hcp_specialization_as_written(staged: DataFrame, source: str = "cme") -> DataFrame:
    """Specialties with the literal conjunction removal, which deletes every
    'and' inside an item that starts or ends with the word."""
    return _specialization(staged, source, clean_item_as_written)


def hcp_contact(staged: DataFrame, source: str = "cme") -> DataFrame:
    """One row per person and contact text: stripped, case kept, neither
    validated nor split. A white-space-only contact stays as a null row."""
    df = staged.filter(F.col("contact").isNotNull()).select(
        "row_id", "source_id", empty_to_null(strip("contact")).alias("contact"))
    df = _links(df, [], {"contact": "None"}, source).withColumns({
        "contact_type": F.lit("email"),
        "transaction_id": recipes.attribute_key(source, F.lit("email"), part("contact", "None")),
    })
    return _finish(df, "hcp_contact")


def hcp_credential(staged: DataFrame, source: str = "cme") -> DataFrame:
    """One row per person and credential text, folded and not split on
    commas. A white-space-only credential stays as a null row."""
    df = staged.filter(F.col("credential").isNotNull()).select(
        "row_id", "source_id", empty_to_null(fold("credential")).alias("credential"))
    df = _links(df, [], {"credential": "none"}, source).withColumn(
        "transaction_id", recipes.attribute_key(source, part("credential", "none")))
    return _finish(df, "hcp_credential")


def hcp_add_features(staged: DataFrame, source: str = "cme") -> DataFrame:
    """One row per person and (biography, disclosure) pair, both folded; a
    disclosure without a biography is dropped."""
    df = staged.filter(F.col("overview").isNotNull()).select(
        "row_id", "source_id",
        empty_to_null(fold("overview")).alias("overview"),
        empty_to_null(fold("cme_disclosure")).alias("cme_disclosure"))
    df = _links(df, [], {"overview": "none", "cme_disclosure": "none"}, source).withColumn(
        "transaction_id", recipes.attribute_key(source, part("overview", "none"), part("cme_disclosure", "none")))
    return _finish(df, "hcp_add_features")


def needed_columns(staged: DataFrame, names: Iterable[str] = TABLE_COLUMNS) -> DataFrame:
    """Staged rows with the columns that the named tables are built from."""
    used = {"row_id", "source_id"}.union(*[BUILT_FROM[n] for n in names])
    return staged.select(*[c for c in staged.columns if c in used])


def build_all(staged: DataFrame, source: str = "cme", therapeutic_area: str = "oncology",
              names: Iterable[str] = TABLE_COLUMNS) -> dict[str, DataFrame]:
    """The nine tables, or those named, from one staged frame, keyed by table name."""
    builders = {
        "cme_events": lambda: cme_events(staged, therapeutic_area),
        "hcp_profile": lambda: hcp_profile(staged, source),
        "affiliation_master": lambda: affiliation_master(staged, source),
        "hcp_membership": lambda: hcp_membership(staged, source, therapeutic_area),
        "hcp_affiliation": lambda: hcp_affiliation(staged, source),
        "hcp_specialization": lambda: hcp_specialization(staged, source),
        "hcp_contact": lambda: hcp_contact(staged, source),
        "hcp_credential": lambda: hcp_credential(staged, source),
        "hcp_add_features": lambda: hcp_add_features(staged, source),
    }
    return {name: builders[name]() for name in names}


def credential_items(staged: DataFrame) -> DataFrame:
    """One row per person and single degree: credentials are lowercased, split
    on commas and cleaned as specialties are, so 'MD, PhD' and 'phd,md' agree."""
    items = staged.filter(F.col("credential").isNotNull()).select(
        "source_id", F.explode(raw_items("credential")).alias("item"))
    return (items.select("source_id", clean_item("item").alias("credential"))
            .filter(F.col("credential") != F.lit("")).distinct())
