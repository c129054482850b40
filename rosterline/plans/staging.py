"""Staging: raw sheet rows to one clean, identified row per distinct sheet row.

Raw rows carry ``row_id`` (their order in the feed) and the 23 sheet columns
as nullable strings. Staging nulls missing-value markers, conforms the column
names, removes exact copies (keeping the least ``row_id``) and blank rows,
sets nameless rows aside and gives every row a person identity.

``row_id`` may be any orderable column (a struct of path and sheet row for
rows decoded straight from workbooks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions import lists as list_fns
from rosterline.functions import years as year_fns
from rosterline.functions.markers import null_markers
from rosterline.functions.names import name_parts
from rosterline.functions.text import canonical_number_text, has_text
from rosterline.operators.dedup import distinct_keep_least, distinct_long_rows, one_copy_each
from rosterline.plans import recipes
from rosterline.schema import (
    DROPPED_COLUMNS,
    KEPT_COLUMNS,
    RENAMES,
    REQUIRED_RAW_COLUMNS,
    SHEET_ROW_COLUMNS,
    STAGED_COLUMNS,
)


class MissingHeaderError(ValueError):
    """A required sheet column is absent."""


def missing_markers(raw: DataFrame) -> DataFrame:
    """Null the spreadsheet readers' missing-value markers in the sheet
    columns present; other columns are unchanged."""
    return null_markers(raw, [c for c in SHEET_ROW_COLUMNS if c in raw.columns])


def check_required(df: DataFrame) -> None:
    absent = [c for c in REQUIRED_RAW_COLUMNS if c not in df.columns]
    if absent:
        raise MissingHeaderError("missing required sheet column(s): " + ", ".join(absent))


def conform(raw: DataFrame) -> DataFrame:
    """Rename sheet columns to model names and drop the curator columns.

    Raises ``MissingHeaderError`` naming any absent required column; an
    absent ``npi`` becomes null and unknown columns pass through."""
    check_required(raw)
    df = raw.drop(*DROPPED_COLUMNS)
    if "npi" not in df.columns:
        df = df.withColumn("npi", F.lit(None).cast("string"))
    return df.withColumnsRenamed(RENAMES)


def conform_headers(raw: DataFrame) -> DataFrame:
    """One row per distinct row_id with the 19 kept columns under model
    names, values unchanged (no marker, case or white-space handling).
    Rows sharing a row_id are identical copies, so any of them will do."""
    df = conform(raw)
    extra = [c for c in df.columns
             if c not in KEPT_COLUMNS and c not in ("row_id", "source_file", "sheet_row", "landed_at")]
    return df.select("row_id", *KEPT_COLUMNS, *extra).transform(one_copy_each, "row_id")


def all_null(columns=KEPT_COLUMNS):
    return F.greatest(*[F.col(c).isNotNull() for c in columns]) == F.lit(False)


def distinct_sheet_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the 19 kept columns after marker
    handling (nulls equal), except the all-null combination: the least
    row_id having it and ``copies``, its number of distinct row_ids."""
    # Dealt by row_id, as the count of distinct row_ids needs them anyway: a task that
    # compares whole rows then holds a small part of them and not those of an input split.
    df = conform(missing_markers(raw)).repartition("row_id")
    out = distinct_keep_least(df, KEPT_COLUMNS, "row_id", count_as="copies")
    return out.filter(~all_null()).select("row_id", *KEPT_COLUMNS, "copies")


def row_digest() -> Column:
    """Equal for rows that agree in all kept columns, nulls included, and null for a blank row."""
    # Null fields are left out of the JSON text, so null equals only null.
    return F.when(~all_null(), F.sha2(F.to_json(F.struct(*KEPT_COLUMNS)), 256))


def _distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The least row_id and ``columns`` of every distinct conformed row but the blank one.

    A digest stands for the whole row, so that no task holds biographies for the sake
    of comparing rows, and none travels that is not asked for."""
    df = rows.filter(~all_null())
    if set(columns) >= set(KEPT_COLUMNS):
        return distinct_long_rows(df, KEPT_COLUMNS, "row_id", row_digest())
    return distinct_keep_least(df.withColumn("_row", row_digest()), ["_row", *columns], "row_id").drop("_row")


def identify(rows: DataFrame, source: str, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical year and dedup id, name parts, source and person identity
    for rows whose name holds text. The year may be absent, and so may all
    columns that the identity does not need. ``keep`` names further columns to keep."""
    df = rows.withColumns({c: canonical_number_text(c) for c in ("year", "dedup_id") if c in rows.columns})
    df = df.withColumns(name_parts("hcp_full_name"))
    df = df.withColumns({"source": F.lit(source)})
    df = df.withColumn("source_id", recipes.source_id())
    return df.select(*[c for c in STAGED_COLUMNS if c in df.columns], *keep)


def stage(raw: DataFrame, source: str = "cme", columns: Sequence[str] = STAGED_COLUMNS) -> DataFrame:
    """Staged rows: one per kept distinct sheet row that names a person, with
    ``row_id`` and those of the staged ``columns`` that the caller needs."""
    needed = [c for c in KEPT_COLUMNS if c in {*columns, "hcp_full_name", "dedup_id"}]
    rows = identify(_distinct_rows(conform(missing_markers(raw)), needed).filter(has_text("hcp_full_name")), source)
    return rows.select(*[c for c in STAGED_COLUMNS if c == "row_id" or c in columns])


def identified_rows(raw: DataFrame, source: str = "cme", keep: Sequence[str] = ()) -> DataFrame:
    """Every named, non-blank raw row, identified as ``stage`` identifies
    rows, but without copy removal.

    The nine tables need no copy removal: each table keeps, per key, values
    of the row with the least row_id, or a set of values. Every raw row has
    a staged copy with identical values and a row_id no greater than its
    own, so the least row_id per key and every set are the same over these
    rows as over staged rows. Skipping the 19-column deduplication spares
    the shuffle of whole rows (biographies included); each table then
    shuffles only its own columns."""
    rows = conform(missing_markers(raw)).filter(~all_null() & has_text("hcp_full_name"))
    return identify(rows, source, keep)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Kept distinct rows that name no person: reason 'missing_name' for a
    null name, 'empty_name' for a white-space-only one."""
    nameless = conform(missing_markers(raw)).filter(~has_text("hcp_full_name"))
    rows = _distinct_rows(nameless, ["hcp_full_name"])
    reason = F.when(F.col("hcp_full_name").isNull(), F.lit("missing_name")) \
              .otherwise(F.lit("empty_name"))
    return rows.select("row_id", reason.alias("reason"))


def name_parts_table(raw: DataFrame) -> DataFrame:
    """Name parts of every distinct full name that holds text."""
    names = (missing_markers(raw).select("hcp_full_name")
             .filter(has_text("hcp_full_name")).distinct())
    return names.withColumns(name_parts("hcp_full_name"))


def person_identity(raw: DataFrame) -> DataFrame:
    """Person key of every distinct (full name, dedup id) pair, the dedup id
    lowercased and its trailing '.0' dropped when the rest is digits."""
    pairs = (missing_markers(raw)
             .select("hcp_full_name", F.col("hcp_dedup").alias("dedup_id"))
             .filter(has_text("hcp_full_name")).distinct())
    parts = name_parts("hcp_full_name")
    sid = recipes.source_id(parts["hcp_first_name"], parts["hcp_middle_name"],
                            parts["hcp_last_name"],
                            canonical_number_text(F.lower(F.col("dedup_id"))))
    return pairs.select("hcp_full_name", "dedup_id", sid.alias("source_id"))


def canonical_year(raw: DataFrame) -> DataFrame:
    """Canonical text and stored date of every distinct non-null year."""
    years = (missing_markers(raw).select(F.col("year").alias("year_raw"))
             .filter(F.col("year_raw").isNotNull()).distinct())
    years = years.withColumn("year_text", year_fns.year_text("year_raw"))
    return years.withColumn("year_date", year_fns.year_date("year_text"))


def event_keys(staged: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Activity key of each staged row (null when its five activity fields
    are all null)."""
    return staged.select("row_id", recipes.event_key(therapeutic_area).alias("transaction_id"))


def location_keys(staged: DataFrame) -> DataFrame:
    """Folded location and institution id of each staged row that names an
    institution."""
    df = staged.filter(F.col("affiliation").isNotNull()).withColumns(recipes.folded_location())
    return df.select("row_id", "city", "state", "country",
                     recipes.affiliation_id().alias("affiliation_id"))


def specialty_items(raw: DataFrame) -> DataFrame:
    """Cleaned specialties of every distinct non-null specialty list."""
    lists = (missing_markers(raw).select(F.col("specialty").alias("specialty_raw"))
             .filter(F.col("specialty_raw").isNotNull()).distinct())
    return lists.withColumn("items", list_fns.specialty_items("specialty_raw"))
