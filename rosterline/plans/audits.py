"""Audits of the identities and spellings the load merges.

Each audit is a single keyed aggregation over staged rows (or a built
table): the "kept" value comes from the same aggregation as the variants
(``min_by`` on row_id), so no audit joins back to a built table. List
aggregates combine map-side, so a key holding a large share of rows still
sends one partial list per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import empty_to_null, fold, one_spaced, strip
from rosterline.operators.dedup import first_row_per_key, sorted_distinct
from rosterline.plans import recipes


def merged_identity_audit(staged: DataFrame) -> DataFrame:
    """Person identities that may merge different people: two or more
    distinct stripped, lowercased full names, or first and last name parts
    that both cleaned to empty text."""
    df = staged.select(
        "source_id",
        F.lower(strip("hcp_full_name")).alias("name"),
        ((F.col("hcp_first_name") == "") & (F.col("hcp_last_name") == "")).alias("empty"))
    out = df.groupBy("source_id").agg(
        sorted_distinct("name").alias("names"),
        F.max("empty").alias("empty_name"),
        F.count(F.lit(1)).alias("rows"))
    return out.filter((F.size("names") >= 2) | F.col("empty_name"))


def event_title_variants(staged: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Activity keys typed with two or more distinct titles (exact text), with
    the title the activity table kept (that of the key's least row_id)."""
    df = staged.select("row_id", "cme_name",
                       recipes.event_key(therapeutic_area).alias("transaction_id"))
    out = df.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        empty_to_null(F.min_by("cme_name", "row_id")).alias("kept_name"),
        sorted_distinct("cme_name").alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    return out.filter(F.size("variants") >= 2).select(
        "transaction_id", "kept_name", "variants", "rows")


def institution_spelling_variants(staged: DataFrame) -> DataFrame:
    """Institution ids typed with two or more distinct names (exact text),
    with the spelling the institution table kept."""
    df = staged.filter(F.col("affiliation").isNotNull()).withColumns(recipes.folded_location())
    df = df.select("row_id", "affiliation", recipes.affiliation_id().alias("affiliation_id"))
    out = df.groupBy("affiliation_id").agg(
        empty_to_null(F.min_by("affiliation", "row_id")).alias("kept_name"),
        sorted_distinct("affiliation").alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    return out.filter(F.size("variants") >= 2).select(
        "affiliation_id", "kept_name", "variants", "rows")


def hash_part_collisions(staged: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Key values produced by two or more distinct part tuples (a null part is
    distinct from any text, 'None' and 'nan' included)."""
    person = staged.select(
        F.lit("source_id").alias("key_name"), F.col("source_id").alias("key_value"),
        F.array(F.struct(F.col("hcp_first_name").alias("p")),
                F.struct(F.col("hcp_middle_name").alias("p")),
                F.struct(F.col("hcp_last_name").alias("p")),
                F.struct(F.lower("dedup_id").alias("p"))).alias("parts"))
    activity = staged.select(
        F.lit("activity").alias("key_name"),
        recipes.event_key(therapeutic_area).alias("key_value"),
        F.array(F.struct(F.lower("sponsor").alias("p")),
                F.struct(F.lower("cme_name").alias("p")),
                F.struct(F.lower("topic").alias("p")),
                F.struct(F.col("year").alias("p"))).alias("parts"),
    ).filter(F.col("key_value").isNotNull())
    tuples = person.unionByName(activity).distinct()
    out = tuples.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("tuples"))
    return out.filter(F.col("tuples") >= 2)


def profile_url_conflicts(staged: DataFrame) -> DataFrame:
    """People whose rows give two or more distinct bio source URLs, with the
    URL the profile kept (that of the earliest row with one)."""
    out = staged.groupBy("source_id").agg(
        empty_to_null(F.min_by("source_url", F.when(F.col("source_url").isNotNull(),
                                                    F.col("row_id")))).alias("kept_url"),
        sorted_distinct("source_url").alias("urls"))
    return out.filter(F.size("urls") >= 2)


def contact_case_variants(contacts: DataFrame) -> DataFrame:
    """Per person, contact texts that differ only in letter case, which the
    contact table keeps as separate rows."""
    df = contacts.filter(F.col("contact").isNotNull()).select(
        "source_id", F.lower("contact").alias("contact_lower"), "contact")
    out = df.groupBy("source_id", "contact_lower").agg(
        F.count(F.lit(1)).alias("_n"), sorted_distinct("contact").alias("contacts"))
    return out.filter(F.col("_n") >= 2).select("source_id", "contact_lower", "contacts")


def provider_numbers(staged: DataFrame) -> DataFrame:
    """Every pair of provider number and person identity on staged rows, with
    its rows. Texts that are not a ten-digit number are ignored."""
    number = F.regexp_extract(strip("npi"), r"^([0-9]{10})(\.0)?\z", 1)
    return (staged.select(number.alias("npi"), "source_id").filter(F.col("npi") != "")
            .groupBy("npi", "source_id").agg(F.count(F.lit(1)).alias("rows")))


def npi_crosswalk(pairs: DataFrame) -> DataFrame:
    """The pairs of ``provider_numbers`` with how many identities share the
    number and how many numbers the identity has: people whom the name-based
    identity splits, and identities that may merge people."""
    # Counted apart and joined back, so that one number or identity with very
    # many partners is not gathered in one task, as a window would.
    identities = pairs.groupBy("npi").agg(F.count(F.lit(1)).alias("identities"))
    npis = pairs.groupBy("source_id").agg(F.count(F.lit(1)).alias("npis"))
    return (pairs.join(identities, "npi").join(npis, "source_id")
            .select("npi", "source_id", "rows", "identities", "npis"))


def split_key_map(rows: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Activities and institutions stored under several keys only because of
    white space: each such key with the key of its group that was seen first."""
    def keyed(df: DataFrame, table: str, key: Column, columns: list[str]) -> DataFrame:
        first = first_row_per_key(df.withColumn("key_value", key).filter(F.col("key_value").isNotNull()),
                                  "key_value", "row_id", ["row_id", *columns])
        folded = F.struct(*[empty_to_null(one_spaced(fold(c))).alias(c) for c in columns])
        # Null fields are left out of the JSON text, so null equals only null.
        return first.select(F.lit(table).alias("table_name"), "key_value", "row_id",
                            F.sha2(F.to_json(folded), 256).alias("alike"))

    places = rows.withColumns(recipes.folded_location())
    keys = (keyed(rows, "cme_events", recipes.event_key(therapeutic_area), ["sponsor", "cme_name", "topic", "year"])
            .unionByName(keyed(places, "affiliation_master", recipes.affiliation_id(),
                               ["affiliation", "city", "state", "country"])))
    groups = (keys.groupBy("table_name", "alike")
              .agg(F.min_by("key_value", "row_id").alias("kept_key"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1))
    return keys.join(groups, ["table_name", "alike"]).select("table_name", "key_value", "kept_key")
