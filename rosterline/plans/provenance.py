"""Which roster files support the keys of the nine tables.

Every key is a function of single rows, so a row says which keys it supports, and
no table has to be built to learn what would be lost without a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.keys import packed, part
from rosterline.functions.lists import clean_item, raw_items
from rosterline.functions.text import empty_to_null, fold, strip
from rosterline.plans import recipes
from rosterline.plans.staging import identified_rows
from rosterline.schema import SHEET_ROW_COLUMNS


def _keys(table: str, key: Column, if_given: str | None = None) -> Column:
    """The row's keys in one table, as an array that is empty without any."""
    given = key.isNotNull() if if_given is None else key.isNotNull() & F.col(if_given).isNotNull()
    return F.filter(F.array(F.struct(F.lit(table).alias("table_name"), key.alias("key"))), lambda _: given)


def supported_keys(rows: DataFrame, source: str = "cme", therapeutic_area: str = "oncology") -> DataFrame:
    """``source_file``, ``table_name`` and ``key`` for every key that an
    identified row puts into one of the nine tables."""
    df = rows.withColumns({"designation": F.lower("designation"), "member_of": recipes.event_key(therapeutic_area),
                           **recipes.folded_location()})
    df = df.withColumn("affiliation_id", recipes.affiliation_id())
    membership = F.when(F.col("member_of").isNotNull(), recipes.membership_key(source))
    specialties = F.transform(F.filter(F.transform(raw_items("specialization"), clean_item), lambda i: i != ""),
                              lambda i: F.struct(F.lit("hcp_specialization").alias("table_name"),
                                                 recipes.attribute_key(source, i).alias("key")))

    def folded(column: str, text=fold) -> Column:
        return empty_to_null(text(column))

    keys = [
        _keys("cme_events", F.col("member_of")),
        _keys("hcp_profile", recipes.profile_key(source)),
        _keys("affiliation_master", F.col("affiliation_id")),
        _keys("hcp_membership", membership, "designation"),
        _keys("hcp_affiliation", recipes.affiliation_link_key(source)),
        F.coalesce(specialties, F.filter(_keys("hcp_specialization", F.lit("")), lambda _: F.lit(False))),
        _keys("hcp_contact", recipes.attribute_key(source, F.lit("email"), part(folded("contact", strip), "None")), "contact"),
        _keys("hcp_credential", recipes.attribute_key(source, part(folded("credential"), "none")), "credential"),
        _keys("hcp_add_features", recipes.attribute_key(
            source, part(folded("overview"), "none"), part(folded("cme_disclosure"), "none")), "overview"),
    ]
    return df.select("source_file", F.inline(F.concat(*keys)))


def file_withdrawal_impact(raw: DataFrame, source: str = "cme", therapeutic_area: str = "oncology") -> DataFrame:
    """Per roster file and table, the keys that the file supports and how many
    of them (``only_here``) no other file does: what withdrawing the file would
    take out of the table. Tables to which a file adds nothing have no row."""
    rows = identified_rows(raw.select("row_id", "source_file", *[c for c in SHEET_ROW_COLUMNS if c in raw.columns]),
                           source, keep=("source_file",))
    # Numbers stand for files in the shuffles, and packed digests for keys. One small row
    # per file is all that one task sorts here.
    files = raw.select("source_file").distinct().withColumn("file", F.row_number().over(Window.orderBy("source_file")))
    # One row per key and file first, so a key on every row costs one row per file.
    support = (supported_keys(rows, source, therapeutic_area).join(F.broadcast(files), "source_file")
               .select("file", "table_name", packed("key").alias("key")).distinct())
    alone = (support.groupBy("table_name", "key").agg(F.min("file").alias("file"), F.max("file").alias("_last"))
             .filter(F.col("file") == F.col("_last")))
    counted = (support.select("file", "table_name", F.lit(1).alias("keys"), F.lit(0).alias("only_here"))
               .union(alone.select("file", "table_name", F.lit(0), F.lit(1))))
    counts = counted.groupBy("file", "table_name").agg(F.sum("keys").alias("keys"), F.sum("only_here").alias("only_here"))
    return counts.join(F.broadcast(files), "file").select("source_file", "table_name", "keys", "only_here")
