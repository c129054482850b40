"""Disclosed ties between people and the sponsors of activities.

A disclosure is free text that may name any sponsor. Comparing every text with every
sponsor would be a cross join, so both are cut into words first: a text that names a
sponsor has the sponsor's first words in a row. Only those pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import empty_to_null, fold
from rosterline.plans import recipes

WORD = r"[\p{L}\p{N}]+"
LEADING_WORDS = 3


def appearances(staged: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Distinct person, activity, sponsor (folded; null without text) and
    disclosure (in lower case) of staged rows."""
    return staged.select("source_id", recipes.event_key(therapeutic_area).alias("transaction_id"),
                         empty_to_null(fold("sponsor")).alias("sponsor"),
                         F.lower("cme_disclosure").alias("disclosure")).distinct()


def _runs(words: Column) -> Column:
    """Every one, two and three words in a row."""
    starts = F.sequence(F.lit(1), F.size(words))

    def runs(length: int) -> Column:
        return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, F.lit(length))))
    return F.when(F.size(words) > 0, F.concat(*map(runs, range(1, LEADING_WORDS + 1))))


def _signs(text: Column) -> Column:
    """The characters of a text that are no letters, digits or spaces."""
    return F.regexp_extract_all(text, F.lit(r"[^\p{L}\p{N}\s]"), F.lit(0))


def _stands_in(sponsor: Column, text: Column) -> Column:
    """Whether the text has the sponsor's name somewhere with no letter or digit next to it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(sponsor, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])")))


def named_sponsors(rows: DataFrame) -> DataFrame:
    """Distinct ``disclosure`` and ``sponsor`` of appearances where the text of
    the one, on whatever row, names the other."""
    words = F.regexp_extract_all(F.col("sponsor"), F.lit(WORD), F.lit(0))
    sponsors = rows.select("sponsor").filter(F.col("sponsor").isNotNull()).distinct().select(
        "sponsor", F.when(F.size(words) > 0, F.concat_ws(" ", F.slice(words, 1, LEADING_WORDS)))
        # A name without any word is looked for by its first sign.
        .otherwise(F.get(_signs(F.col("sponsor")), F.lit(0))).alias("lead"))
    text = F.col("disclosure")
    leads = F.concat(F.coalesce(_runs(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), _signs(F.lit(""))), _signs(text))
    texts = (rows.select("disclosure").filter(text.isNotNull()).distinct()
             .select("disclosure", F.explode(F.array_distinct(leads)).alias("lead")))
    return (texts.join(sponsors, "lead").filter(_stands_in(F.col("sponsor"), text))
            .select("disclosure", "sponsor").distinct())


def sponsor_ties(rows: DataFrame, named: DataFrame) -> DataFrame:
    """One row per person, activity and sponsor of an appearance, if any
    disclosure of the person names the sponsor; ``disclosed`` says whether one made for
    that activity and sponsor does."""
    # Both are far fewer than rows: most disclosures name nobody.
    told = (rows.select("source_id", "disclosure").distinct().join(named, "disclosure")
            .select("source_id", "sponsor").distinct())
    here = named.withColumn("_here", F.lit(True))
    return (rows.filter(F.col("sponsor").isNotNull() & F.col("transaction_id").isNotNull())
            .join(here, ["disclosure", "sponsor"], "left")
            .groupBy("source_id", "transaction_id", "sponsor")
            .agg(F.coalesce(F.max("_here"), F.lit(False)).alias("disclosed"))
            .join(told, ["source_id", "sponsor"], "left_semi")
            .select("source_id", "transaction_id", "sponsor", "disclosed"))
