"""Who teaches what: views of activity faculty for planners.

They read built tables. Activities typed with different case or white space count as
one, by the same folding as in ``audits.split_key_map``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.text import empty_to_null, fold, has_text, one_spaced, strip
from rosterline.operators.dedup import first_non_null_per_column

SERIES = ["sponsor", "cme_name", "topic"]


def _same(*columns: str) -> Column:
    """Equal for rows that agree in all columns, nulls included."""
    # Null fields are left out of the JSON text, so null equals only null.
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def _folded_events(events: DataFrame) -> DataFrame:
    """``member_of`` and the folded parts of each activity's key, with ``edition``,
    its year as a number if that is exactly four digits."""
    folded = {c: empty_to_null(one_spaced(fold(c))) for c in [*SERIES, "year"]}
    df = events.select(F.col("transaction_id").alias("member_of"), *[v.alias(c) for c, v in folded.items()])
    return df.withColumn("edition", F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year").cast("int")))


def series_faculty_turnover(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per yearly edition of an activity held in two or more years: its people, those
    who also served in the edition before, and those who served in no earlier one.

    Activities of equal sponsor, title and topic are one series. Those without a title
    or a four-digit year are left out; an edition without faculty has 0 people."""
    held = (_folded_events(events).filter(F.col("cme_name").isNotNull() & F.col("edition").isNotNull())
            .withColumn("series", _same(*SERIES)))
    # A series has one row per year here, so its window stays small.
    by_year = Window.partitionBy("series").orderBy("edition")
    editions = (held.select("series", *SERIES, "edition").distinct()
                .withColumns({"before": F.lag("edition").over(by_year), "next": F.lead("edition").over(by_year)})
                .filter(F.col("before").isNotNull() | F.col("next").isNotNull()))
    served = (memberships.select("member_of", "source_id").distinct()
              .join(held.select("member_of", "series", "edition"), "member_of")
              .select("series", "source_id", "edition").distinct())
    last = F.lag("edition").over(Window.partitionBy("series", "source_id").orderBy("edition"))
    # People are counted by the year they last served before joining the editions.
    counts = (served.withColumn("last", last).groupBy("series", "edition", "last")
              .agg(F.count(F.lit(1)).alias("n")))

    def people(who: Column) -> Column:
        return F.coalesce(F.sum(F.when(who, F.col("n"))), F.lit(0)).cast("bigint")

    return (editions.join(counts, ["series", "edition"], "left").groupBy("series", *SERIES, "edition")
            .agg(people(F.lit(True)).alias("people"), people(F.col("last") == F.col("before")).alias("returning"),
                 people(F.col("last").isNull()).alias("newcomers"))
            .select(*SERIES, F.col("edition").alias("year"), "people", "returning", "newcomers"))


def topic_experts(events: DataFrame, memberships: DataFrame, profiles: DataFrame, people: int = 20) -> DataFrame:
    """The leading faculty of each topic: up to ``people`` rows per topic by number of
    activities served in, then by the latest year, then by ``source_id``.

    Identities without a first and last name are left out, since they merge people."""
    held = (_folded_events(events).filter(F.col("topic").isNotNull())
            .select("member_of", "topic", "edition", _same(*SERIES, "year").alias("activity")))
    named = profiles.select("source_id", "hcp_first_name", "hcp_last_name").filter(
        F.col("hcp_first_name").isNotNull() | F.col("hcp_last_name").isNotNull())
    served = (memberships.select("member_of", "source_id").distinct().join(held, "member_of")
              .select("topic", "source_id", "activity", "edition").distinct())
    counts = served.groupBy("topic", "source_id").agg(
        F.count(F.lit(1)).alias("activities"), F.max("edition").alias("last_year"))
    # Spark keeps the first rows of each topic before the shuffle too, so a topic that
    # most people teach sends few rows.
    order = Window.partitionBy("topic").orderBy(F.desc("activities"), F.desc_nulls_last("last_year"), "source_id")
    return (counts.join(named, "source_id").withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= people)
            .select("topic", "position", "source_id", "hcp_first_name", "hcp_last_name", "activities", "last_year"))


def current_contact_sheet(rows: DataFrame) -> DataFrame:
    """One row per person of identified rows that kept ``landed_at``: the name of
    their profile, the institution and the email address that were reported last, and when
    a row last named them.

    The four texts of an institution come from one row, so no location mixes with
    another institution. Texts are stripped, and null if nothing is left."""
    places = ["affiliation", "city", "state", "country"]
    reported = F.struct("landed_at", "row_id")
    latest = rows.groupBy("source_id").agg(
        F.max_by(F.struct(*places), F.when(has_text("affiliation"), reported)).alias("place"),
        F.max_by("contact", F.when(F.contains("contact", F.lit("@")), reported)).alias("contact"),
        F.max("landed_at").alias("last_seen"))
    names = ["hcp_first_name", "hcp_last_name"]
    return (first_non_null_per_column(rows, "source_id", "row_id", names).join(latest, "source_id")
            .select("source_id", *[empty_to_null(n).alias(n) for n in names],
                    *[empty_to_null(strip(f"place.{c}")).alias(c) for c in places],
                    empty_to_null(strip("contact")).alias("contact"), "last_seen"))
