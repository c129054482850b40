"""Reports over the raw feed and the built tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.keys import packed, unpacked
from rosterline.functions.text import canonical_number_text, has_text
from rosterline.operators.dedup import empty_if_null, sorted_distinct
from rosterline.plans import recipes
from rosterline.plans.staging import all_null, conform, missing_markers, row_digest
from rosterline.schema import STAGED_COLUMNS, TABLE_COLUMNS, TABLE_KEYS

RAW_COLUMN_COUNT = 27


def event_roster(events: DataFrame, profiles: DataFrame, memberships: DataFrame) -> DataFrame:
    """Who served in which role at each activity: memberships with the
    activity title and year and the person's first and last names.

    One title can hold a large share of memberships; the activity and
    profile sides have one row per key, so adaptive execution either
    broadcasts them (when they measure small) or splits the skewed
    membership partitions."""
    ev = events.select(F.col("transaction_id").alias("member_of"), "cme_name",
                       F.col("year").alias("_event_year"))
    pr = profiles.select("source_id", "hcp_first_name", "hcp_last_name")
    m = memberships.select("member_of", "source_id", "designation")
    out = m.join(ev, "member_of", "inner").join(pr, "source_id", "inner")
    return out.select("member_of", "cme_name", F.col("_event_year").alias("year"), "source_id",
                      "hcp_first_name", "hcp_last_name", "designation")


# Tables that the directory reads.
DIRECTORY_TABLES = ["hcp_profile", "hcp_specialization", "hcp_credential", "hcp_contact", "hcp_affiliation",
                    "hcp_membership"]


def directory_values(t: Mapping[str, DataFrame]) -> DataFrame:
    """``source_id``, ``kind`` and ``value`` of all that the directory lists or
    counts, repeats included: specialties (s), credentials (c), contacts (e), institution
    ids (a) and activities (m). Ids are packed, and so all values are bytes."""
    columns = [("hcp_specialization", "s", "specialization"), ("hcp_credential", "c", "credential"),
               ("hcp_contact", "e", "contact"), ("hcp_affiliation", "a", "affiliation_id"),
               ("hcp_membership", "m", "member_of")]
    parts = [t[name].select(packed("source_id").alias("source_id"), F.lit(kind).alias("kind"),
                            (packed(column) if kind in "am" else F.col(column).cast("binary")).alias("value"))
             for name, kind, column in columns]
    return functools.reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())


def _listed(kind: str) -> Column:
    """Aggregate: the sorted texts of one kind of distinct ``directory_values``."""
    value = unpacked("value") if kind == "a" else F.col("value").cast("string")
    return sorted_distinct(F.when(F.col("kind") == kind, value))


def hcp_directory(t: Mapping[str, DataFrame]) -> DataFrame:
    """One denormalised row per professional: sorted distinct specialties,
    credentials, contacts and institution ids, and the number of distinct
    activities.

    The child tables are stacked into one (source_id, kind, value) frame
    and aggregated once per person, then joined to the profiles one-to-one,
    instead of four one-to-many joins that would multiply rows."""
    per_person = directory_values(t).distinct().groupBy("source_id").agg(
        _listed("s").alias("specializations"), _listed("c").alias("credentials"),
        _listed("e").alias("contacts"), _listed("a").alias("affiliation_ids"),
        F.count_if(F.col("kind") == "m").alias("activities"))
    per_person = per_person.withColumn("source_id", unpacked("source_id"))
    prof = t["hcp_profile"].select("source_id", "hcp_first_name", "hcp_middle_name", "hcp_last_name")
    out = prof.join(per_person, "source_id", "left")
    return out.select(
        "source_id", "hcp_first_name", "hcp_middle_name", "hcp_last_name",
        *[empty_if_null(c).alias(c) for c in
          ("specializations", "credentials", "contacts", "affiliation_ids")],
        F.coalesce(F.col("activities"), F.lit(0)).cast("bigint").alias("activities"))


def directory_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """What the directory of the tables ``after`` holds and that of ``before`` did
    not, one row per person with anything new. All of a new person is new, even if
    that is only the name. Values that have gone are not reported, so ``after`` may leave
    out rows that ``before`` has."""
    def entries(t: Mapping[str, DataFrame], old: bool) -> DataFrame:
        people = t["hcp_profile"].select(packed("source_id").alias("source_id"), F.lit("p").alias("kind"),
                                         F.lit("").cast("binary").alias("value"))
        return directory_values(t).unionByName(people).withColumn("old", F.lit(old))

    added = (entries(before, True).unionByName(entries(after, False)).groupBy("source_id", "kind", "value")
             .agg(F.max("old").alias("old")).filter(~F.col("old")))
    return added.groupBy("source_id").agg(
        F.when(F.count_if(F.col("kind") == "p") > 0, "new").otherwise("changed").alias("change"),
        _listed("s").alias("new_specializations"), _listed("c").alias("new_credentials"),
        _listed("e").alias("new_contacts"), _listed("a").alias("new_affiliation_ids"),
        F.count_if(F.col("kind") == "m").alias("new_activities")).withColumn("source_id", unpacked("source_id"))


def event_participation(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per activity: distinct people and their sorted distinct roles.

    ``count_distinct`` plans as two aggregation levels, so the title that
    holds a large share of memberships is counted in parallel."""
    per_event = memberships.groupBy("member_of").agg(
        F.count_distinct("source_id").alias("people"),
        sorted_distinct("designation").alias("roles"))
    ev = events.select("transaction_id", "cme_name", "year")
    out = ev.join(per_event, ev["transaction_id"] == per_event["member_of"], "left")
    return out.select("transaction_id", "cme_name", "year",
                      F.coalesce(F.col("people"), F.lit(0)).cast("bigint").alias("people"),
                      empty_if_null("roles").alias("roles"))


def _stage_counts(name: str, df: DataFrame, key: str, columns: int, approx: bool) -> DataFrame:
    keys = (F.approx_count_distinct(key, 0.01).cast("double").alias("approx_keys") if approx
            else F.count_distinct(key if name == "raw" else packed(key)).alias("keys"))
    out = df.agg(F.count(F.lit(1)).alias("rows"), keys)
    out = out.select(F.lit(name).alias("table_name"), "*")
    return out if approx else out.withColumn("columns", F.lit(columns))


def load_report(raw: DataFrame, staged: DataFrame, t: Mapping[str, DataFrame],
                approx: bool = False) -> DataFrame:
    """Row and distinct key counts of the raw feed, the staged rows and the
    nine tables; ``approx`` estimates distinct keys with HyperLogLog++
    (1% relative standard deviation) for cheap monitoring of large loads."""
    stages = [_stage_counts("raw", raw, "row_id", RAW_COLUMN_COUNT, approx),
              _stage_counts("staged", staged, "source_id", len(STAGED_COLUMNS), approx)]
    for name in TABLE_COLUMNS:
        stages.append(_stage_counts(name, t[name], TABLE_KEYS[name], len(TABLE_COLUMNS[name]), approx))
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("hcp_membership", "member_of", "cme_events", "transaction_id"),
    ("hcp_affiliation", "affiliation_id", "affiliation_master", "affiliation_id"),
] + [(child, "hcp_profile_transaction_id", "hcp_profile", "transaction_id")
     for child in ("hcp_membership", "hcp_affiliation", "hcp_specialization",
                   "hcp_contact", "hcp_credential", "hcp_add_features")]


def dangling_reference_check(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key column: child rows whose non-null value has no parent
    row (dangling) and child rows whose value is null.

    Each table is read once: every child's foreign key values are stacked
    into one (table, column, parent, value) frame and counted per distinct
    value, parent keys are stacked likewise, and one join on (parent, value)
    resolves them all. The join sees one row per referenced key, however
    many children point at it."""
    refs = None
    for child in dict.fromkeys(c for c, _, _, _ in FOREIGN_KEYS):
        cols = [(col, parent) for c, col, parent, _ in FOREIGN_KEYS if c == child]
        part = t[child].select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(parent).alias("parent"),
                     packed(col).alias("value")) for col, parent in cols])).alias("r"))
        part = part.select(F.lit(child).alias("table_name"), "r.*")
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy("table_name", "column_name", "parent", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = None
    for parent, pkey in dict.fromkeys((p, k) for _, _, p, k in FOREIGN_KEYS):
        part = t[parent].select(F.lit(parent).alias("parent"), packed(pkey).alias("value"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.filter(F.col("value").isNotNull()).distinct().withColumn("found", F.lit(True))
    flagged = counts.join(keys, ["parent", "value"], "left")
    out = flagged.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull() & F.col("found").isNull(), F.col("n"))
              .otherwise(0)).cast("bigint").alias("dangling"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"))
    # Every checked column appears, also when its table is empty.
    spark = refs.sparkSession
    checked = spark.createDataFrame([(c, col) for c, col, _, _ in FOREIGN_KEYS],
                                    "table_name string, column_name string")
    out = checked.join(out, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"),
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"))


def constraint_violations(stored_events: DataFrame, max_length: int = 255) -> DataFrame:
    """Rows of the activity table that break its declared rules: a null key
    (one row counting them), a repeated key (one row per key), or a key, area
    or sponsor longer than ``max_length`` characters (one row per value)."""
    def broken(kind: str, column: str, n) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column_name"), n.cast("bigint").alias("n"))

    key, n = F.col("transaction_id"), F.col("n")
    long = F.filter(F.array(*[broken("too_long", c, F.char_length(c))
                              for c in ("transaction_id", "therapeutic_area", "sponsor")]),
                    lambda v: v["n"] > max_length)
    # One aggregation by key finds all three kinds; only broken values are gathered.
    keys = stored_events.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.flatten(F.collect_list(F.when(F.size(long) > 0, long))).alias("long"))
    counted = F.when(key.isNull(), F.array(broken("null_key", "transaction_id", n))).when(
        n > 1, F.array(broken("duplicate_key", "transaction_id", n)))
    return (keys.select(key, F.explode(F.concat(F.coalesce(counted, F.filter("long", lambda _: F.lit(False))), "long"))
                        .alias("_v"))
            .select("_v.kind", "_v.column_name", "transaction_id", "_v.n"))


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_file_report(raw: DataFrame) -> DataFrame:
    """Roster files that landed at or after the first instant (UTC) of the
    month after the month their folder (landing/cme/YYYY/MM/) names."""
    files = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_distinct("row_id").alias("rows"))
    m = F.regexp_extract("source_file", r"(?:^|/)cme/([0-9]{4})/(0[1-9]|1[0-2])/", 1)
    mm = F.regexp_extract("source_file", r"(?:^|/)cme/([0-9]{4})/(0[1-9]|1[0-2])/", 2)
    files = files.withColumn("folder_month",
                             F.when(m != "", F.make_date(m.cast("int"), mm.cast("int"), F.lit(1))))
    next_month = F.add_months("folder_month", 1)
    # First instant of the next month, UTC, in microseconds since the epoch.
    cutoff_us = F.unix_date(next_month).cast("long") * F.lit(86_400_000_000)
    late_us = F.unix_micros("landed_at") - cutoff_us
    out = files.filter(F.col("folder_month").isNotNull() & (late_us >= 0))
    return out.select("source_file", "folder_month", "landed_at",
                      F.floor(late_us / F.lit(86_400_000_000)).cast("int").alias("days_late"),
                      "rows")


def file_load_summary(raw: DataFrame) -> DataFrame:
    """Per roster file, what became of every row id: staged, rejected (no
    name), blank (all 19 kept columns null) or a copy of an equal row with a
    smaller row id, possibly in another file.

    Rows are first reduced to one per (combination, file) with partial
    aggregation, a digest standing for the row's texts; only those reduced rows meet
    in the per-combination step, and blank ones only within their file."""
    ids = conform(missing_markers(raw)).select(
        "source_file", "row_id", row_digest().alias("combination"), has_text("hcp_full_name").alias("named"))
    j = ids.dropDuplicates(["row_id"]).groupBy("source_file", "combination", "named").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_ids"))
    same = Window.partitionBy(F.coalesce("combination", "source_file"))
    blank, named = F.col("combination").isNull(), F.col("named")
    j = j.withColumn("holds_first", F.col("first_id") == F.min("first_id").over(same))
    holds_first = F.col("holds_first")
    j = j.select(
        "source_file", "n_ids",
        F.when(blank, F.col("n_ids")).otherwise(0).alias("blank"),
        F.when(~blank & holds_first & named, 1).otherwise(0).alias("staged"),
        F.when(~blank & holds_first & ~named, 1).otherwise(0).alias("rejected"),
        F.when(blank, 0).when(holds_first, F.col("n_ids") - 1).otherwise(F.col("n_ids")).alias("copies"))
    per_file = j.groupBy("source_file").agg(
        F.sum("n_ids").alias("ids"), F.sum("staged").alias("staged"),
        F.sum("rejected").alias("rejected"), F.sum("blank").alias("blank"),
        F.sum("copies").alias("copies"))
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(per_file, "source_file", "left")
    return out.select("source_file", "rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("ids", "staged", "rejected", "blank", "copies")])


def new_events_by_landing_day(raw: DataFrame, therapeutic_area: str = "oncology") -> DataFrame:
    """Per UTC landing day, the activity keys first seen that day. Every
    named, non-blank row counts, copies and replays included; a key first
    arrives at the least landed_at of the rows carrying it."""
    df = conform(missing_markers(raw))
    df = df.filter(~all_null() & has_text("hcp_full_name"))
    df = df.withColumn("year", canonical_number_text("year"))
    keyed = df.select(recipes.event_key(therapeutic_area).alias("k"), "landed_at")
    first = keyed.filter(F.col("k").isNotNull()).groupBy("k").agg(F.min("landed_at").alias("first"))
    return first.groupBy(utc_date("first").alias("day")).agg(F.count(F.lit(1)).alias("new_keys"))


def specialty_headcount(specializations: DataFrame) -> DataFrame:
    """Per single specialty, the number of distinct people holding it."""
    return (specializations.groupBy("specialization")
            .agg(F.count_distinct("source_id").alias("people")))


def sponsor_summary(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per sponsor (lowercased; null for activities without one): activities,
    first and last activity year, memberships and distinct people.

    Memberships are counted per activity first (a partial aggregate), so the
    join to activities carries one row per activity, however many people one
    activity holds; people are counted distinct per sponsor in two levels."""
    ev = events.select(F.col("transaction_id").alias("member_of"), "sponsor",
                       F.when(F.col("year").rlike(r"^[0-9]{4}$"), F.col("year").cast("int")).alias("y"))
    per_event = ev.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("activities"), F.min("y").alias("first_year"),
        F.max("y").alias("last_year"))
    people = (memberships.select("member_of", "source_id")
              .join(ev.select("member_of", "sponsor"), "member_of", "inner"))
    per_people = people.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("memberships"), F.count_distinct("source_id").alias("people"))
    out = per_event.join(per_people, per_event["sponsor"].eqNullSafe(per_people["sponsor"]), "left")
    return out.select(per_event["sponsor"], "activities", "first_year", "last_year",
                      F.coalesce("memberships", F.lit(0)).cast("bigint").alias("memberships"),
                      F.coalesce("people", F.lit(0)).cast("bigint").alias("people"))


def hcp_activity_timeline(memberships: DataFrame) -> DataFrame:
    """Per person and activity year (null when the sheets gave none): the
    number of distinct activities served and the sorted distinct roles."""
    return memberships.groupBy("source_id", "year").agg(
        F.count_distinct("member_of").alias("activities"),
        sorted_distinct("designation").alias("roles"))


def event_load_preview(stored: DataFrame, built: DataFrame) -> DataFrame:
    """What a load would meet: activities only built ('new'), only stored
    ('stored_only'), or held by both with different values ('changed', naming
    the columns). Audit times are not compared."""
    columns = ["therapeutic_area", "sponsor", "cme_name", "topic", "year", "cme_url"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("transaction_id", F.struct(*columns).alias(name))

    differing = F.filter(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c))
                                   for c in columns]), lambda c: c.isNotNull())
    change = (F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "stored_only")
              .when(F.size(differing) > 0, "changed"))
    return (side(stored, "_old").join(side(built, "_new"), "transaction_id", "full")
            .select("transaction_id", change.alias("change"),
                    F.when(change == "changed", differing)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .filter(F.col("change").isNotNull()))


def numbered_activities(memberships: DataFrame) -> DataFrame:
    """A number for every activity with members. Numbers are dense within a
    partition, which keeps the bitmaps made of them few."""
    return memberships.select("member_of").distinct().withColumn("number", F.monotonically_increasing_id())


def institution_headcount(institutions: DataFrame, links: DataFrame, memberships: DataFrame,
                          numbers: DataFrame) -> DataFrame:
    """Per institution, the distinct people linked to it and the distinct
    activities that any of them served in, both exact.

    A person's activities become bitmaps, which institutions then merge: a
    person with very many links and activities sends a few bitmaps to each
    institution, not every pair of the two."""
    links = (links.filter(F.col("affiliation_id").isNotNull())
             .select(packed("affiliation_id").alias("affiliation_id"), packed("source_id").alias("source_id")).distinct())
    served = (memberships.select(packed("source_id").alias("source_id"), "member_of").join(numbers, "member_of")
              .groupBy("source_id", F.bitmap_bucket_number("number").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    activities = (links.join(served, "source_id").groupBy("affiliation_id", "block")
                  .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
                  .groupBy("affiliation_id").agg(F.sum("n").alias("activities")))
    people = links.groupBy("affiliation_id").agg(F.count(F.lit(1)).alias("people"))
    return (institutions.select(packed("affiliation_id").alias("affiliation_id")).join(people, "affiliation_id", "left")
            .join(activities, "affiliation_id", "left")
            .select(unpacked("affiliation_id").alias("affiliation_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("people", "activities")]))
