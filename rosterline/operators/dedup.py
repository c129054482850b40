"""Ordered deduplication.

"First" always means "least value of an explicit order column", never the
physical position of a row, so results do not depend on partitioning. All
operators here are declarative aggregates, so Spark combines map-side before
the shuffle: a key that holds a third of all rows still sends at most one
partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_copy_each(df: DataFrame, key: str, parts_per_split: int = 8) -> DataFrame:
    """One of the equal rows of each ``key``.

    Rows are dealt by key first, to a number of tasks that grows with the input, so that
    a task sorts a small part of it and never a whole input split."""
    return df.repartition(parts_per_split * max(1, df.rdd.getNumPartitions()), key).dropDuplicates([key])


def distinct_keep_least(df: DataFrame, columns: Sequence[str], order: str,
                        count_as: str | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal), with
    the least ``order`` value of the combination; ``count_as`` optionally
    adds the number of distinct ``order`` values having it."""
    aggs = [F.min(order).alias(order)]
    if count_as:
        aggs.append(F.count_distinct(order).alias(count_as))
    return df.groupBy(*columns).agg(*aggs)


def distinct_long_rows(df: DataFrame, columns: Sequence[str], key: str, digest: Column) -> DataFrame:
    """What ``distinct_keep_least`` returns, for rows of long texts whose ``key`` is never
    null and shared only by copies.

    A task that looks for equal rows holds all distinct ones of its input split, so only
    their ``digest`` is compared (equal for rows equal in ``columns``). The texts then meet
    the keys to keep, dealt by ``key``: no group of copies goes to one task."""
    least = df.groupBy(F.unhex(digest).alias("_digest")).agg(F.min(key).alias(key)).select(key)
    kept = df.select(*columns, key).join(least.hint("merge"), key, "left_semi")
    return kept.dropDuplicates([key]).select(*columns, key)


def first_row_per_key(df: DataFrame, key: str, order: str,
                      columns: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """The whole row with the least ``order`` value of each ``key``, or of each
    ``key`` and value of the columns ``within``."""
    picked = F.min_by(F.struct(*columns), F.col(order)).alias("_first")
    return df.groupBy(*within, key).agg(picked).select(*within, key, *[f"_first.{c}" for c in columns])


def first_non_null_per_column(df: DataFrame, key: str, order: str,
                              columns: Sequence[str]) -> DataFrame:
    """For each ``key`` and each column independently, the value of the row
    with the least ``order`` among the rows where that column is not null,
    so one output row may mix values of several input rows."""
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in columns]
    return df.groupBy(key).agg(*aggs)


def first_texts_per_key(df: DataFrame, ids: Sequence[str], texts: Mapping[str, str],
                        order: str) -> DataFrame:
    """One row per key made of ``ids`` and the joined ``texts`` (column to the text that
    stands for null), with the texts of its row with the least ``order``.

    ``ids`` are never null and of one length, so equal keys are equal columns. A null and its
    stand-in typed as text share a key. Only the joined text travels; where it was cut
    and what was null are numbers, which Spark combines without sorting the rows."""
    if not texts:
        return df.select(*ids).distinct()
    joined = F.concat(*[F.coalesce(F.col(c), F.lit(if_null)) for c, if_null in texts.items()])
    lengths = [F.min_by(F.coalesce(F.char_length(c), F.lit(-1)), order).alias(f"_length_{c}") for c in texts]
    out = df.groupBy(*ids, joined.alias("_joined")).agg(*lengths)
    start, found = F.lit(1), []
    for c, if_null in texts.items():
        length = F.col(f"_length_{c}")
        found.append(F.when(length >= 0, F.substring("_joined", start, length)).alias(c))
        start = start + F.when(length >= 0, length).otherwise(len(if_null))
    return out.select(*ids, *found)


def sorted_distinct(c) -> Column:
    """Aggregate: distinct non-null values sorted by Unicode code point,
    an empty array when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_sort(F.collect_set(c))


def empty_if_null(c) -> Column:
    """An array column that is never null (outer joins leave nulls)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.array().cast("array<string>"))
