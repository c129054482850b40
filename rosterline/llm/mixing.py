"""Mixing sources to target weights.

Every source gets a share of the words by weight. A source may be repeated
only so often; what it cannot give is shared among the others by weight.
Within a source, documents line up by a seeded hash, a distributed prefix sum
gives each one's place in the line, and the line is cut at the source's exact
budget, after as many whole epochs as the budget holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize, quoted, word_count


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Per source its size, row count and target words.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the weights in turn. All targets add up to the total size. The
    sources that reach their cap of ``max_epochs`` times their size are those
    with the least cap per weight, so one ordered running sum finds the level
    at which the others share the rest."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = (per_source.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    line = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    onward = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    leveled = (capped
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                           / F.sum("weight").over(onward))
               # The first source in line whose share stays under its cap sets the level for all after it.
               .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                                 F.struct(F.col("cap") / F.col("weight"), "level")))
                           .over(everything)["level"]))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return leveled.select("source", "source_size", "n_rows", target.alias("target"))


def mix(docs: DataFrame, weights=(1, 2, 3), max_epochs: int = 3, seed: int = 0,
        keep: tuple[str, ...] | None = None, rows_per_segment: int = 10_000) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text``, ``source`` and any others,
    or only the columns of ``keep``) plus ``size``, ``source_size``, ``target``
    and ``taken``: how many of the document's words the mix takes, repeats
    counted. At most one document of a source is taken in part.

    A null text has no words; a null source is a source of its own. Repeated
    rows stand next to each other in line. Input columns with the four names
    are replaced. Documents beyond the budget have ``taken`` 0.

    Sizes are read and summed up first, without the texts; whole rows then move once."""
    kept = [c for c in keep or docs.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = materialize(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("_key")), "sized")
    targets = source_targets(sized, weights, max_epochs)

    # Every source is cut by hash into even segments, each small enough to sort in
    # one task. Totals per segment, summed along the source, say how many words
    # stand before each segment.
    segments = math.ceil(sized.count() / rows_per_segment) or 1
    share = F.shiftrightunsigned("_key", 11).cast("double") / F.lit(float(1 << 53))
    place = [F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"),
             F.floor(share * segments).alias("_segment")]
    within = ["_source", "_none", "_segment"]
    earlier = Window.partitionBy("_source", "_none").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.select("size", *place).groupBy(*within).agg(F.sum("size").alias("_words"))
              .withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0))))
    of_source = targets.select(*place[:2], "source_size", "target")
    starts = materialize(starts.join(of_source, within[:2]).drop("_words"), "segments")

    line = (docs.select(F.struct(*quoted(kept)).alias("_row"), "source", word_count(F.col("text")).alias("size"),
                        key.alias("_key")).select("_row", "size", "_key", *place))
    ahead = Window.partitionBy(*within).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(ahead), F.lit(0))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (line.join(starts, within).withColumn("_before", before)
            .select("_row.*", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixture_plan(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, without the texts: one row for each
    of ``docs``, repeated, null and empty ones included, as ``mix`` says."""
    return (mix(docs, keep=("doc_id", "source"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns
    of ``docs``. The one document of a source that the budget cuts stays whole,
    so a source may exceed its budget by less than one document. A mix is made of
    words, so documents without any are not in it."""
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    taken = mix(docs.withColumn("_whole", F.struct(*quoted(docs.columns))), keep=("_whole",), **options)
    return (taken.select("_whole", F.explode(F.array_repeat(F.lit(0), times)).alias("_copy"))
            .select("_whole.*"))
