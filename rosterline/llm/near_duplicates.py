"""Near-duplicate classes by DartMinHash signatures and banded joining.

A document is a weighted set of five-word shingles; a shingle weighs more if it
repeats, but only slightly. Each shingle's hash throws darts into the plane of weight
and rank. A document sees the darts below its weights, reads them in order of
rank and keeps the earliest for each coordinate of the signature. Two documents
agree in a coordinate with the probability of their weighted similarity, and a
signature takes about k log k darts however many shingles there are.

Signatures are cut into bands, and documents that agree in a whole band meet in
a bucket. No bucket is expanded into all pairs: every document is first
compared with the bucket's first document, and later only with those of its
bucket that are still in another class.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, materialize, quoted, words
from .components import connected_components

BANDS, ROWS = 64, 7  # finds a pair of similarity 0.8 but for three in ten million
COORDINATES = BANDS * ROWS
# Signatures also travel as sketches of four bits per coordinate, stored as four
# planes of one bit each. Pairs whose sets have a similarity of 0.8 differ in at most
# 91 coordinates on average, however their repeats differ; this many is five
# standard deviations beyond.
SKETCH_BITS = 4
MOST_DIFFERING = 134
# Where many texts of different classes share a bucket, longer sketches of one bit
# per coordinate part them: a similarity of 0.8 differs in 205 on average, and the
# limit is again five standard deviations beyond. It lies at a similarity of 0.73.
FINE_COORDINATES = 2048
MOST_FINE_DIFFERING = 273
# By how much repeats can raise a shingle's weight. Classes are confirmed on plain
# sets, so a higher weight would hide links between texts that repeat themselves
# to different degrees.
MOST_REPEAT_WEIGHT = 0.02
FIRST_STRIP = 1 / 64


def shingles(text: Column, n: int = 5) -> Column:
    """Hashes of all windows of ``n`` lower-case words; a shorter text is one
    window, a text without words has none."""
    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0)))
        return F.when(F.size(w) == 0, F.expr("cast(array() as array<bigint>)")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(n)])))
    return let(words(F.lower(text)), windows)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _poisson(area: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts in an area."""
    count = np.arange(int(area + 12 * area ** 0.5 + 16))
    logs = count * np.log(area) - np.cumsum(np.log(np.maximum(count, 1)))
    return np.cumsum(np.exp(logs - area))


def signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n: int,
               k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of the k coordinates, as a 64-bit name of the
    dart, for n weighted sets at once: ``sets`` says whose each element is."""
    best_rank, best = np.full(n * k, np.inf, np.float32), np.zeros(n * k, np.uint64)
    low, high, strip = 0.0, FIRST_STRIP, 1
    while len(elements):
        # Weights are cut at 1, 2, 4, ...; an element looks only into the regions it reaches.
        floor, ceiling, level = 0.0, 1.0, 0
        while (reaches := np.flatnonzero(weights > floor)).size:
            region = _mix(elements[reaches] + np.uint64((strip * 64 + level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            chances = _poisson((high - low) * (ceiling - floor))
            darts = np.searchsorted(chances, (region >> np.uint64(11)) / 2.0 ** 53)
            which = np.repeat(np.arange(len(reaches)), darts)
            number = np.arange(1, len(which) + 1) - (np.cumsum(darts) - darts)[which]
            dart = _mix(region[which] + number.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
            owner = reaches[which]
            place = floor + (ceiling - floor) * ((dart & np.uint64(0xFFFFFFFF)) / 2.0 ** 32)
            inside = place < weights[owner]
            dart, owner = dart[inside], owner[inside]
            rank = (low + (high - low) * ((dart >> np.uint64(32)) / 2.0 ** 32)).astype(np.float32)
            name = _mix(dart)
            at = sets[owner] * k + ((name >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.intp)
            np.minimum.at(best_rank, at, rank)
            first = best_rank[at] == rank
            best[at[first]] = name[first]
            floor, ceiling, level = ceiling, ceiling * 2, level + 1
        open_sets = np.isinf(best_rank).reshape(n, k).any(1)
        on = open_sets[sets]
        elements, weights, sets = elements[on], weights[on], sets[on]
        low, high, strip = high, high * 2, strip + 1
    return best.reshape(n, k)


def _sign(batches: Iterator[pd.DataFrame], together: int = 64) -> Iterator[pd.DataFrame]:
    salt = _mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for i in range(0, len(batch), together):
            part = batch.iloc[i:i + together]
            counted = [np.unique(np.asarray(s, np.int64), return_counts=True) for s in part["set"]]
            owners = np.repeat(np.arange(len(part)), [len(e) for e, _ in counted])
            names = signatures(np.concatenate([e for e, _ in counted]).view(np.uint64),
                               1 + MOST_REPEAT_WEIGHT * (1 - 1 / np.concatenate([c for _, c in counted])),
                               owners, len(part))
            bands = np.tile(salt, (len(part), 1))
            for row in range(ROWS):
                bands = _mix(bands ^ names[:, row::ROWS]) + np.uint64(row)
            planes = [np.packbits((names >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                      for bit in range(SKETCH_BITS)]
            yield pd.DataFrame({"id": part["id"], "bands": list(bands.view(np.int64)),
                                "sketch": list(np.hstack(planes))})


def _sketch_finely(batches: Iterator[pd.DataFrame], together: int = 64) -> Iterator[pd.DataFrame]:
    """Fine sketches of plain sets, in which repeats have no weight."""
    for batch in batches:
        for i in range(0, len(batch), together):
            part = batch.iloc[i:i + together]
            elements = [np.asarray(s, np.int64) for s in part["set"]]
            owners = np.repeat(np.arange(len(part)), [len(e) for e in elements])
            names = signatures(np.concatenate(elements).view(np.uint64), np.ones(len(owners)), owners, len(part),
                               FINE_COORDINATES)
            bits = np.packbits((names & np.uint64(1)).astype(np.uint8), axis=1)
            yield pd.DataFrame({"id": part["id"], "fine": list(bits.view(np.int64))})


def _differing_finely(x: Column, y: Column) -> Column:
    """In how many coordinates two fine sketches differ. Written out for each of
    their longs, the comparison would be too large a method for the JVM to compile."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)


def _differing(x: Column, y: Column) -> Column:
    """In how many coordinates two sketches differ."""
    longs = COORDINATES // 64

    def differ(i: int) -> Column:
        planes = [x[i + bit * longs].bitwiseXOR(y[i + bit * longs]) for bit in range(SKETCH_BITS)]
        return F.bit_count(functools.reduce(Column.bitwiseOR, planes))
    return functools.reduce(operator.add, map(differ, range(longs)))


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets of shingles are similar enough."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(texts.join(involved, "id", "left_semi")
                       .select("id", F.array_distinct(shingles(F.col("text"))).alias("set")), "sets")
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
            .where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the least id of its class.

    Documents are of one class when their texts are equal or a chain of texts,
    each with a Jaccard similarity of at least ``similarity`` (0.8 or more) to
    the next, joins them. A null text or one without words is like no other and
    stays alone. Rows that repeat an id repeat in the result if their texts
    differ; rows without an id are left out. Other columns are ignored."""
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.sha2("text", 256)).otherwise(
        F.col("doc_id").cast("string"))
    keyed = texts.select("doc_id", digest.alias("digest"))
    copies = materialize(keyed.groupBy("digest").agg(F.min("doc_id").alias("id")), "copies")
    # Equal texts are one node from here on.
    first = copies.select("id").distinct()
    nodes = (texts.join(first, texts["doc_id"] == first["id"], "left_semi")
             .groupBy(F.col("doc_id").alias("id")).agg(F.min("text").alias("text")))
    sets = nodes.select("id", shingles(F.col("text")).alias("set")).where(F.size("set") > 0)
    id_type = dict(docs.dtypes)["doc_id"]
    signed = materialize(sets.mapInPandas(_sign, f"id {id_type}, bands array<long>, sketch array<long>"), "signatures")

    members = signed.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).where("hub < _last")
    met = materialize(members.join(shared.select("bucket", "hub"), "bucket"), "buckets")
    sketches = signed.select("id", "sketch")

    # First each text with the most similar of its buckets' first texts.
    hubs = met.where("hub < id").select("id", "hub").distinct()
    differing = _differing(F.col("_x"), F.col("_y"))
    firsts = (hubs.join(sketches.select("id", F.col("sketch").alias("_x")), "id")
              .join(sketches.select(F.col("id").alias("hub"), F.col("sketch").alias("_y")), "hub")
              .where(differing <= MOST_DIFFERING)
              .groupBy("id").agg(F.min(F.struct(differing.alias("d"), "hub"))["hub"].alias("a")))
    firsts = materialize(firsts.select("a", F.col("id").alias("b")), "firsts")
    links = materialize(_confirmed(firsts, nodes, similarity), "links")
    classes = connected_components(links)

    # Then those outside the class of their bucket's first text with all of the
    # bucket in other classes: of two texts in different classes at least one is
    # outside, so no link is missed. A pair is made in the least of its common
    # buckets only, and once there.
    def label(frame: DataFrame, column: str, name: str) -> DataFrame:
        own = classes.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        return (frame.join(own, frame[column] == own["_node"], "left")
                .withColumn(name, F.coalesce("_label", column)).drop("_node", "_label"))

    labelled = (label(label(met, "id", "class"), "hub", "hub_class")
                .select("bucket", "id", "class", (F.col("class") != F.col("hub_class")).alias("outside")))
    labelled = materialize(labelled, "labelled")
    mixed = labelled.where("outside").select("bucket").distinct()
    members = labelled.join(mixed, "bucket", "left_semi")
    plain = (nodes.join(members.select("id").distinct(), "id", "left_semi")
             .select("id", F.array_distinct(shingles(F.col("text"))).alias("set")))
    fine = materialize(plain.mapInPandas(_sketch_finely, f"id {id_type}, fine array<long>"), "fine_sketches")
    members = materialize(members.join(signed.select("id", "bands").join(fine, "id"), "id"), "mixed")
    outside = members.where("outside").select("bucket", *[F.col(c).alias(f"_{c}") for c in
                                                          ("id", "class", "bands", "fine")])
    across = (outside.join(members, "bucket")
              .where((F.col("class") != F.col("_class")) & (~F.col("outside") | (F.col("id") < F.col("_id")))
                     & (_differing_finely(F.col("fine"), F.col("_fine")) <= MOST_FINE_DIFFERING)
                     & (F.array_min(F.array_intersect("bands", "_bands")) == F.col("bucket")))
              .select(F.col("_id").alias("a"), F.col("id").alias("b")))
    more = _confirmed(materialize(across, "across"), nodes, similarity)
    classes = connected_components(links.select("a", "b").union(more))

    named = (copies.join(classes, copies["id"] == classes["node"], "left")
             .select("digest", F.coalesce("label", "id").alias("class_id")))
    return keyed.join(named, "digest").select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with the least id of their class, all columns kept. Rows
    repeated under that id and rows without an id stay."""
    later = near_duplicate_classes(docs, similarity).where("doc_id <> class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(quoted(docs.columns))
