"""Two-pass external shuffle into training shards.

Pass one scatters records by seeded hashes into buckets sized to fit in
memory; pass two shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates
pass over the array) and lays the buckets of a shard one after another. The
result is a uniform random order of any amount of data in which no task ever
holds more than a bucket.

A record's shard depends only on its id and the number of shards (rendezvous
hashing: the shard with the greatest hash of the pair wins). Adding a shard
therefore moves records into the new shard only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import quoted, utf8_bytes


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    """Rendezvous hash: of all shards the one whose hash with the key is greatest."""
    best = F.greatest(*[F.struct(F.xxhash64(F.lit(seed), F.lit(j), key).alias("h"), F.lit(j).alias("j"))
                        for j in range(n_shards)]) if n_shards > 1 else F.struct(F.lit(0).alias("j"))
    return best["j"]


def shuffle_into_shards(docs: DataFrame, n_shards: int = 24, seed: int = 0,
                        bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard`` (0 to n_shards - 1) and
    ``slot`` (the position in the shard, gapless from 0).

    Rows with equal ids share a shard and a bucket and get slots of their own;
    null ids and texts are allowed. Any column names are allowed, but no maps, which
    have no order: the input's columns travel inside a struct, and only an input column named ``shard`` or
    ``slot`` is replaced. The order is the same on every run over equal rows."""
    size = utf8_bytes(F.col("text")) + 8
    total = docs.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, math.ceil(total / n_shards / bucket_bytes))
    n_buckets = n_shards * per_shard

    shard = shard_of(F.col("doc_id"), n_shards, seed)
    # The text's hash spreads many rows of one id over the shard's buckets.
    part = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text")), F.lit(per_shard)).cast("int")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select((shard * per_shard + part).alias("_bucket"), F.struct(*quoted(kept)).alias("_row"))

    # A fixed number of partitions and sorted groups make the random stream,
    # and so the order, the same when a lost task runs again.
    tasks = min(n_buckets, 20_000)
    grouped = (rows.repartition(tasks, "_bucket").sortWithinPartitions("_bucket")
               .groupBy("_bucket").agg(F.sort_array(F.collect_list("_row")).alias("_rows")))
    shuffled = (grouped.sortWithinPartitions("_bucket")
                .select("_bucket", F.posexplode(F.shuffle("_rows", seed)).alias("_pos", "_row")))

    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("shard", F.floor(F.col("_bucket") / per_shard).cast("int"))
              .select("_bucket", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (shuffled.join(starts, "_bucket")
            .select("_row.*", "shard", (F.col("_start") + F.col("_pos")).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard, each file's rows in slot order."""
    (sharded.repartitionByRange(F.col("shard"), F.col("slot")).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_manifest(docs: DataFrame, n_shards: int = 24, seed: int = 0) -> DataFrame:
    """Where every document went: its size in bytes (UTF-8 text plus 8), the
    CRC-32 of its text, its shard and slot, and the shard it would have with
    one shard more. A null text counts as an empty one; rows with a null or repeated
    id have a slot each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (shuffle_into_shards(docs.select("doc_id", "text"), n_shards, seed)
            .select("doc_id", (utf8_bytes(F.col("text")) + 8).alias("size"),
                    F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
                    "shard", "slot", shard_of(F.col("doc_id"), n_shards + 1, seed).alias("grown_shard")))
