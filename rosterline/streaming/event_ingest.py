"""Continuous ingest of activities from arriving sheet rows.

A Structured Streaming query reads sheet rows as files land and, in each
micro-batch (``foreachBatch``), stages them, computes activity keys and adds
those not in the base activity table to an "added" table kept in a ``TableStore``.
A micro-batch writes its own activities only; a reader keeps, per key, the row that
landed first (ties: least row_id), so the result does not depend on how rows are cut
into micro-batches, on arrival order, or on replays: a replayed batch
adds the same rows. No watermark is set, so no row is dropped for
arriving late; the state is the added table itself.

The streaming checkpoint (offsets and commits) is the progress record: a
restarted query with the same checkpoint neither skips nor repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.text import canonical_number_text, has_text
from rosterline.functions.years import year_date
from rosterline.plans import recipes
from rosterline.plans.staging import all_null, conform, missing_markers
from rosterline.sinks.store import TableStore

EVENT_OUTPUT = ["transaction_id", "therapeutic_area", "sponsor", "cme_name", "topic",
                "year", "cme_url"]


def first_landed_events(rows: DataFrame, therapeutic_area: str) -> DataFrame:
    """Per activity key of staged rows, the stored-form columns of the row
    that landed first (ties: least row_id), with that row's arrival order."""
    df = conform(missing_markers(rows))
    df = df.filter(~all_null() & has_text("hcp_full_name"))
    df = df.withColumn("year", canonical_number_text("year"))
    df = df.select(
        recipes.event_key(therapeutic_area).alias("transaction_id"),
        F.struct(F.col("landed_at"), F.col("row_id")).alias("arrival"),
        F.struct(
            F.lit(therapeutic_area).alias("therapeutic_area"),
            F.nullif(F.lower("sponsor"), F.lit("")).alias("sponsor"),
            F.nullif(F.col("cme_name"), F.lit("")).alias("cme_name"),
            F.nullif(F.lower("topic"), F.lit("")).alias("topic"),
            year_date(F.nullif(F.col("year"), F.lit(""))).alias("year"),
            F.nullif(F.col("cme_url"), F.lit("")).alias("cme_url")).alias("cols"),
    ).filter(F.col("transaction_id").isNotNull())
    return df.groupBy("transaction_id").agg(
        F.min("arrival").alias("arrival"),
        F.min_by("cols", "arrival").alias("cols"))


def merge_first_landed(added: DataFrame) -> DataFrame:
    """Per key the row with the earliest arrival."""
    return added.groupBy("transaction_id").agg(
        F.min("arrival").alias("arrival"),
        F.min_by("cols", "arrival").alias("cols"))


class EventIngest:
    """State and batch logic of the ingest; ``process_batch`` is the
    ``foreachBatch`` function."""

    def __init__(self, spark: SparkSession, store: TableStore, base: DataFrame,
                 therapeutic_area: str = "oncology", most_parts: int = 64):
        self.spark = spark
        self.most_parts = most_parts
        self.store = store
        self.therapeutic_area = therapeutic_area
        if not store.has("base_events"):
            store.write("base_events", base.select(*EVENT_OUTPUT))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        base_keys = self.store.read("base_events").select("transaction_id")
        candidates = first_landed_events(batch, self.therapeutic_area)
        candidates = candidates.join(base_keys, "transaction_id", "left_anti")
        self.store.commit({"added_events": self.store.add("added_events", candidates)})
        if len(self.store.versions("added_events")) > self.most_parts:
            self.store.write("added_events", merge_first_landed(self.store.read("added_events")))

    def result(self) -> DataFrame:
        """The stored activity table: base rows unchanged plus added keys."""
        base = self.store.read("base_events")
        added = self.store.read("added_events")
        if added is None:
            return base
        added = merge_first_landed(added).select("transaction_id", "cols.*").select(*EVENT_OUTPUT)
        return base.unionByName(added)


def run_ingest(spark: SparkSession, source: DataFrame, ingest: EventIngest,
               checkpoint: str, max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Start the streaming query over a streaming DataFrame of sheet rows.
    With ``available_now`` the query processes what has landed and stops
    (and is awaited); otherwise it runs until stopped and is returned."""
    writer = (source.writeStream.foreachBatch(ingest.process_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def sheet_row_stream(spark: SparkSession, path: str, schema,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows landing as Parquet files in the folder ``path``. A table that
    is a single file is streamed from its folder by name, since Spark streams
    folders only."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        return reader.option("pathGlobFilter", file.getName()).parquet(file.getParent().toString())
    return reader.parquet(path)
