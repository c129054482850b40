"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


MIN_PARTITIONS = "rosterline.min.input.partitions"


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Shuffle a scan that yields fewer than ``min_partitions`` partitions (a
    file stored as one row group, say), so that the per-row work after it runs
    in parallel. Every row moves, so this is for small inputs."""
    return df if df.rdd.getNumPartitions() >= min_partitions else df.repartition(min_partitions)


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded roster rows: row_id, source_file, sheet_row, landed_at and the
    23 sheet columns as nullable strings. The session setting
    ``rosterline.min.input.partitions`` asks for a shuffle of inputs that split
    into fewer; without it the scan stays as it is."""
    rows = read_table(spark, data_dir, "cme_sheet_rows")
    least = spark.conf.get(MIN_PARTITIONS, None)
    return spread(rows, int(least)) if least else rows


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the landing folder: path, landed_at, size_bytes, content."""
    return read_table(spark, data_dir, "cme_workbook_files")


def event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table as a previous load stored it."""
    return read_table(spark, data_dir, "cme_event_store")


def union_sheet_frames(frames) -> DataFrame:
    """Stack sheet-row frames whose column sets differ (exports of sheets with
    different layouts), aligning columns by name; a column a frame lacks is
    null in its rows."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
