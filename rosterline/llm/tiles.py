"""Comparing the rows of a group with one another, however large the group is.

A group is dealt by hash into tiles of bounded size, and any two of its tiles
meet in a task's memory at some point. Nothing is emitted for a pair of rows: a
comparison sums up what each row found, so results stay as short as their input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize


def meetings(rows: DataFrame, group: tuple[str, ...], by: str, size: int = 2048) -> DataFrame:
    """``rows`` with the columns ``low`` and ``high``, once for each tile that
    the row's own tile meets, the own one included. Rows that agree in
    ``group``, ``low`` and ``high`` stand together in one partition, one after
    another, about ``2 * size`` of them at most.

    ``by`` names the column whose hash deals a group out; it differs between
    most rows of a group."""
    crowded = materialize(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size), "crowded")
    tiles = F.ceil(F.coalesce("_n", F.lit(1)) / size)
    met = (rows.join(crowded, list(group), "left")
           .withColumn("_tiles", tiles.cast("int"))
           .withColumn("_own", F.pmod(F.xxhash64(by), "_tiles").cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
           .select(*rows.columns, F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                   (F.col("_own") > F.col("_other")).alias("second")))
    together = [*group, "low", "high"]
    return met.repartition(*together).sortWithinPartitions(*together)


def boundaries(block: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """Where groups begin among rows that stand together."""
    new = np.zeros(len(block), bool)
    new[:1] = True
    for c in columns:
        values = block[c].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str], least: int) -> Iterator[pd.DataFrame]:
    """The same rows in blocks of whole groups, each block of ``least`` rows or
    little more unless its last group is larger."""
    held = None
    for batch in batches:
        block = batch if held is None else pd.concat([held, batch], ignore_index=True)
        begins = boundaries(block, columns)
        at = 0
        while (k := np.searchsorted(begins, at + least)) < len(begins):
            yield block.iloc[at:begins[k]].reset_index(drop=True)
            at = begins[k]
        held = block.iloc[at:]
    if held is not None and len(held):
        yield held.reset_index(drop=True)
