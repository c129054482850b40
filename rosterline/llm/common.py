"""Small pieces the text operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

# Words are maximal runs of anything but ASCII white space.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it, lambdas inside it included."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_CLASS + "+")).cast("long")


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def quoted(names: Iterable[str]) -> list[str]:
    """Column names as Spark reads them literally, dots included."""
    return [f"`{n.replace('`', '``')}`" for n in names]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the shared checkpoint folder and
    read it back: later steps neither recompute it nor depend on the executors
    that made it."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
