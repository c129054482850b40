"""Missing-value markers of spreadsheet readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import col_of

# Cell texts that the common spreadsheet readers (pandas' default na_values)
# take for a missing value. Matching is exact: no trimming, case as listed.
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

_MARKER_SET = frozenset(MISSING_MARKERS)


def null_marker(c) -> Column:
    """Null when the value is exactly a missing-value marker."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)


def null_markers(df: DataFrame, columns) -> DataFrame:
    """Replace missing-value markers by null in the given string columns."""
    return df.withColumns({c: null_marker(c) for c in columns})


def is_marker(text) -> bool:
    """Python-side check, used by the workbook decoder on executors."""
    return text in _MARKER_SET
