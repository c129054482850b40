"""Comma-separated specialty lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import col_of, strip


def raw_items(c) -> Column:
    """Lowercase the list text and split it on commas (items unstripped)."""
    return F.split(F.lower(col_of(c)), ",")


def clean_item(item) -> Column:
    """Strip an item, drop a leading 'and ' and a trailing ' and', strip again.
    Inner words stay: 'head and neck' is kept whole."""
    x = strip(col_of(item))
    x = F.regexp_replace(x, r"^and ", "")
    x = F.regexp_replace(x, r" and\z", "")
    return strip(x)


def clean_item_as_written(item) -> Column:
    """Original conjunction removal: an item that starts with 'and ' or ends
    with ' and' loses every occurrence of the letters 'and' ('and gland
    surgery' becomes 'gl surgery'), then is stripped."""
    x = strip(col_of(item))
    flagged = x.startswith("and ") | x.endswith(" and")
    return strip(F.when(flagged, F.replace(x, F.lit("and"), F.lit(""))).otherwise(x))


def specialty_items(c) -> Column:
    """Array of cleaned specialties in order of appearance, repeats kept and
    empty items dropped; null stays null."""
    items = F.transform(raw_items(c), lambda x: clean_item(x))
    return F.filter(items, lambda x: x != F.lit(""))
