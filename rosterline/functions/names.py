"""Splitting a free-text full name into first, middle and last parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import clean_name_part, col_of, split_on_white_space, strip


def _parts(tokens: Column) -> dict[str, Column]:
    n = F.size(tokens)
    return {
        "hcp_first_name": clean_name_part(F.get(tokens, 0)),
        "hcp_middle_name": clean_name_part(F.when(n > 2, F.get(tokens, 1))),
        "hcp_last_name": clean_name_part(F.get(tokens, n - 1)),
    }


def name_parts(full_name) -> dict[str, Column]:
    """Cleaned name parts of a full name.

    The name is stripped and split on runs of white space; first is the first
    token, last the final one (the same token when there is one), middle the
    second token when there are three or more. Other tokens are lost. Each
    part is lowercased, stripped and loses every character other than ASCII
    letters, digits and white space, so a part may become empty text.
    The name must hold a character other than white space.
    """
    return _parts(split_on_white_space(strip(col_of(full_name))))


def name_parts_as_written(full_name) -> dict[str, Column]:
    """Name parts from a split on every single space without stripping first,
    so leading, trailing or doubled spaces give empty tokens that shift the
    parts ('Sam Roe ' has middle 'roe' and an empty last name)."""
    return _parts(F.split(col_of(full_name), " "))
