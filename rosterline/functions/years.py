"""Activity years: canonical text for keys and a date for storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import canonical_number_text, col_of


def year_text(c) -> Column:
    """'2021.0' becomes '2021'; every other value is unchanged."""
    return canonical_number_text(c)


def year_date(c) -> Column:
    """1 January of the year when the text is exactly four ASCII digits,
    else null ('TBD' and ' 2021' give null)."""
    c = col_of(c)
    ok = c.rlike(r"^[0-9]{4}\z") & (c != F.lit("0000"))
    return F.when(ok, F.make_date(c.cast("int"), F.lit(1), F.lit(1)))
