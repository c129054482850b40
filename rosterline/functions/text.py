"""Text folding expressions that match Python string semantics on the JVM.

Python's ``str.strip()`` removes every Unicode white-space character, and so
does ``\\s`` in its regular expressions; Spark's ``trim`` removes only spaces.
All white-space handling here uses one character class: Unicode White_Space
plus the four ASCII separators U+001C..U+001F that Python also treats as
white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for one white-space character, as Python's str.isspace().
WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + WS + r"+|" + WS + r"+\z"
_HAS_TEXT = r"(?U)[^\s\x1c-\x1f]"
_NOT_NAME_CHAR = r"(?U)[^A-Za-z0-9\s\x1c-\x1f]"
_WS_RUN = r"(?U)" + WS + r"+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.regexp_replace(col_of(c), _STRIP, "")


def fold(c) -> Column:
    """Lowercase, then strip surrounding white space."""
    return strip(F.lower(col_of(c)))


def has_text(c) -> Column:
    """True when the value holds a character other than white space
    (false for null)."""
    c = col_of(c)
    return F.coalesce(c.rlike(_HAS_TEXT), F.lit(False))


def empty_to_null(c) -> Column:
    """Empty text becomes null."""
    return F.nullif(col_of(c), F.lit(""))


def clean_name_part(c) -> Column:
    """Lowercase, strip, and delete every character other than ASCII letters,
    digits and white space; null stays null. Accents are deleted, not folded."""
    return F.regexp_replace(fold(c), _NOT_NAME_CHAR, "")


def split_on_white_space(c) -> Column:
    """Split on runs of white space (the value should already be stripped)."""
    return F.split(col_of(c), _WS_RUN)


def one_spaced(c) -> Column:
    """Each run of white space becomes one space."""
    return F.regexp_replace(col_of(c), _WS_RUN, " ")


def canonical_number_text(c) -> Column:
    """A value made of ASCII digits followed by ``.0`` loses the ``.0``; every
    other value is unchanged. Numeric spreadsheet cells read as floats come
    back to the text a curator typed."""
    return F.regexp_replace(col_of(c), r"^([0-9]+)\.0\z", "$1")
