"""Deterministic hash keys.

Every key of the model is the lower-case hex SHA-256 of the UTF-8
concatenation of its parts. Parts are joined with no separator by default,
so ``"ab" + "c"`` and ``"a" + "bc"`` give the same key (the
``hash_part_collisions`` audit looks for such merges); callers give the text
that stands for a missing part with ``part``, since ``concat`` of a null is
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import col_of


def part(c, if_null: str) -> Column:
    """One key part; ``if_null`` is the text hashed when the value is null."""
    return F.coalesce(col_of(c), F.lit(if_null))


def hash_key(*parts, sep: str = "") -> Column:
    """SHA-256 hex digest of the parts joined by ``sep``.

    Parts are Columns (use ``part`` for nullable ones) or Python strings,
    which are taken as literal text. The digest is null when a part is null.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    if sep:
        joined = F.concat(*[x for c in cols for x in (c, F.lit(sep))][:-1])
    else:
        joined = F.concat(*cols)
    return F.sha2(joined, 256)


def packed(key) -> Column:
    """A key's digest as 32 bytes, for shuffles; ``unpacked`` gives the key back."""
    return F.unhex(col_of(key))


def unpacked(digest) -> Column:
    return F.lower(F.hex(col_of(digest)))
