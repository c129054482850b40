"""Column expressions used by the table builders."""

from rosterline.functions.keys import hash_key, part
from rosterline.functions.lists import clean_item, clean_item_as_written, raw_items, specialty_items
from rosterline.functions.markers import MISSING_MARKERS, null_marker, null_markers
from rosterline.functions.names import name_parts, name_parts_as_written
from rosterline.functions.text import (
    canonical_number_text,
    clean_name_part,
    empty_to_null,
    fold,
    has_text,
    strip,
)
from rosterline.functions.years import year_date, year_text

__all__ = [
    "MISSING_MARKERS",
    "canonical_number_text",
    "clean_item",
    "clean_item_as_written",
    "clean_name_part",
    "empty_to_null",
    "fold",
    "has_text",
    "hash_key",
    "name_parts",
    "name_parts_as_written",
    "null_marker",
    "null_markers",
    "part",
    "raw_items",
    "specialty_items",
    "strip",
    "year_date",
    "year_text",
]
