"""Generic table operators: ordered deduplication and sorted distinct lists."""
