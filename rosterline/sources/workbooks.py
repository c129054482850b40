"""Distributed scan of a landing folder of roster workbooks.

Files come either from ``spark.read.format("binaryFile")`` over the landing
folder or from a table with the same columns (path, landed_at, content).
Each task decodes whole workbooks (a workbook cannot be split), so the
files are spread over tasks by a hash of their path first. Decoding emits,
per file, one ``file`` record (status, header row, missing headers) and,
for readable files with every required header, one ``row`` record per
non-blank data row. Python runs only here; everything after is built-in
Spark.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rosterline

from rosterline.functions.markers import is_marker
from rosterline.schema import REQUIRED_HEADERS, SHEET_HEADERS, SHEET_ROW_COLUMNS, header_column
from rosterline.sources.xlsx import UnreadableWorkbook, first_sheet_rows

_HEADER_TO_COLUMN = {h: header_column(h) for h in SHEET_HEADERS}

DECODED_COLUMNS = (["path", "landed_us", "kind", "status", "sheet_row", "headers", "missing"]
                   + SHEET_ROW_COLUMNS)

DECODED_SCHEMA = (
    "path string, landed_us long, kind string, status string, sheet_row int, "
    "headers array<string>, missing array<string>, "
    + ", ".join(f"{c} string" for c in SHEET_ROW_COLUMNS)
)

_EMPTY_CELLS = {c: None for c in SHEET_ROW_COLUMNS}


# Rows of a sheet, and decoded records, that a task holds at a time.
HELD_ROWS = 20_000


def _readable_rows(content: bytes, held_rows: int) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of a workbook that was read to its end without a fault, so that a
    damaged one gives none. A sheet of more than ``held_rows`` is read again for
    its rows instead of being held."""
    rows = first_sheet_rows(content)
    held = list(itertools.islice(rows, held_rows))
    more = sum(1 for _ in rows)
    return first_sheet_rows(content) if more else iter(held)


def decode_file(path: str, landed_us: int, content: bytes, held_rows: int = HELD_ROWS) -> Iterator[dict]:
    """Records of one landing file (see module doc)."""
    base = {"path": path, "landed_us": landed_us, **_EMPTY_CELLS}
    try:
        rows = _readable_rows(content if content is not None else b"", held_rows)
    except UnreadableWorkbook:
        yield {**base, "kind": "file", "status": "unreadable", "sheet_row": None, "headers": None, "missing": None}
        return
    number, header_cells = next(rows, (1, {}))
    if number != 1:
        header_cells = {}
    headers = [header_cells[i] for i in sorted(header_cells) if header_cells[i] != ""]
    present = set(headers)
    missing = [h for h in REQUIRED_HEADERS if h not in present]
    status = "missing_header" if missing else "ok"
    yield {**base, "kind": "file", "status": status, "sheet_row": None, "headers": headers, "missing": missing}
    if missing:
        return
    # Column position of each known header; the first occurrence wins.
    positions: dict[str, int] = {}
    for i in sorted(header_cells):
        col = _HEADER_TO_COLUMN.get(header_cells[i])
        if col is not None and col not in positions:
            positions[col] = i
    for row_no, cells in rows:
        values = {}
        for col, i in positions.items():
            v = cells.get(i)
            values[col] = None if v is None or is_marker(v) else v
        if all(v is None for v in values.values()):
            continue
        yield {**base, **values, "kind": "row", "status": "ok", "sheet_row": row_no, "headers": None, "missing": None}


def file_record(path: str, landed_us: int, content: bytes) -> Iterator[dict]:
    """The ``file`` record alone. The sheet is still read to its end, row by row, so
    that a damaged one is found, but none of its rows is held."""
    return itertools.islice(decode_file(path, landed_us, content, held_rows=0), 1)


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _decode_batches(batches, file_record)


def _decode_batches(batches: Iterator[pd.DataFrame], decode=decode_file) -> Iterator[pd.DataFrame]:
    for batch in batches:
        files = zip(batch["path"], batch["landed_us"], batch["content"])
        records = itertools.chain.from_iterable(decode(path, int(us), content) for path, us, content in files)
        while part := list(itertools.islice(records, HELD_ROWS)):
            yield pd.DataFrame.from_records(part, columns=DECODED_COLUMNS)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files of a landing folder, recursively, as (path, landed_at, size_bytes,
    content); landed_at is the file's modification time."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(folder))
    return df.select("path", F.col("modificationTime").alias("landed_at"),
                     F.col("length").alias("size_bytes"), "content")


# Bytes of workbook content one decoding task should hold at most.
TARGET_TASK_BYTES = 64 * 1024 * 1024


def decode_partitions(files: DataFrame, target_bytes: int = TARGET_TASK_BYTES) -> int:
    """Number of decoding tasks: enough that each holds about
    ``target_bytes`` of content (a Python worker holds its files' bytes while
    it decodes them), at least the cluster's parallelism, at most one task
    per file. Only the file count and byte total reach the driver."""
    size = F.col("size_bytes") if "size_bytes" in files.columns else F.length("content")
    n_files, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    by_size = -(-int(total) // target_bytes)
    return max(1, min(int(n_files), max(parallelism, by_size)))


def decode_workbooks(files: DataFrame, partitions: int | None = None, rows: bool = True) -> DataFrame:
    """Decoded records of every file (see module doc); ``landed_at`` is
    carried as a timestamp. Files are spread over ``partitions`` tasks by a
    hash of their path; by default the count follows the total content size
    (``decode_partitions``), so no task holds much more than
    ``TARGET_TASK_BYTES`` of workbooks. Without ``rows`` only the ``file`` records
    come out."""
    # Ship the decoder with the task, so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(rosterline)
    n = partitions or decode_partitions(files)
    src = files.select("path", F.unix_micros("landed_at").alias("landed_us"), "content")
    src = src.repartition(n, F.xxhash64("path"))
    decoded = src.mapInPandas(_decode_batches if rows else _decode_files, DECODED_SCHEMA)
    return decoded.withColumn("landed_at", F.timestamp_micros("landed_us")).drop("landed_us")


def _all_headers():
    return F.array(*[F.lit(h) for h in SHEET_HEADERS])


def folder_scan(decoded: DataFrame) -> DataFrame:
    """Raw sheet rows of the readable workbooks that have every required
    header, aligned by header name."""
    rows = decoded.filter(F.col("kind") == "row")
    return rows.select("path", "sheet_row", "landed_at", *SHEET_ROW_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Files that cannot be loaded: 'unreadable' (missing null) or
    'missing_header' with the absent required headers in layout order."""
    files = decoded.filter((F.col("kind") == "file") & (F.col("status") != "ok"))
    return files.select("path", F.col("status").alias("reason"),
                        F.when(F.col("status") == "missing_header", F.col("missing")).alias("missing"))


def header_drift(decoded: DataFrame) -> DataFrame:
    """Header layout of every readable workbook: its header texts, those not
    in the roster layout (sheet order) and the layout headers it lacks
    (layout order). Texts compare exactly."""
    files = decoded.filter((F.col("kind") == "file") & (F.col("status") != "unreadable"))
    return files.select(
        "path", "headers",
        F.filter("headers", lambda h: ~F.array_contains(_all_headers(), h)).alias("unknown"),
        F.filter(_all_headers(), lambda h: ~F.array_contains(F.col("headers"), h)).alias("absent"))


def as_sheet_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows in the shape of decoded sheet rows, ordered by path and
    then sheet row through a struct ``row_id``."""
    return scanned.select(
        F.struct("path", "sheet_row").alias("row_id"),
        F.col("path").alias("source_file"), "sheet_row", "landed_at", *SHEET_ROW_COLUMNS)
