"""A folder of Parquet tables that loads add to.

A load writes its rows of a table as one more part, ``<root>/<table>/part-<N>``,
and never touches the parts before it. What a table consists of is said by the newest
file in ``<root>/_commits``, which names the parts of every table. So a load of many
tables becomes visible at once, with one small file; until then, and if it stops on
the way, readers see all tables as they were.

A table with a key keeps the newest row of each key: later parts replace rows of
earlier ones when the table is read, and ``compact`` writes the outcome as one part.

Folders are listed through the Hadoop file system API, so the root may be any
shared file system the cluster uses. One load at a time may write to a store. Parts
that no commit names any more can be deleted by hand.
"""

from __future__ import annotations

import functools
import json
import re
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PART = re.compile(r"^part-(\d{8})$")
_COMMIT = re.compile(r"^(\d{8})\.json$")
FIRST_STORED = "created_at"


@dataclass(frozen=True)
class Table:
    """Parts of a table, oldest first, the key by which later rows replace
    earlier ones, if any, and a note that was committed with the rows."""
    parts: tuple[int, ...] = ()
    key: str | None = None
    note: str = ""


def newest_rows(parts: list[DataFrame], key: str) -> DataFrame:
    """One row per key: that of the last part that has the key, but with the
    time at which the key was first stored."""
    columns = parts[0].columns
    rows = functools.reduce(DataFrame.union, [p.select(*columns, F.lit(i).alias("_part")) for i, p in enumerate(parts)])
    others = [c for c in columns if c != key]
    found = [F.max_by(F.struct(*others), "_part").alias("_row")]
    if FIRST_STORED in others:
        found.append(F.min_by(FIRST_STORED, "_part").alias("_first"))
    return rows.groupBy(key).agg(*found).select(
        *[F.col(key) if c == key else F.col("_first").alias(c) if c == FIRST_STORED else F.col(f"_row.{c}")
          for c in columns])


def newer_parts(before: dict[str, Table], after: dict[str, Table]) -> dict[str, Table]:
    """The view ``after`` without the parts that the view ``before`` has too: all rows
    that were added or replaced meanwhile."""
    return {n: replace(t, parts=tuple(p for p in t.parts if n not in before or p not in before[n].parts))
            for n, t in after.items()}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop file system access -------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _numbers(self, folder: str, pattern: re.Pattern) -> list[int]:
        return sorted(int(m.group(1)) for n in self._names(folder) if (m := pattern.match(n)))

    def _names(self, folder: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _part_path(self, name: str, part: int) -> str:
        return f"{self.root}/{name}/part-{part:08d}"

    # Commits ---------------------------------------------------------------
    def tables(self) -> dict[str, Table]:
        """All tables as the newest commit has them. Tables read from one such
        view belong together, whatever is loaded meanwhile."""
        commits = self._numbers("_commits", _COMMIT)
        if not commits:
            return {}
        fs, p = self._fs_path(f"{self.root}/_commits/{commits[-1]:08d}.json")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {n: Table(tuple(t["parts"]), t["key"], t["note"]) for n, t in json.loads(text).items()}

    def commit(self, changes: dict[str, Table]) -> None:
        """Make the changed tables visible, all at once."""
        number = max(self._numbers("_commits", _COMMIT), default=0) + 1
        tables = {n: asdict(t) for n, t in (self.tables() | changes).items()}
        fs, draft = self._fs_path(f"{self.root}/_commits/.{number:08d}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(tables).encode("utf-8")))
        out.close()
        _, final = self._fs_path(f"{self.root}/_commits/{number:08d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another load has committed to {self.root} meanwhile")

    def add(self, name: str, rows: DataFrame, key: str | None = None, note: str | None = None) -> Table:
        """Write ``rows`` as a further part of a table and return what the table
        will be once that is committed. Without a note the present one is carried on."""
        now = self.tables().get(name, Table())
        part = max(self._numbers(name, _PART), default=0) + 1
        # Keys are random hex digits, which zstd stores in about half the space.
        rows.write.mode("error").option("compression", "zstd").parquet(self._part_path(name, part))
        return Table((*now.parts, part), key or now.key, now.note if note is None else note)

    def newest_part(self, name: str, table: Table) -> DataFrame:
        """The rows that ``add`` wrote last, committed or not."""
        return self.spark.read.parquet(self._part_path(name, table.parts[-1]))

    # Tables ------------------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Numbers of the parts that make up a table, oldest first."""
        return list(self.tables().get(name, Table()).parts)

    def has(self, name: str) -> bool:
        """Whether a table was ever stored. Rows that no load of this store has
        written are an error, since the next load would pass them over in silence."""
        if name in self.tables():
            return True
        if strange := sorted(n for n in self._names(name) if not n.startswith((".", "_")) and not _PART.match(n)):
            raise RuntimeError(f"{self.root}/{name} holds rows but no committed version: {strange}. "
                               "Store them with write(), or move the folder away")
        return False

    def note(self, name: str) -> str:
        """The note committed with the newest rows; empty without one."""
        return self.tables().get(name, Table()).note

    def read(self, name: str, view: dict[str, Table] | None = None) -> DataFrame | None:
        """A table's rows as of ``view`` or the newest commit, or None when it was
        never stored."""
        if view is None and not self.has(name):
            return None
        table = (self.tables() if view is None else view).get(name)
        if table is None:
            return None
        if not table.parts:
            return self.read(name).limit(0)
        parts = [self.spark.read.parquet(self._part_path(name, p)) for p in table.parts]
        if table.key and len(parts) > 1:
            return newest_rows(parts, table.key)
        return functools.reduce(DataFrame.unionByName, parts)

    def written_rows(self, name: str, view: dict[str, Table]) -> DataFrame:
        """All rows of a table's parts, replaced ones included."""
        return functools.reduce(DataFrame.unionByName, [self.spark.read.parquet(self._part_path(name, p))
                                                        for p in view[name].parts])

    def write(self, name: str, rows: DataFrame, note: str | None = None) -> DataFrame:
        """Make ``rows`` the whole table and return it read back."""
        table = self.add(name, rows, note=note)
        self.commit({name: replace(table, parts=table.parts[-1:])})
        return self.read(name)

    def compact(self, most_parts: int = 16) -> list[str]:
        """Write tables of more parts as one part each, and return their names."""
        crowded = [n for n, t in self.tables().items() if len(t.parts) > most_parts]
        tables = {n: self.add(n, self.read(n)) for n in crowded}
        if tables:
            self.commit({n: replace(t, parts=t.parts[-1:]) for n, t in tables.items()})
        return crowded
