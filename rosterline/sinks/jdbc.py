"""Keyed load into a relational database over JDBC.

The batch is written in parallel by Spark's JDBC writer into a staging
table, then one set-based statement merges it into the target, so the
database does the keyed upsert in a single transaction instead of one call
per row:

    INSERT INTO target (cols) SELECT cols FROM staging
    ON CONFLICT (key) DO UPDATE SET col = EXCLUDED.col, ...

(PostgreSQL dialect). Columns with database-side defaults (audit times) are
left out of the insert list, so the database fills them: ``created_at`` on
insert, and ``updated_at`` is set to ``now()`` on update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rosterline.schema import TABLE_COLUMNS, TABLE_KEYS

# Columns stored as varchar(255) in the activity table; all other texts are
# text, the year a date and the audit columns timestamps with time zone.
_VARCHAR_255 = {"cme_events": {"transaction_id", "therapeutic_area", "sponsor"}}


AUDIT_COLUMNS = ("created_at", "updated_at")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, staging: str, columns: Sequence[str], key: Sequence[str],
                    touch_on_update: Sequence[str] = ("updated_at",)) -> str:
    """The upsert statement merging ``staging`` into ``target``. Audit columns
    of the batch are left to the database: a new row takes its defaults, a stored
    one keeps its creation time."""
    columns = [c for c in columns if c not in AUDIT_COLUMNS]
    cols = ", ".join(_quote(c) for c in columns)
    updates = [f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in columns if c not in key]
    updates += [f"{_quote(c)} = now()" for c in touch_on_update]
    action = "DO UPDATE SET " + ", ".join(updates) if updates else "DO NOTHING"
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(_quote(k) for k in key)}) {action}")


def insert_new_statement(target: str, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """Append-only variant: rows whose key is stored are left untouched."""
    cols = ", ".join(_quote(c) for c in columns)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(_quote(k) for k in key)}) DO NOTHING")


def table_ddl(name: str) -> str:
    """CREATE TABLE statement of one of the nine tables, keyed on its key,
    with audit columns that default to the load time."""
    cols = []
    for c in TABLE_COLUMNS[name]:
        if name == "cme_events" and c == "year":
            kind = "date"
        elif c in _VARCHAR_255.get(name, ()):
            kind = "varchar(255)"
        else:
            kind = "text"
        null = " NOT NULL" if c == TABLE_KEYS[name] else ""
        cols.append(f"{_quote(c)} {kind}{null}")
    cols += ['"created_at" timestamptz NOT NULL DEFAULT now()',
             '"updated_at" timestamptz NOT NULL DEFAULT now()',
             f"PRIMARY KEY ({_quote(TABLE_KEYS[name])})"]
    return f"CREATE TABLE IF NOT EXISTS {name} (" + ", ".join(cols) + ")"


def _execute(spark, url: str, properties: Mapping[str, str], statements: Sequence[str]) -> None:
    """Run statements in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def keyed_load(batch: DataFrame, url: str, target: str, key: Sequence[str],
               properties: Mapping[str, str], append_only: bool = False,
               num_partitions: int = 8, batch_size: int = 10_000,
               create_target: bool = False) -> None:
    """Write ``batch`` to ``<target>_staging`` with Spark's JDBC writer, then
    merge it into ``target`` by ``key`` and drop the staging table. With
    ``create_target``, one of the nine tables is first created if absent."""
    staging = f"{target}_staging"
    if create_target:
        _execute(batch.sparkSession, url, properties, [table_ddl(target)])
    (batch.repartition(num_partitions).write.mode("overwrite")
     .option("batchsize", batch_size).option("truncate", "true")
     .jdbc(url, staging, properties=dict(properties)))
    make = insert_new_statement if append_only else merge_statement
    stmt = make(target, staging, batch.columns, key)
    _execute(batch.sparkSession, url, properties, [stmt, f"DROP TABLE {staging}"])
