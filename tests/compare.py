"""Comparing a Spark DataFrame with a DuckDB statement as multisets of rows."""

import datetime
import math

import duckdb

INPUT_TABLES = ("cme_sheet_rows", "cme_workbook_files", "cme_event_store")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols
    if srows != drows:
        s, d = set(srows), set(drows)
        raise AssertionError(
            f"{len(srows)} vs {len(drows)} rows; only in Spark: {list(s - d)[:3]}; "
            f"only in reference: {list(d - s)[:3]}")
