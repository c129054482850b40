"""Stored tables: a versioned Parquet store, append-new and keyed upsert,
typed activity rows and a JDBC keyed load."""
