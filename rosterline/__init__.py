"""rosterline: turn faculty rosters of continuing medical education activities
into keyed relational tables with Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks:

* ``rosterline.functions`` - column expressions (text folding, hash keys,
  name splitting, missing-value markers, canonical years, specialty lists).
* ``rosterline.operators`` - generic table operators (ordered deduplication,
  sorted distinct lists, counts, constraint and foreign-key checks).
* ``rosterline.sources`` - readers for decoded sheet rows and for a landing
  folder of ``.xlsx`` workbooks decoded on the executors.
* ``rosterline.plans`` - staging, the nine table builders, audits, reports
  and the whole load.
* ``rosterline.sinks`` - a versioned Parquet table store with append-new and
  keyed upsert, typed activity rows and a JDBC keyed load.
* ``rosterline.streaming`` - continuous ingest of activities and a restartable
  file-by-file load.
* ``rosterline.jobs`` - one function per named job, each taking
  ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "sinks", "streaming"]
