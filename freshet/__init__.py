"""freshet: keep retail and finance analytics tables up to date as new data lands.

Batch and streaming jobs built on the public PySpark DataFrame, SQL and
Structured Streaming APIs over Parquet:

* ``sources``   -- reading the platform's tables; load-once CSV ingestion.
* ``functions`` -- column expressions (email shape, record hashes, periods).
* ``operators`` -- reusable DataFrame operators (dedup, upsert, type-2 history,
  change events, surrogate keys, finance metrics, period loading).
* ``streaming`` -- incremental versions driven by ``foreachBatch``.
* ``plans``     -- the named jobs: each takes ``(spark, source_dir)`` and
  returns a DataFrame.
"""
