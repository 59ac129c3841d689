"""Read one table of a source folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.session import work_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    work_root(spark)  # jobs that checkpoint find a folder set
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, source_dir: str, name: str, **options) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` as an append-only stream.

    The file source remembers which files it has delivered in the query's
    checkpoint, so each run sees only files added since the last one.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single-file table: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)
