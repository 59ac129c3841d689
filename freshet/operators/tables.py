"""Table maintenance on Parquet: materialize, replace, surrogate keys, updates, deletes,
schema-widening appends and schema checks.

Stock Spark has no MERGE, DELETE or identity column for Parquet tables, so each
is a DataFrame rewrite here. Rewrites never read and write the same files in one
plan: the new content is first stored (cutting lineage), then written.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path``, replacing what was there, and read it back.

    ``path`` must not be one of ``df``'s own inputs; use :func:`replace_table`
    to rewrite a table from itself.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table_like(spark: SparkSession, table: str, schema: T.StructType,
                      partition_by: Sequence[str] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given schema, as Parquet."""
    if table_exists(spark, table):
        return
    ordered = T.StructType([f for f in schema.fields if f.name not in partition_by]
                           + [schema[c] for c in partition_by])
    empty = spark.createDataFrame([], ordered)
    writer = empty.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of ``table`` with ``df``, which may read ``table`` itself.

    The new content is checkpointed to the shared checkpoint folder first, so
    the overwrite never reads the files it deletes and a failed write can be
    retried from the checkpoint.
    """
    staged = df.checkpoint(eager=True)
    if not table_exists(spark, table):
        staged.write.format("parquet").saveAsTable(table)
    else:
        staged.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``df`` for which ``predicate`` is not true (NULL keeps the row)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


BUCKET = "_bucket"


def key_bucket(key: str, buckets: int) -> Column:
    """Hash bucket of a key column, 0 .. buckets - 1."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def append_merge_schema(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` by column name, first adding columns it lacks.

    Creates the table when absent. Older rows read NULL in added columns.
    Returns the number of appended rows, counted while writing.
    """
    from pyspark.sql import Observation

    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if not table_exists(spark, table):
        observed.write.format("parquet").saveAsTable(table)
    else:
        existing = {f.name for f in spark.table(table).schema.fields}
        new = [f for f in df.schema.fields if f.name not in existing]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        target_cols = spark.table(table).columns
        aligned = observed.select(*[
            F.col(c) if c in df.columns else F.lit(None).cast(spark.table(table).schema[c].dataType).alias(c)
            for c in target_cols])
        aligned.write.insertInto(table)
    return int(obs.get["rows"])


def assert_same_columns(result: DataFrame, *inputs: DataFrame) -> None:
    """Fail when ``result``'s column names differ from any input's (order ignored)."""
    want = set(result.columns)
    for i, other in enumerate(inputs):
        have = set(other.columns)
        if have != want:
            raise ValueError(f"column mismatch with input {i}: missing {sorted(have - want)}, "
                             f"extra {sorted(want - have)}")


def add_surrogate_keys(df: DataFrame, order: Sequence[str], name: str, start: int = 0,
                       partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start + 1, start + 2, ...`` densely in ``order``.

    No single-partition window: rows are range-partitioned on ``order``,
    sorted within partitions and checkpointed, so partition contents are fixed;
    then each row gets its partition's offset (from per-partition counts, one
    small row per partition) plus its position inside the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    counts = dict(ranged.groupBy(F.spark_partition_id().alias("pid")).count().collect())
    parts = ranged.rdd.getNumPartitions()
    offsets, total = [], start
    for pid in range(parts):
        offsets.append(total)
        total += counts.get(pid, 0)
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return ranged.withColumn(name, offset + position + F.lit(1))


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Set SQL settings for the duration of a block, then restore the previous values."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for.

    Dynamic partition overwrite: other partitions are kept. ``df`` must not
    read ``table`` lazily (checkpoint it first), and an empty ``df`` changes
    nothing.
    """
    spark = df.sparkSession
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def matched_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column | None = None,
                 how: str = "inner") -> DataFrame:
    """``target`` joined with ``source`` on ``keys``, the sides named ``target`` and ``source``."""
    joined = target.alias("target").join(
        source.alias("source"), [F.col(f"target.{k}") == F.col(f"source.{k}") for k in keys], how)
    return joined if condition is None else joined.filter(condition)


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str], updates: dict[str, Column],
                   condition: Column | None = None) -> DataFrame:
    """``target`` with its rows that match ``source`` on ``keys`` updated.

    Only matched rows change, so target rows without a source row pass through
    and source rows without a target row are ignored. ``updates`` and
    ``condition`` refer to the two sides as ``target.<col>`` and
    ``source.<col>``; a matched row is updated when ``condition`` is true (NULL
    counts as false). Raises ``ValueError`` when several source rows match one
    target row, instead of letting the join multiply it.
    """
    repeated = (source.groupBy(*keys).count().filter(F.col("count") > 1)
                .join(target.select(*keys).distinct(), list(keys), "left_semi"))
    if not repeated.isEmpty():
        raise ValueError(f"several source rows match one target row on {list(keys)}")
    matched = matched_rows(target, source, keys, how="left")
    hit = F.col(f"source.{keys[0]}").isNotNull()
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    return matched.select(*[
        F.when(hit, updates[c]).otherwise(F.col(f"target.{c}")).alias(c) if c in updates else F.col(f"target.{c}")
        for c in target.columns])
