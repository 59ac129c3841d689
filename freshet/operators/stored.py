"""Stored Parquet tables whose rows can be updated and deleted.

A change rewrites only the partitions that hold a changed row. It is first written in full
to the work root and noted beside the table; then the partitions are replaced and the note
is cleared. Whoever opens the table next finishes a replacement that was interrupted, so a
stopped job never leaves a partition lost or half of a change in place. There must be
one writer at a time. Rows written to the work root are emptied out once they are in place;
those of an interrupted job stay there until the work root is cleaned.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshet.operators.tables import (BUCKET, create_table_like, key_bucket, matched_rows, session_conf, table_exists,
                                      update_matched)
from freshet.session import run_dir

_NOTE = "staged string, emptied string"


class StoredTable:
    """A Parquet table of the catalog, changed partition by partition."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self._settled = False

    @cached_property
    def partition_by(self) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.table) if c.isPartition]

    @cached_property
    def location(self) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").filter("col_name = 'Location'")
        return described.first()["data_type"].rstrip("/")

    @cached_property
    def columns(self) -> list[str]:
        """Columns in stored order, partition columns last."""
        return self._rows().columns

    def exists(self) -> bool:
        return table_exists(self.spark, self.table)

    def _rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def _overwrite(self, rows: DataFrame) -> None:
        with session_conf(self.spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
            rows.write.insertInto(self.table, overwrite=True)

    def _drop(self, partition: dict) -> None:
        spec = ", ".join(f"`{c}` = " + ("null" if v is None else f"'{v}'") for c, v in partition.items())
        self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION ({spec})")

    def read(self) -> DataFrame:
        """All rows, after finishing whatever an interrupted job left."""
        self.recover()
        return self._rows()

    def replace(self, rows: DataFrame, partitions: Sequence[tuple] = ()) -> dict[tuple, int]:
        """Replace every partition that ``rows`` has rows for.

        ``rows`` may come from this table. Of ``partitions`` (values of the partition
        columns), those without rows are dropped; the number of rows of the others is
        returned. Without partition columns the whole table is replaced.
        """
        self.recover()
        staged = run_dir(self.spark, "replacement")
        rows.select(*self.columns).write.parquet(staged)
        written = self.spark.read.parquet(staged)
        sizes = written.groupBy(*self.partition_by).count().collect() if partitions else []
        filled = {tuple(r)[:-1]: r[-1] for r in sizes}
        emptied = [dict(zip(self.partition_by, map(_text, p))) for p in partitions if p not in filled]
        self._note(staged, emptied)
        self._publish(written, emptied)
        self.spark.range(0).write.mode("overwrite").parquet(staged)  # leaves no second copy of the rows
        return filled

    def add(self, rows: DataFrame) -> int:
        """Store ``rows``, whose partitions must all be new; returns how many.

        ``rows`` may come from this table. They are written once, straight into place: no
        stored row can get lost, and the catalog lists the partitions only when they are
        complete. A job that was stopped before is simply run again.
        """
        self.recover()
        added = Observation()
        self._overwrite(rows.select(*self.columns).observe(added, F.count(F.lit(1)).alias("rows")))
        return int(added.get["rows"])

    def recover(self) -> None:
        """Finish a replacement that was noted but not cleared."""
        if self._settled or not self.exists():
            return
        try:
            note = self.spark.read.schema(_NOTE).json(f"{self.location}_replacement").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            note = None
        if note is not None and note.staged:
            self._publish(self.spark.read.parquet(note.staged), json.loads(note.emptied))
        self._settled = True

    def _publish(self, staged: DataFrame, emptied: list[dict]) -> None:
        self._settled = False
        self._overwrite(staged)
        for partition in emptied:
            self._drop(partition)
        self._note("", [])
        self._settled = True

    def _note(self, staged: str, emptied: list[dict]) -> None:
        note = self.spark.range(0, 1, 1, 1).select(F.lit(staged).alias("staged"), F.lit(json.dumps(emptied)).alias("emptied"))
        note.write.mode("overwrite").json(f"{self.location}_replacement")

    def _within(self, partitions: Sequence[Sequence]) -> DataFrame:
        """The rows of some partitions; others are not read."""
        same = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(self.partition_by, p)]) for p in partitions]
        return self._rows().filter(reduce(or_, same)) if self.partition_by else self._rows()

    def _partitions_of(self, rows: DataFrame) -> tuple[list[tuple], int]:
        """Partitions that ``rows`` lie in, and their number."""
        counts = [tuple(r) for r in rows.groupBy(*self.partition_by).count().collect()]
        return [c[:-1] for c in counts if c[-1]], sum(c[-1] for c in counts)

    def update(self, source: DataFrame, keys: Sequence[str], updates: dict[str, Column],
               condition: Column | None = None) -> int:
        """Update the rows that match ``source`` as :func:`update_matched` does; returns how many.

        No row is added or removed, and partitions without such a row keep their files.
        """
        partitions, changed = self._partitions_of(
            matched_rows(self.read(), source, keys, condition).select("target.*"))
        if changed:
            self.replace(update_matched(self._within(partitions), source, keys, updates, condition))
        return changed

    def delete(self, condition: Column, source: DataFrame | None = None, keys: Sequence[str] = ()) -> int:
        """Delete the rows for which ``condition`` is true; returns how many.

        With ``source``, only rows whose ``keys`` occur in it are deleted. Rows with a null
        condition or key stay, equal rows stay as often as they were, and partitions without
        a deleted row keep their files.
        """
        found = source.select(*keys).distinct().withColumn("_found", F.lit(True)) if source is not None else None

        def marked(rows: DataFrame) -> DataFrame:
            joined = rows if found is None else rows.join(found, list(keys), "left")
            doomed = condition if found is None else condition & F.col("_found")
            return joined.select(*rows.columns, F.coalesce(doomed, F.lit(False)).alias("_doomed"))

        partitions, deleted = self._partitions_of(marked(self.read()).filter("_doomed"))
        if deleted:
            self.replace(marked(self._within(partitions)).filter("NOT _doomed"), partitions)
        return deleted


class StoredFolder(StoredTable):
    """The same for a Parquet folder without a catalog entry. Its partitions never become empty."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], partition_by: Sequence[str]):
        super().__init__(spark, path)
        self.location, self.columns, self.partition_by = path.rstrip("/"), list(columns), list(partition_by)

    def exists(self) -> bool:
        try:
            return bool(self._rows().schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.location)

    def _overwrite(self, rows: DataFrame) -> None:
        with session_conf(self.spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
            rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.location)


def _text(value) -> str | None:
    return None if value is None else str(value)


def upsert_latest(spark: SparkSession, table: str, increment: DataFrame, key: str,
                  order: Sequence[str], buckets: int = 64) -> DataFrame:
    """Keyed upsert: each ``key`` keeps the row that is greatest by ``order``.

    Matched keys take the increment's row when it is greater, new keys are
    inserted. The table is partitioned by a hash bucket of ``key``; only the
    buckets the increment touches are read and replaced, so a small
    increment rewrites a small part of a large table. Because the result is a
    maximum, applying an increment twice (a replay) changes nothing and
    increments may arrive in any order.
    """
    cols = increment.columns
    rest = [c for c in cols if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    staged = increment.withColumn(BUCKET, key_bucket(key, buckets)).checkpoint(eager=True)
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
    create_table_like(spark, table, staged.schema, partition_by=[BUCKET])
    stored = StoredTable(spark, table)
    if touched:
        current = stored.read().filter(F.col(BUCKET).isin(touched)).select(*cols, BUCKET)
        stored.replace(current.unionByName(staged).groupBy(BUCKET, key).agg(F.max(packed).alias("_row"))
                       .select(key, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest], BUCKET))
    return stored.read().drop(BUCKET)
