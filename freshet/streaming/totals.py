"""All-time totals per key kept by a streaming aggregation.

Spark keeps the running totals in its state store, in the query's checkpoint. Every batch
brings the totals of all keys, and ``foreachBatch`` replaces the table with them. So a batch
whose write failed loses nothing: its replay stores every total again. State and table
grow with the number of keys, not with the number of rows received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.stored import StoredTable
from freshet.operators.tables import create_table_like, overwrite_partitions
from freshet.streaming.runner import run_available


class RunningTotals:
    """Totals of ``aggs`` per ``keys`` over everything a stream delivers."""

    def __init__(self, spark: SparkSession, table: str, checkpoint: str, keys: Sequence[str]):
        self.spark, self.table, self.checkpoint = spark, table, checkpoint
        self.keys = list(keys)
        self.stored = StoredTable(spark, table)

    def store(self, totals: DataFrame, batch_id: int) -> None:
        create_table_like(self.spark, self.table, totals.schema)
        self.stored.replace(totals)

    def run(self, stream: DataFrame, aggs: Sequence[Column]) -> None:
        totals = stream.groupBy(*self.keys).agg(*aggs)
        run_available(totals, self.checkpoint, self.store, output_mode="complete")

    def read(self) -> DataFrame:
        return self.stored.read()


class CorrectedTotals:
    """Totals per group in which every ``key`` counts once, with its latest row.

    A later row for a key takes back what the key's earlier row had added, also from another
    group. Each batch looks up the rows its keys counted with before, stores the new ones with
    them under its own number, and stores what changes per group. Totals are the sums of
    these changes. A batch reads only what earlier batches stored and overwrites only its
    own part, so replays and restarts change nothing, and rows may arrive in any order.

    ``order`` lists the columns that decide which row of a key is the latest; rows equal in
    all of them must be copies.
    """

    def __init__(self, spark: SparkSession, database: str, checkpoint: str, key: str, order: Sequence[str],
                 group: str, value: str):
        self.spark, self.checkpoint = spark, checkpoint
        self.key, self.order, self.group, self.value = key, list(order), group, value
        self.counted, self.changes = f"{database}.counted", f"{database}.changes"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("_batch")
        latest = F.max(F.struct(*dict.fromkeys([*self.order, self.group, self.value])))
        rows = batch.groupBy(self.key).agg(latest.alias("now")).checkpoint(eager=True)
        create_table_like(self.spark, self.counted, rows.select("*", F.col("now").alias("before"), number).schema, ["_batch"])
        known = (self.spark.table(self.counted).filter(F.col("_batch") < batch_id)
                 .join(rows.select(self.key), self.key, "left_semi").groupBy(self.key).agg(F.max("now").alias("before")))
        changed = (rows.join(known, self.key, "left").filter("before IS NULL OR now > before")
                   .select(self.key, "now", "before", number).checkpoint(eager=True))
        overwrite_partitions(changed, self.counted)
        step = lambda sign, row: F.struct(F.lit(sign).alias("sign"), F.col(row).alias("row"))
        steps = changed.select(F.explode(F.array(step(1, "now"), step(-1, "before"))).alias("s")).filter("s.row IS NOT NULL")
        sign, value = F.col("s.sign"), F.col(f"s.row.{self.value}")
        changes = steps.groupBy(F.col(f"s.row.{self.group}").alias(self.group)).agg(
            F.sum(value * sign).alias("total"), F.sum(sign).alias("keys"),
            F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias("valued")).select("*", number)
        create_table_like(self.spark, self.changes, changes.schema, ["_batch"])
        overwrite_partitions(changes, self.changes)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.checkpoint, self.apply_batch)

    def read(self) -> DataFrame:
        """``group``, ``total`` (NULL without any value) and ``keys`` of every group that has keys."""
        sums = self.spark.table(self.changes).groupBy(self.group).agg(
            F.sum("total").alias("total"), F.sum("keys").alias("keys"), F.sum("valued").alias("valued"))
        return sums.filter("keys > 0").select(self.group, F.when(F.col("valued") > 0, F.col("total")).alias("total"), "keys")
