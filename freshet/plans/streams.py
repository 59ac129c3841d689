"""Streaming sales jobs: the three stages as streaming tables, the fan-in of
the two branded feeds, and all-time totals over the fan-in target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.operators.sales import TIE_BREAK, cast_revenue, uplift_revenue, uplifted
from freshet.plans.sales import SALES_LATEST_UPSERT_SQL, refresh_sales_stages
from freshet.session import new_database, run_dir
from freshet.sources.tables import read_table, stream_table
from freshet.streaming.fan_in import FanInTarget
from freshet.streaming.runner import append_available
from freshet.streaming.totals import CorrectedTotals, RunningTotals

SALES = "shop_sales"
BRANDED_FEEDS = ["alder", "birch"]
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def _double_revenue(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.DoubleType()) if f.name == "revenue" else f for f in schema])


class SalesStreamingTables:
    """Stage one (revenue DOUBLE) and stage two (uplifted) as append-only
    streaming tables, and all-time uplifted revenue per store.

    Each stage is a file sink with its own checkpoint, read by the next stage
    as a stream through its commit log, so every source row reaches each stage
    once however runs are split, stopped or replayed.
    """

    def __init__(self, spark: SparkSession, root: str, source_schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = _double_revenue(source_schema)
        self.source_path = f"{self.root}/sales_source"
        self.enriched_path = f"{self.root}/sales_enriched"
        self.totals = RunningTotals(spark, f"{new_database(spark, 'sales_stream')}.sales_curated",
                                    f"{self.root}/_checkpoints/sales_curated", ["store_id"])

    def _read(self, path: str) -> DataFrame:
        return self.spark.readStream.schema(self.schema).options(**STREAM_OPTIONS).parquet(path)

    def run(self, sales_stream: DataFrame) -> None:
        append_available(cast_revenue(sales_stream), self.source_path, f"{self.root}/_checkpoints/sales_source")
        append_available(uplift_revenue(self._read(self.source_path)), self.enriched_path,
                         f"{self.root}/_checkpoints/sales_enriched")
        self.totals.run(self._read(self.enriched_path), [F.sum("revenue").alias("revenue_per_store")])

    def stage(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(getattr(self, f"{name}_path"))


def sales_stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time uplifted revenue per store from the sales stream (run twice:
    the second run finds nothing new and changes nothing)."""
    tables = SalesStreamingTables(spark, run_dir(spark, "sales_stream"), read_table(spark, source_dir, SALES).schema)
    for _ in range(2):
        tables.run(stream_table(spark, source_dir, SALES, **STREAM_OPTIONS))
    return tables.totals.read().select("store_id", "revenue_per_store")


def branded_fan_in(spark: SparkSession, source_dir: str, root: str) -> FanInTarget:
    """Create the fan-in target, then run one named flow per branded feed."""
    target = FanInTarget(spark, root, read_table(spark, source_dir, SALES).schema, BRANDED_FEEDS)
    target.create()
    for feed in BRANDED_FEEDS:
        stream = stream_table(spark, source_dir, SALES, **STREAM_OPTIONS).filter(F.col("feed") == feed)
        target.run_flow(feed, stream)
    return target


def branded_feeds_fan_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both branded feeds appended to one target; flows are run twice, and the
    restart adds nothing."""
    root = run_dir(spark, "branded_fan_in")
    branded_fan_in(spark, source_dir, root)
    return branded_fan_in(spark, source_dir, root).read()


BRANDED_FEEDS_FAN_IN_SQL = "SELECT * FROM shop_sales WHERE feed IN ('alder', 'birch')"


def fan_in_feed_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time uplifted revenue and rows per feed and store over the fan-in target as a stream."""
    root = run_dir(spark, "fan_in_totals")
    target = branded_fan_in(spark, source_dir, f"{root}/target")
    totals = RunningTotals(spark, f"{new_database(spark, 'fan_in_totals')}.feed_store_totals",
                           f"{root}/_checkpoints/totals", ["feed", "store_id"])
    aggs = [F.sum(uplifted(F.col("revenue"))).alias("revenue_uplifted"), F.count(F.lit(1)).alias("sale_rows")]
    for _ in range(2):
        totals.run(target.read_stream(), aggs)
    return totals.read().select("feed", "store_id", "revenue_uplifted", "sale_rows")


FAN_IN_FEED_TOTALS_STREAM_SQL = """
SELECT feed, store_id, SUM(CAST(revenue AS DOUBLE) * 1.25) AS revenue_uplifted, COUNT(*) AS sale_rows
FROM shop_sales WHERE feed IN ('alder', 'birch') GROUP BY feed, store_id
"""


def store_revenue_corrected_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uplifted revenue per store, each sale counted once with its latest delivered values."""
    job = "store_revenue_corrected"
    totals = CorrectedTotals(spark, new_database(spark, job), f"{run_dir(spark, job)}/checkpoint", "sale_id",
                             ["loaded_at", *TIE_BREAK], "store_id", "revenue")
    for _ in range(2):
        totals.run(stream_table(spark, source_dir, SALES, **STREAM_OPTIONS))
    return totals.read().select("store_id", uplifted(F.col("total")).alias("revenue_per_store"),
                                F.col("keys").alias("sales"))


STORE_REVENUE_CORRECTED_STREAM_SQL = f"""
SELECT store_id, SUM(CAST(revenue AS DOUBLE) * 1.25) AS revenue_per_store, COUNT(*) AS sales
FROM ({SALES_LATEST_UPSERT_SQL}) latest GROUP BY store_id
"""


def stage_profile(pipeline: str, stage: str, df: DataFrame, revenue: str) -> DataFrame:
    """Rows and revenue total per store of one stored stage (NULL store_id is its own group)."""
    return (df.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("stage_rows"), F.sum(revenue).alias("revenue_total"))
            .select(F.lit(pipeline).alias("pipeline"), F.lit(stage).alias("stage"), "store_id",
                    "stage_rows", "revenue_total"))


def sales_stage_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pipeline (batch, stream), stage and store: stored rows and revenue.

    Runs the batch refresh and the streaming stages (the stream twice, so the
    restart is part of what is checked) over the same source, then profiles
    each of the six stored stages. Matching rows between the two pipelines show
    that the streaming stages hold exactly the rows the batch stages do. Each
    profile is a per-store aggregate that combines before its shuffle.
    """
    sales = read_table(spark, source_dir, SALES)
    batch_dir = run_dir(spark, "stage_reconciliation_batch")
    curated = refresh_sales_stages(sales, batch_dir)
    tables = SalesStreamingTables(spark, run_dir(spark, "stage_reconciliation_stream"), sales.schema)
    for _ in range(2):
        tables.run(stream_table(spark, source_dir, SALES, **STREAM_OPTIONS))
    profiles = [
        stage_profile("batch", "source", spark.read.parquet(f"{batch_dir}/sales_source"), "revenue"),
        stage_profile("batch", "enriched", spark.read.parquet(f"{batch_dir}/sales_enriched"), "revenue"),
        stage_profile("batch", "curated", curated, "revenue_per_store"),
        stage_profile("stream", "source", tables.stage("source"), "revenue"),
        stage_profile("stream", "enriched", tables.stage("enriched"), "revenue"),
        stage_profile("stream", "curated", tables.totals.read(), "revenue_per_store"),
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


SALES_STAGE_RECONCILIATION_SQL = """
WITH per_store AS (
  SELECT store_id, count(*) AS n, sum(CAST(revenue AS DOUBLE)) AS source_revenue,
         sum(CAST(revenue AS DOUBLE) * 1.25) AS enriched_revenue
  FROM shop_sales GROUP BY store_id),
stages AS (
  SELECT 'source' AS stage, store_id, n AS stage_rows, source_revenue AS revenue_total FROM per_store
  UNION ALL SELECT 'enriched', store_id, n, enriched_revenue FROM per_store
  UNION ALL SELECT 'curated', store_id, 1, enriched_revenue FROM per_store)
SELECT 'batch' AS pipeline, stage, store_id, CAST(stage_rows AS BIGINT) AS stage_rows, revenue_total FROM stages
UNION ALL
SELECT 'stream', stage, store_id, CAST(stage_rows AS BIGINT), revenue_total FROM stages
"""
