"""Reports on the monthly finance runs: drift from the ledger, the bridge from one run to
the next, the channel hierarchy, and what a repaired extract changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.periods import shift_period
from freshet.operators.finance import DIMENSIONS, METRICS, RATE, RUN, ledger_metrics, usd_rate
from freshet.plans.finance import STAR_CTE, metrics_usd, read_star, run_all_months

MONEY = "decimal(38,2)"


def per_metric(df: DataFrame, keys: list[str], values: dict[str, str], kind: str) -> DataFrame:
    """One row per row of ``df`` and metric; ``values`` maps output columns to name patterns."""
    rows = [F.struct(F.lit(m).alias("metric"), *[F.col(pattern.format(m)).cast(kind).alias(name)
                                                 for name, pattern in values.items()]) for m in METRICS]
    return df.select(*keys, F.explode(F.array(*rows)).alias("_row")).select(*keys, "_row.*")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def compare_totals(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and metric, the rows and total of two tables; 0 where one has none."""
    sides = old.select(*keys, *METRICS, F.lit(False).alias("_new")).unionByName(
        new.select(*keys, *METRICS, F.lit(True).alias("_new")))
    side = {"old": ~F.col("_new"), "new": F.col("_new")}
    totals = sides.groupBy(*keys).agg(
        *[F.count_if(on).alias(f"{name}_rows") for name, on in side.items()],
        *[_total(F.when(on, F.col(m))).alias(f"{m}_{name}") for m in METRICS for name, on in side.items()])
    counts = ["old_rows", "new_rows"]
    return per_metric(totals, [*keys, *counts], {"old_total": "{}_old", "new_total": "{}_new"}, MONEY)


def finance_snapshot_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the stored snapshots are from the ledger, per run, currency, month and metric.

    Reconciliation carries earlier rows forward, so stored totals may exceed the ledger's.
    """
    snapshots = run_all_months(spark, source_dir, "snapshot_drift")
    ledger = ledger_metrics(read_star(spark, source_dir)).filter(F.col(RUN).isin(snapshots.periods()))
    keys = [RUN, "CurrencyISOCode", "FiscalPeriodId"]
    compared = compare_totals(snapshots.read(), ledger, keys)
    return compared.select(*keys, "metric", F.col("old_total").alias("stored_total"),
                           F.col("new_total").alias("ledger_total"),
                           (F.col("old_total") - F.col("new_total")).cast(MONEY).alias("difference"))


def run_bridge(metrics: DataFrame, rates: DataFrame, periods: DataFrame) -> DataFrame:
    """What turned each run's totals into the next run's, per currency, month and metric.

    ``periods`` lists the runs (``RunPeriodFiscal``). Every line counts once as current in
    its own run and once as previous in the next, so one aggregate lines up both runs.
    """
    lines = [d for d in DIMENSIONS if d != "LedgerTypeName"]
    both = periods.join(periods.select(shift_period(F.col(RUN), 1).alias(RUN)), RUN)  # one row per run
    sides = metrics.withColumn("_now", F.lit(True)).unionByName(
        metrics.withColumn(RUN, shift_period(F.col(RUN), 1)).withColumn("_now", F.lit(False)))
    now, actual = F.col("_now"), F.col("LedgerTypeName") == "Actual"
    paired = sides.join(F.broadcast(both), RUN, "left_semi").groupBy(RUN, *lines).agg(
        F.bool_or(now).alias("_in_new"), F.bool_or(~now).alias("_in_old"),
        (F.bool_or(now & actual) & ~F.bool_or(~now & actual)).alias("_closed"),
        *[_total(F.when(now, F.col(m))).alias(f"{m}_new") for m in METRICS],
        *[_total(F.when(~now, F.col(m))).alias(f"{m}_old") for m in METRICS])
    kept = F.col("_in_new") & F.col("_in_old")
    parts = []
    for m in METRICS:
        new, old = F.col(f"{m}_new"), F.col(f"{m}_old")
        parts += [_total(old).alias(f"{m}_previous"), _total(new).alias(f"{m}_current"),
                  _total(F.when(~F.col("_in_old"), new)).alias(f"{m}_added"),
                  _total(F.when(~F.col("_in_new"), -old)).alias(f"{m}_lost"),
                  _total(F.when(kept & F.col("_closed"), new - old)).alias(f"{m}_actual"),
                  _total(F.when(kept & ~F.col("_closed"), new - old)).alias(f"{m}_revised")]
    keys = [RUN, "CurrencyISOCode", "FiscalPeriodId"]
    names = {"previous_total": "{}_previous", "new_lines": "{}_added", "lost_lines": "{}_lost",
             "became_actual": "{}_actual", "revised": "{}_revised", "current_total": "{}_current"}
    totals = per_metric(paired.groupBy(*keys).agg(*parts), keys, names, MONEY)
    known = usd_rate(rates).select(RUN, "CurrencyISOCode", F.when(F.col("_stored_rate") != 0, F.col("_stored_rate"))
                                   .cast("double").alias("_rate"))
    before = known.select(shift_period(F.col(RUN), 1).alias(RUN), "CurrencyISOCode", F.col("_rate").alias("_old_rate"))
    rate = lambda name: F.when(F.col("CurrencyISOCode") == "USD", F.lit(1.0)).otherwise(F.col(name))
    amount = F.col("current_total").cast("double")
    return (totals.join(known, [RUN, "CurrencyISOCode"], "left").join(before, [RUN, "CurrencyISOCode"], "left")
            .select(*keys, "metric", *names, (amount / rate("_rate") - amount / rate("_old_rate")).alias("rate_effect_usd")))


def finance_run_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bridge between every two neighbouring runs of the ledger."""
    star = read_star(spark, source_dir)
    runs = star.ledger_entries.select(F.col("extract_period").alias(RUN)).distinct()
    return run_bridge(ledger_metrics(star), star.budget_rates, runs)


_LINE_SQL = ", ".join(d for d in DIMENSIONS if d != "LedgerTypeName")
_ONE_METRIC_SQL = " UNION ALL ".join(
    f"SELECT r, CurrencyISOCode, FiscalPeriodId, '{m}' AS metric, in_new, in_old, closed, {m}_new AS n, {m}_old AS o FROM paired"
    for m in METRICS)
_RATE_SQL = f"""(SELECT extract_period AS p, TargetCurrencyKey AS c, CAST(nullif({RATE}, 0) AS DOUBLE) AS rate
  FROM budget_rates WHERE TargetCurrencyKey <> 'USD'
  UNION ALL SELECT DISTINCT extract_period, 'USD', 1.0 FROM ledger_entries)"""
FINANCE_RUN_BRIDGE_SQL = f"""
WITH {STAR_CTE},
runs AS (SELECT DISTINCT extract_period AS p FROM ledger_entries),
steps AS (SELECT b.p AS r, a.p FROM runs a JOIN runs b ON b.p = a.p + CASE WHEN a.p % 100 = 12 THEN 89 ELSE 1 END),
sides AS (
  SELECT s.r, TRUE AS now, m.* FROM metrics m JOIN steps s ON s.r = m.RunPeriodFiscal
  UNION ALL SELECT s.r, FALSE, m.* FROM metrics m JOIN steps s ON s.p = m.RunPeriodFiscal),
paired AS (
  SELECT r, {_LINE_SQL}, bool_or(now) AS in_new, bool_or(NOT now) AS in_old,
         bool_or(now AND LedgerTypeName = 'Actual') AND NOT bool_or(NOT now AND LedgerTypeName = 'Actual') AS closed,
         {", ".join(f"coalesce(sum({m}) FILTER (WHERE {w}), 0) AS {m}_{n}" for m in METRICS
                    for n, w in (("new", "now"), ("old", "NOT now")))}
  FROM sides GROUP BY ALL),
totals AS (
  SELECT r, CurrencyISOCode, FiscalPeriodId, metric, sum(o) AS previous_total,
         coalesce(sum(n) FILTER (WHERE NOT in_old), 0) AS new_lines,
         coalesce(-sum(o) FILTER (WHERE NOT in_new), 0) AS lost_lines,
         coalesce(sum(n - o) FILTER (WHERE in_new AND in_old AND closed), 0) AS became_actual,
         coalesce(sum(n - o) FILTER (WHERE in_new AND in_old AND NOT closed), 0) AS revised, sum(n) AS current_total
  FROM ({_ONE_METRIC_SQL}) t GROUP BY ALL)
SELECT t.r AS RunPeriodFiscal, CurrencyISOCode, FiscalPeriodId, metric, previous_total, new_lines, lost_lines,
       became_actual, revised, current_total,
       CAST(current_total AS DOUBLE) / a.rate - CAST(current_total AS DOUBLE) / b.rate AS rate_effect_usd
FROM totals t JOIN steps s ON s.r = t.r
LEFT JOIN {_RATE_SQL} a ON a.p = t.r AND a.c = CurrencyISOCode
LEFT JOIN {_RATE_SQL} b ON b.p = s.p AND b.c = CurrencyISOCode
"""

PATH = ["OrgChannel", "OrgSubChannel", "PlanningAccount"]
#: Sums of USD values are made in this type, so they do not depend on the order of rows.
EXACT = "decimal(38,10)"


def channel_report(usd: DataFrame) -> DataFrame:
    """USD per month, year to date and a year ago for every node of the channel hierarchy.

    The lines are summed once per account and month; only these sums are repeated per level.
    """
    node, month = [RUN, "level", *PATH], ["FinancialYearName", "FiscalPeriodId"]
    accounts = usd.groupBy(RUN, *PATH, *month).agg(*[F.sum(F.col(f"{m}_USD").cast(EXACT)).alias(m) for m in METRICS])
    levels = F.array(*[F.struct(F.lit(k).alias("level"), *[(F.col(c) if i < k else F.lit(None).cast("string")).alias(c)
                                                          for i, c in enumerate(PATH)]) for k in range(len(PATH) + 1)])
    months = (accounts.select(RUN, *month, *METRICS, F.explode(levels).alias("_node"))
              .select(RUN, "_node.*", *month, *METRICS).groupBy(*node, *month).agg(*[F.sum(m).alias(m) for m in METRICS]))
    by_month = Window.partitionBy(*node).orderBy("FiscalPeriodId")
    year = Window.partitionBy(*node, "FinancialYearName").orderBy("FiscalPeriodId")
    windows = {"ytd": year.rangeBetween(Window.unboundedPreceding, 0), "ago": by_month.rangeBetween(-100, -100)}
    summed = months.select("*", *[F.sum(m).over(w).alias(f"{m}_{name}") for m in METRICS for name, w in windows.items()])
    return per_metric(summed, [*node, *month], {"month_usd": "{}", "ytd_usd": "{}_ytd", "year_ago_usd": "{}_ago"}, "double")


def finance_channel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel report of every monthly run."""
    return channel_report(metrics_usd(read_star(spark, source_dir)))


_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT RunPeriodFiscal, {k} AS level, "
    + ", ".join(f"{c if i < k else 'CAST(NULL AS VARCHAR)'} AS {c}" for i, c in enumerate(PATH))
    + f", FinancialYearName, FiscalPeriodId, '{m}' AS metric, CAST({m}_USD AS DECIMAL(38,10)) AS v FROM usd"
    for k in range(len(PATH) + 1) for m in METRICS)
_NODE_SQL = f"RunPeriodFiscal, level, {', '.join(PATH)}, metric"
FINANCE_CHANNEL_REPORT_SQL = f"""
WITH {STAR_CTE},
months AS (SELECT * EXCLUDE (v), sum(v) AS v FROM ({_LEVELS_SQL}) t GROUP BY ALL)
SELECT RunPeriodFiscal, level, {", ".join(PATH)}, FinancialYearName, FiscalPeriodId, metric, CAST(v AS DOUBLE) AS month_usd,
       CAST(sum(v) OVER (PARTITION BY {_NODE_SQL}, FinancialYearName ORDER BY FiscalPeriodId) AS DOUBLE) AS ytd_usd,
       CAST(sum(v) OVER (PARTITION BY {_NODE_SQL} ORDER BY FiscalPeriodId
                         RANGE BETWEEN 100 PRECEDING AND 100 PRECEDING) AS DOUBLE) AS year_ago_usd
FROM months
"""


def finance_backfill_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored rows and totals per run, currency and metric before and after a repair."""
    keys = [RUN, "CurrencyISOCode"]
    return compare_totals(before, after, keys).select(
        *keys, "metric", F.col("old_rows").alias("rows_before"), F.col("new_rows").alias("rows_after"),
        F.col("old_total").alias("total_before"), F.col("new_total").alias("total_after"))
