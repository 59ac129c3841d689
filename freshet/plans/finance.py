"""Finance jobs over the monthly ledger star: metrics, USD conversion,
reconciliation, the period-partitioned snapshot table, and audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.periods import date_to_period, period_label, period_to_date, shift_period
from freshet.operators.finance import (DIMENSIONS, METRIC_CODES, METRICS, RATE, RECONCILE_KEYS, RUN,
                                       SNAPSHOT_COLUMNS, USD_METRICS, LedgerStar, SnapshotTable, apply_retention,
                                       convert_to_usd, drop_stale_forecasts, ledger_metrics, load_period,
                                       monthly_run, reconcile, restate_rates, usd_rate)
from freshet.session import new_database, run_dir
from freshet.sources.tables import read_table

RECONCILE_PERIOD = 202603
RATE_SPLIT_PERIOD = 202507
RETENTION_MONTHS = 13


def read_star(spark: SparkSession, source_dir: str) -> LedgerStar:
    return LedgerStar({t: read_table(spark, source_dir, t) for t in LedgerStar.TABLES})


def run_periods(star: LedgerStar) -> list[int]:
    """Extract periods in ascending order (one small value per month)."""
    return [r[0] for r in star.ledger_entries.select("extract_period").distinct().orderBy("extract_period").collect()]


def metrics_usd(star: LedgerStar) -> DataFrame:
    return convert_to_usd(ledger_metrics(star), star.budget_rates)


def stored_metrics_usd(spark: SparkSession, star: LedgerStar, job: str) -> DataFrame:
    """Converted metrics of every run, computed once and stored partitioned by
    run period, so each monthly load reads only its own partition."""
    path = f"{run_dir(spark, job)}/metrics_usd"
    metrics_usd(star).write.partitionBy(RUN).parquet(path)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def ledger_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven metrics by run period and twelve dimensions."""
    return ledger_metrics(read_star(spark, source_dir))


def ledger_metrics_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metrics with each run's budget rate and USD values."""
    return metrics_usd(read_star(spark, source_dir))


def ledger_reconcile_pair(spark: SparkSession, source_dir: str, period: int = RECONCILE_PERIOD) -> DataFrame:
    """Run ``period`` reconciled with the previous month's run."""
    usd = metrics_usd(read_star(spark, source_dir))
    previous = date_to_period(F.add_months(period_to_date(F.lit(period)), -1))
    return reconcile(usd.filter(F.col(RUN) == period), usd.filter(F.col(RUN) == previous), period)


def load_sequence(spark: SparkSession, source_dir: str, job: str = "period_load_sequence") -> SnapshotTable:
    """Load every run in order into a new snapshot table, then rerun a middle
    and the last period: the middle rerun is older than the latest period and
    is skipped, the last one replaces its own period. Prints each outcome."""
    star = read_star(spark, source_dir)
    usd = stored_metrics_usd(spark, star, job)
    periods = run_periods(star)
    snapshots = SnapshotTable(spark, f"{new_database(spark, job)}.snapshots")
    reruns = [p for p in (202510, *periods[-1:]) if p in periods]
    snapshots.create_like(usd.select(*SNAPSHOT_COLUMNS))
    for p in periods + reruns:
        outcome = load_period(snapshots, usd.filter(F.col(RUN) == p), p)
        print(f"period {p}: {outcome}")
    return snapshots


def period_load_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot table after loading every run, with a skipped and a replacing rerun."""
    return load_sequence(spark, source_dir).read().select(*SNAPSHOT_COLUMNS)


def finance_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load decision of the load sequence: order, period, outcome, rows written.

    Audits the monthly loads: a skipped older period writes nothing, a rerun
    of the latest period replaces it, and the row counts show what each run
    stored. The run ids recorded with them are left out here.
    """
    snapshots = load_sequence(spark, source_dir, "finance_run_log")
    return snapshots.runs().select("load_order", RUN, "outcome", "rows_written", "latest_before")


def period_retention(spark: SparkSession, source_dir: str, months: int = RETENTION_MONTHS) -> DataFrame:
    """The loaded snapshot table after retention, applied twice."""
    snapshots = load_sequence(spark, source_dir, "period_retention")
    apply_retention(snapshots, months)
    apply_retention(snapshots, months)
    return snapshots.read().select(*SNAPSHOT_COLUMNS)


def run_all_months(spark: SparkSession, source_dir: str, job: str, star: LedgerStar | None = None) -> SnapshotTable:
    """Run the monthly job for every extract in order against one new table."""
    star = star or read_star(spark, source_dir)
    usd = stored_metrics_usd(spark, star, job)
    snapshots = SnapshotTable(spark, f"{new_database(spark, job)}.snapshots")
    for p in run_periods(star):
        monthly_run(snapshots, usd.filter(F.col(RUN) == p), p, RETENTION_MONTHS, run_id=uuid.uuid4().hex)
    return snapshots


def finance_monthly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot table after the monthly job has run for every extract."""
    return run_all_months(spark, source_dir, "finance_monthly").read().select(*SNAPSHOT_COLUMNS)


def finance_constant_currency(spark: SparkSession, source_dir: str, period: int = RECONCILE_PERIOD) -> DataFrame:
    """All stored snapshots restated at the budget rates of one run.

    USD values of different runs then compare without exchange rate effects. Only
    runs that hold a row with another rate are rewritten.
    """
    snapshots = load_sequence(spark, source_dir, "constant_currency")
    restate_rates(snapshots, read_table(spark, source_dir, "budget_rates"), period)
    return snapshots.read().select(*SNAPSHOT_COLUMNS)


def finance_drop_stale_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly snapshots without forecasts of months that were closed by then.

    Reconciliation carries unpaired forecasts into later runs; once their month is closed,
    actuals have taken their place.
    """
    snapshots = run_all_months(spark, source_dir, "stale_forecasts")
    drop_stale_forecasts(snapshots, read_table(spark, source_dir, "fiscal_calendar"))
    return snapshots.read().select(*SNAPSHOT_COLUMNS)


def fiscal_period_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label, as-of month, previous period and retention cutoff per run period."""
    runs = read_table(spark, source_dir, "fiscal_calendar").select(F.col("extract_period").alias(RUN)).distinct()
    r = F.col(RUN)
    return runs.select(r, period_label(r).alias("run_label"), shift_period(r, -5).alias("as_of_month"),
                       shift_period(r, -1).alias("previous_period"),
                       shift_period(r, -RETENTION_MONTHS).alias("retention_cutoff"))


def currency_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies per run whose rate is missing, zero, or a stored USD rate not 1."""
    star = read_star(spark, source_dir)
    used = ledger_metrics(star).select(RUN, "CurrencyISOCode").distinct()
    j = used.join(usd_rate(star.budget_rates), [RUN, "CurrencyISOCode"], "left")
    usd = F.col("CurrencyISOCode") == "USD"
    stored = F.col("_stored_rate")
    issue = (F.when(usd, F.when(stored.isNotNull() & (stored != 1), "usd_override"))
             .when(stored.isNull(), "missing").when(stored == 0, "zero"))
    return (j.select(RUN, "CurrencyISOCode", issue.alias("issue"), stored.cast("decimal(18,6)").alias("stored_rate"))
            .filter(F.col("issue").isNotNull()))


ORPHAN_DIMENSIONS = [("ledger_type", "ledger_types", ["ledger_type_key"]),
                     ("profit_centre", "profit_centres", ["profit_centre_key"]),
                     ("product", "product_master", ["product_key"]),
                     ("customer", "ledger_customers", ["customer_key"]),
                     ("geography", "geographies", ["geography_key"]),
                     ("calendar", "fiscal_calendar", ["extract_period", "TheDate"])]


def ledger_orphan_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger lines per extract whose key finds no dimension row, per dimension.

    One scan of the ledger with a left join per dimension (keys only, each made
    distinct so a line is never multiplied), then one aggregate.
    """
    star = read_star(spark, source_dir)
    lines = star.ledger_entries.select("extract_period", "amount", "TheDate", "ledger_type_key",
                                       "profit_centre_key", "product_key", "customer_key", "geography_key")
    missing = []
    for name, table, keys in ORPHAN_DIMENSIONS:
        found = getattr(star, table).select(*keys).distinct().withColumn(f"_has_{name}", F.lit(True))
        lines = lines.join(found, keys, "left")
        missing.append(F.when(F.col(f"_has_{name}").isNull(), F.lit(name)))
    return (lines.select("extract_period", "amount", F.explode(F.array(*missing)).alias("dimension"))
            .filter(F.col("dimension").isNotNull())
            .groupBy("extract_period", "dimension")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")))


def budget_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate changes per currency between each period and the month before it."""
    rates = read_table(spark, source_dir, "budget_rates").select(
        "extract_period", "TargetCurrencyKey", RATE).dropDuplicates(["extract_period", "TargetCurrencyKey"])
    periods = rates.select("extract_period").distinct()
    # Pairs (R, P) where the previous month P of R also has rates.
    pairs = (periods.withColumn("_prev", shift_period(F.col("extract_period"), -1))
             .join(periods.select(F.col("extract_period").alias("_prev")), "_prev"))
    new = rates.join(pairs, "extract_period").select("extract_period", "_prev", "TargetCurrencyKey",
                                                     F.col(RATE).alias("new_rate"))
    old = rates.join(pairs.select(F.col("extract_period").alias("_next"), F.col("_prev").alias("extract_period")),
                     "extract_period").select(F.col("_next").alias("extract_period"), "TargetCurrencyKey",
                                              F.col(RATE).alias("old_rate"))
    j = new.drop("_prev").join(old, ["extract_period", "TargetCurrencyKey"], "full")
    return (j.filter(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
            .select("extract_period", "TargetCurrencyKey", "old_rate", "new_rate"))


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each earlier forecast of GSV against the final actual, per customer and month."""
    metrics = ledger_metrics(read_star(spark, source_dir))
    per_run = (metrics.groupBy("CustomerCode", "FiscalPeriodId", RUN, "LedgerTypeName")
               .agg(F.sum("GSV").cast("decimal(38,2)").alias("gsv")))
    actual = (per_run.filter(F.col("LedgerTypeName") == "Actual")
              .groupBy("CustomerCode", "FiscalPeriodId")
              .agg(F.max_by("gsv", RUN).alias("actual_gsv"), F.max(RUN).alias("_final")))
    forecasts = per_run.filter(F.col("LedgerTypeName") == "Forecast")
    j = forecasts.join(actual, ["CustomerCode", "FiscalPeriodId"]).filter(F.col(RUN) < F.col("_final"))
    return j.select("CustomerCode", "FiscalPeriodId", F.col(RUN).alias("forecast_run"),
                    F.col("gsv").alias("forecast_gsv"), "actual_gsv",
                    (F.col("gsv") - F.col("actual_gsv")).cast("decimal(38,2)").alias("error"))


def channel_customers_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per run and channel (HyperLogLog++)."""
    metrics = ledger_metrics(read_star(spark, source_dir))
    return metrics.groupBy(RUN, "OrgChannel").agg(
        F.approx_count_distinct("CustomerCode", rsd).alias("distinct_customers"))


def channel_gsv_usd_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD GSV and NIV per run, fiscal month and channel, with unconvertible rows."""
    usd = metrics_usd(read_star(spark, source_dir))
    rate = F.col(RATE)
    return (usd.groupBy(RUN, "FiscalPeriodId", "OrgChannel")
            .agg(F.sum("GSV_USD").alias("gsv_usd"), F.sum("NIV_USD").alias("niv_usd"),
                 F.count_if(rate.isNull() | (rate == 0)).alias("unconverted_rows")))


def reconcile_rate_split_audit(spark: SparkSession, source_dir: str, period: int = RATE_SPLIT_PERIOD) -> DataFrame:
    """Pairing combinations kept twice because their rate changed between runs."""
    merged = ledger_reconcile_pair(spark, source_dir, period)
    keys = [k for k in RECONCILE_KEYS if k != RATE]
    return (merged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(RATE).alias("rates"))
            .filter((F.col("row_count") > 1) & (F.col("rates") > 1)))


# --- The same results stated in SQL -------------------------------------------------

_DIMS_SQL = ", ".join(DIMENSIONS)
_METRICS_SQL = ",\n    ".join(
    f"CAST(coalesce(sum(CASE WHEN pnlcodedescription IN ({', '.join(repr(c) for c in codes)}) THEN amount END), 0)"
    f" AS DECIMAL(28,2)) AS {m}" for m, codes in METRIC_CODES.items())
_USD_SQL = ",\n    ".join(
    f"CASE WHEN {RATE} <> 0 THEN CAST({m} AS DOUBLE) / CAST({RATE} AS DOUBLE) END AS {m}_USD" for m in METRICS)
STAR_CTE = f"""
lines AS (
  SELECT e.extract_period AS RunPeriodFiscal, g.CurrencyISOCode, c.PartitionMonth, c.FiscalPeriodId,
         c.FinancialYearName, t.LedgerTypeName, p.ProfitCentreCode, p.ProfitCentreName, lc.CustomerCode,
         lc.CustomerName, lc.PlanningAccount, lc.OrgChannel, lc.OrgSubChannel, e.amount, e.pnlcodedescription
  FROM ledger_entries e
  JOIN ledger_types t ON t.ledger_type_key = e.ledger_type_key
  JOIN profit_centres p ON p.profit_centre_key = e.profit_centre_key
  JOIN product_master pm ON pm.product_key = e.product_key
  JOIN ledger_customers lc ON lc.customer_key = e.customer_key
  JOIN geographies g ON g.geography_key = e.geography_key
  JOIN fiscal_calendar c ON c.extract_period = e.extract_period AND c.TheDate = e.TheDate
  WHERE g.CurrencyISOCode IS NOT NULL AND g.CurrencyISOCode NOT IN ('Unknown', 'N/A')
    AND ((NOT c.PeriodClosed AND t.LedgerTypeName = 'Forecast') OR (c.PeriodClosed AND t.LedgerTypeName = 'Actual'))
    AND c.FiscalPeriodId >= 202501
    AND p.ProfitCentreCode IS NOT NULL AND p.ProfitCentreCode NOT LIKE '%ADJ%'),
metrics AS (
  SELECT RunPeriodFiscal, {_DIMS_SQL},
    {_METRICS_SQL}
  FROM lines GROUP BY ALL),
rated AS (
  SELECT m.*, CAST(CASE WHEN m.CurrencyISOCode = 'USD' THEN 1 ELSE r.{RATE} END AS DECIMAL(18,6)) AS {RATE}
  FROM metrics m LEFT JOIN budget_rates r
    ON r.extract_period = m.RunPeriodFiscal AND r.TargetCurrencyKey = m.CurrencyISOCode),
usd AS (
  SELECT *,
    {_USD_SQL}
  FROM rated)
"""

LEDGER_METRICS_SQL = f"WITH {STAR_CTE} SELECT * FROM metrics"
LEDGER_METRICS_USD_SQL = f"WITH {STAR_CTE} SELECT * FROM usd"
PERIOD_LOAD_SEQUENCE_SQL = LEDGER_METRICS_USD_SQL
_RESTATED_SQL = ", ".join(f"CASE WHEN n.rate IS NULL THEN {m}_USD WHEN n.rate <> 0 "
                          f"THEN CAST({m} AS DOUBLE) / CAST(n.rate AS DOUBLE) END AS {m}_USD" for m in METRICS)
FINANCE_CONSTANT_CURRENCY_SQL = f"""
WITH {STAR_CTE},
n AS (SELECT TargetCurrencyKey, {RATE} AS rate FROM budget_rates
      WHERE extract_period = {RECONCILE_PERIOD} AND TargetCurrencyKey <> 'USD')
SELECT RunPeriodFiscal, {_DIMS_SQL}, {", ".join(METRICS)},
       CAST(coalesce(n.rate, {RATE}) AS DECIMAL(18,6)) AS {RATE}, {_RESTATED_SQL}
FROM usd LEFT JOIN n ON n.TargetCurrencyKey = usd.CurrencyISOCode
"""
PERIOD_RETENTION_SQL = f"""
WITH {STAR_CTE}, latest AS (SELECT max(RunPeriodFiscal) AS p FROM usd)
SELECT usd.* FROM usd, latest
WHERE RunPeriodFiscal > CAST(strftime(make_date(latest.p // 100, latest.p % 100, 1)
                                      - INTERVAL {RETENTION_MONTHS} MONTH, '%Y%m') AS INTEGER)
"""


def _pick_sql(m: str) -> str:
    ia, ea = "coalesce(contains(lower(i.LedgerTypeName), 'actual'), false)", \
        "coalesce(contains(lower(e.LedgerTypeName), 'actual'), false)"
    if_, ef = "coalesce(contains(lower(i.LedgerTypeName), 'forecast'), false)", \
        "coalesce(contains(lower(e.LedgerTypeName), 'forecast'), false)"
    return (f"CASE WHEN {ia} AND {ea} THEN e.{m} WHEN {ia} AND {ef} THEN i.{m} WHEN {if_} AND {ef} THEN i.{m} "
            f"ELSE coalesce(i.{m}, e.{m}) END AS {m}")


def reconcile_select_sql(period: int, incoming: str, existing: str) -> str:
    """SELECT merging relation ``incoming`` (alias i) with ``existing`` (alias e)."""
    others = [c for c in SNAPSHOT_COLUMNS if c not in (RUN, *METRICS, *USD_METRICS)]
    picks = [_pick_sql(m) for m in (*METRICS, *USD_METRICS)]
    cols = {c: f"coalesce(i.{c}, e.{c}) AS {c}" for c in others}
    cols.update({m: p for m, p in zip((*METRICS, *USD_METRICS), picks)})
    select = ",\n  ".join([f"CAST({period} AS INTEGER) AS {RUN}"] + [cols[c] for c in SNAPSHOT_COLUMNS[1:]])
    on = " AND ".join(f"i.{k} = e.{k}" for k in RECONCILE_KEYS)
    return f"SELECT\n  {select}\nFROM {incoming} i\nFULL JOIN {existing} e ON {on}"


def _reconcile_sql(period: int) -> str:
    prev = period - 1 if period % 100 != 1 else period - 89
    return f"WITH {STAR_CTE}\n" + reconcile_select_sql(
        period, f"(SELECT * FROM usd WHERE RunPeriodFiscal = {period})",
        f"(SELECT * FROM usd WHERE RunPeriodFiscal = {prev})")


LEDGER_RECONCILE_PAIR_SQL = _reconcile_sql(RECONCILE_PERIOD)

_RATE_SPLIT_KEYS = ", ".join(k for k in RECONCILE_KEYS if k != RATE)
RECONCILE_RATE_SPLIT_AUDIT_SQL = f"""
SELECT {_RATE_SPLIT_KEYS}, count(*) AS row_count, count(DISTINCT {RATE}) AS rates
FROM ({_reconcile_sql(RATE_SPLIT_PERIOD)}) t
GROUP BY ALL HAVING count(*) > 1 AND count(DISTINCT {RATE}) > 1
"""

FISCAL_PERIOD_LABELS_SQL = """
WITH r AS (SELECT DISTINCT extract_period AS p, make_date(extract_period // 100, extract_period % 100, 1) AS d
           FROM fiscal_calendar)
SELECT p AS RunPeriodFiscal, 'F' || strftime(d, '%y') || '_P' || strftime(d, '%m') AS run_label,
       CAST(strftime(d - INTERVAL 5 MONTH, '%Y%m') AS INTEGER) AS as_of_month,
       CAST(strftime(d - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS previous_period,
       CAST(strftime(d - INTERVAL 13 MONTH, '%Y%m') AS INTEGER) AS retention_cutoff
FROM r
"""

CURRENCY_RATE_GAPS_SQL = f"""
WITH {STAR_CTE}, used AS (SELECT DISTINCT RunPeriodFiscal, CurrencyISOCode FROM metrics)
SELECT * FROM (
  SELECT u.RunPeriodFiscal, u.CurrencyISOCode,
         CASE WHEN u.CurrencyISOCode = 'USD' THEN
                CASE WHEN r.{RATE} IS NOT NULL AND r.{RATE} <> 1 THEN 'usd_override' END
              WHEN r.{RATE} IS NULL THEN 'missing' WHEN r.{RATE} = 0 THEN 'zero' END AS issue,
         CAST(r.{RATE} AS DECIMAL(18,6)) AS stored_rate
  FROM used u LEFT JOIN budget_rates r
    ON r.extract_period = u.RunPeriodFiscal AND r.TargetCurrencyKey = u.CurrencyISOCode) t
WHERE issue IS NOT NULL
"""

LEDGER_ORPHAN_ENTRIES_SQL = """
WITH flags AS (
  SELECT e.extract_period, e.amount, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_types d WHERE d.ledger_type_key = e.ledger_type_key)
         THEN 'ledger_type' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM profit_centres d WHERE d.profit_centre_key = e.profit_centre_key)
         THEN 'profit_centre' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM product_master d WHERE d.product_key = e.product_key) THEN 'product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_customers d WHERE d.customer_key = e.customer_key)
         THEN 'customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM geographies d WHERE d.geography_key = e.geography_key)
         THEN 'geography' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fiscal_calendar d
                          WHERE d.extract_period = e.extract_period AND d.TheDate = e.TheDate)
         THEN 'calendar' END]) AS dimension
  FROM ledger_entries e)
SELECT extract_period, dimension, count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM flags WHERE dimension IS NOT NULL GROUP BY extract_period, dimension
"""

BUDGET_RATE_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT extract_period, TargetCurrencyKey, {RATE} FROM budget_rates),
p AS (SELECT DISTINCT extract_period FROM budget_rates),
pairs AS (
  SELECT cur.extract_period AS r, prev.extract_period AS p FROM p cur JOIN p prev
    ON prev.extract_period = CAST(strftime(make_date(cur.extract_period // 100, cur.extract_period % 100, 1)
                                           - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)),
n AS (SELECT pairs.r, pairs.p, r.TargetCurrencyKey, r.{RATE} FROM pairs JOIN r ON r.extract_period = pairs.r),
o AS (SELECT pairs.r, pairs.p, r.TargetCurrencyKey, r.{RATE} FROM pairs JOIN r ON r.extract_period = pairs.p)
SELECT coalesce(n.r, o.r) AS extract_period, coalesce(n.TargetCurrencyKey, o.TargetCurrencyKey) AS TargetCurrencyKey,
       o.{RATE} AS old_rate, n.{RATE} AS new_rate
FROM n FULL JOIN o ON n.r = o.r AND n.TargetCurrencyKey = o.TargetCurrencyKey
WHERE o.{RATE} IS DISTINCT FROM n.{RATE}
"""

FORECAST_ACCURACY_SQL = f"""
WITH {STAR_CTE},
per_run AS (SELECT CustomerCode, FiscalPeriodId, RunPeriodFiscal, LedgerTypeName,
                   CAST(sum(GSV) AS DECIMAL(38,2)) AS gsv
            FROM metrics GROUP BY ALL),
fin AS (SELECT CustomerCode, FiscalPeriodId, max(RunPeriodFiscal) AS a FROM per_run
        WHERE LedgerTypeName = 'Actual' GROUP BY ALL),
act AS (SELECT f.CustomerCode, f.FiscalPeriodId, f.a, p.gsv AS actual_gsv FROM fin f JOIN per_run p
          ON p.CustomerCode = f.CustomerCode AND p.FiscalPeriodId = f.FiscalPeriodId
         AND p.RunPeriodFiscal = f.a AND p.LedgerTypeName = 'Actual')
SELECT p.CustomerCode, p.FiscalPeriodId, p.RunPeriodFiscal AS forecast_run, p.gsv AS forecast_gsv, a.actual_gsv,
       CAST(p.gsv - a.actual_gsv AS DECIMAL(38,2)) AS error
FROM per_run p JOIN act a ON p.CustomerCode = a.CustomerCode AND p.FiscalPeriodId = a.FiscalPeriodId
WHERE p.LedgerTypeName = 'Forecast' AND p.RunPeriodFiscal < a.a
"""

CHANNEL_GSV_USD_TREND_SQL = f"""
WITH {STAR_CTE}
SELECT RunPeriodFiscal, FiscalPeriodId, OrgChannel, sum(GSV_USD) AS gsv_usd, sum(NIV_USD) AS niv_usd,
       count(*) FILTER (WHERE {RATE} IS NULL OR {RATE} = 0) AS unconverted_rows
FROM usd GROUP BY ALL
"""

FINANCE_RUN_LOG_SQL = f"""
WITH {STAR_CTE},
periods AS (SELECT DISTINCT extract_period AS p FROM ledger_entries),
n AS (SELECT count(*) AS c, max(p) AS last FROM periods),
loads AS (
  SELECT row_number() OVER (ORDER BY p) AS load_order, p FROM periods
  UNION ALL SELECT n.c + 1, 202510 FROM n WHERE 202510 IN (SELECT p FROM periods)
  UNION ALL SELECT n.c + 1 + (202510 IN (SELECT p FROM periods))::INT, n.last FROM n),
decided AS (
  SELECT l.load_order, l.p,
         (SELECT max(e.p) FROM loads e WHERE e.load_order < l.load_order) AS latest_before
  FROM loads l),
rowcounts AS (SELECT RunPeriodFiscal AS p, count(*) AS c FROM usd GROUP BY 1)
SELECT CAST(d.load_order AS BIGINT) AS load_order, CAST(d.p AS INTEGER) AS RunPeriodFiscal,
       CASE WHEN d.latest_before IS NULL THEN 'first_load' WHEN d.p > d.latest_before THEN 'append'
            WHEN d.p = d.latest_before THEN 'replace' ELSE 'skip' END AS outcome,
       CAST(CASE WHEN d.p < d.latest_before THEN 0 ELSE coalesce(r.c, 0) END AS BIGINT) AS rows_written,
       CAST(d.latest_before AS INTEGER) AS latest_before
FROM decided d LEFT JOIN rowcounts r ON r.p = d.p
"""
