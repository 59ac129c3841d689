"""Monthly finance snapshots: ledger star aggregation, USD conversion,
reconciliation with the previous run, period loading and retention."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.functions.periods import shift_period_value
from freshet.operators.stored import StoredTable
from freshet.operators.tables import assert_same_columns, create_table_like

RUN = "RunPeriodFiscal"
DIMENSIONS = ["CurrencyISOCode", "PartitionMonth", "FiscalPeriodId", "FinancialYearName", "LedgerTypeName",
              "ProfitCentreCode", "ProfitCentreName", "CustomerCode", "CustomerName", "PlanningAccount",
              "OrgChannel", "OrgSubChannel"]
# Metric name and the P&L codes (pnlcodedescription, exact text) whose amounts it sums.
METRIC_CODES = {
    "GSV": ["GrossSalesValue"],
    "OnInvoiceTI": ["OnInvoiceTradeInvestment"],
    "NIV": ["GrossSalesValue", "OnInvoiceTradeInvestment"],
    "OffInvoiceTI": ["OffInvoiceTradeInvestment"],
    "AdvertisingAndPromotions": ["AdvertisingAndPromotions"],
    "Overhead": ["Overhead"],
    "OperatingProfit": ["OperatingProfit"],
}
METRICS = list(METRIC_CODES)
USD_METRICS = [f"{m}_USD" for m in METRICS]
RATE = "CurrencyBudgetRate"
# Columns on which two runs' rows pair up; the rate is one of them, so a
# changed rate keeps both the old and the new row.
RECONCILE_KEYS = [d for d in DIMENSIONS if d != "LedgerTypeName"] + [RATE]
EXCLUDED_CURRENCIES = ["Unknown", "N/A"]
FIRST_FISCAL_PERIOD = 202501
SNAPSHOT_COLUMNS = [RUN, *DIMENSIONS, *METRICS, RATE, *USD_METRICS]


class LedgerStar:
    """The ledger fact and its dimensions, read from one source folder."""

    TABLES = ["ledger_entries", "ledger_types", "profit_centres", "product_master", "ledger_customers",
              "geographies", "fiscal_calendar", "budget_rates"]

    def __init__(self, tables: dict[str, DataFrame]):
        self.t = tables

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.t[name]
        except KeyError as e:
            raise AttributeError(name) from e


def filtered_star(star: LedgerStar) -> DataFrame:
    """Ledger lines joined to their six dimensions and kept by the report filters.

    Inner joins drop lines without a dimension row. Filters that touch one
    dimension are applied to it before the join, so they reach its scan;
    dimension sides are small and Spark broadcasts them when their measured
    size is under its threshold (AQE re-checks at run time).
    """
    types = star.ledger_types.filter(F.col("LedgerTypeName").isin("Actual", "Forecast"))
    centres = star.profit_centres.filter(F.col("ProfitCentreCode").isNotNull()
                                         & ~F.col("ProfitCentreCode").contains("ADJ"))
    geos = star.geographies.filter(F.col("CurrencyISOCode").isNotNull()
                                   & ~F.col("CurrencyISOCode").isin(*EXCLUDED_CURRENCIES))
    calendar = star.fiscal_calendar.filter(F.col("FiscalPeriodId") >= FIRST_FISCAL_PERIOD)
    lines = (star.ledger_entries
             .join(types, "ledger_type_key")
             .join(centres, "profit_centre_key")
             .join(star.product_master.select("product_key"), "product_key")
             .join(star.ledger_customers, "customer_key")
             .join(geos, "geography_key")
             .join(calendar, ["extract_period", "TheDate"]))
    closed = F.col("PeriodClosed")
    return lines.filter((~closed & (F.col("LedgerTypeName") == "Forecast"))
                        | (closed & (F.col("LedgerTypeName") == "Actual")))


def metric_sums(amount: Column, code: Column) -> list[Column]:
    """The seven conditional sums; a metric with nothing to add is 0.00."""
    out = []
    for metric, codes in METRIC_CODES.items():
        total = F.sum(F.when(code.isin(*codes), amount))
        out.append(F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias(metric))
    return out


def ledger_metrics(star: LedgerStar) -> DataFrame:
    """Seven metrics by run period and the twelve dimensions.

    One aggregate with partial aggregation before its shuffle, so a customer
    holding a large share of lines is combined map-side.
    """
    lines = filtered_star(star)
    return (lines.groupBy(F.col("extract_period").alias(RUN), *DIMENSIONS)
            .agg(*metric_sums(F.col("amount"), F.col("pnlcodedescription"))))


def usd_rate(rates: DataFrame) -> DataFrame:
    """Budget rates keyed by run period and currency. Repeated rows collapse; two
    different rates for one key raise an error."""
    conflict = F.raise_error(F.concat(F.lit("several budget rates for "), F.col("CurrencyISOCode")))
    low, high = F.min(RATE), F.max(RATE)
    return (rates.withColumnsRenamed({"extract_period": RUN, "TargetCurrencyKey": "CurrencyISOCode"})
            .groupBy(RUN, "CurrencyISOCode")
            .agg(F.when(low != high, conflict.cast("decimal(18,6)")).otherwise(high).alias("_stored_rate")))


def convert_to_usd(metrics: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach each row's budget rate and add ``<metric>_USD = metric / rate``.

    USD always converts at 1.000000 whatever is stored; a missing or zero rate
    gives NULL USD values. The rate table holds one row per run and currency.
    """
    joined = metrics.join(usd_rate(rates), [RUN, "CurrencyISOCode"], "left")
    rate = (F.when(F.col("CurrencyISOCode") == "USD", F.lit(1).cast("decimal(18,6)"))
            .otherwise(F.col("_stored_rate")).cast("decimal(18,6)"))
    joined = joined.withColumn(RATE, rate)
    usable = F.col(RATE).isNotNull() & (F.col(RATE) != 0)
    usd = [F.when(usable, F.col(m).cast("double") / F.col(RATE).cast("double")).alias(f"{m}_USD")
           for m in METRICS]
    return joined.select(RUN, *DIMENSIONS, *METRICS, RATE, *usd)


def _type_has(col: Column, word: str) -> Column:
    return F.coalesce(F.lower(col).contains(word), F.lit(False))


def ledger_type_flags(in_type: Column, ex_type: Column) -> list[Column]:
    """Incoming actual, existing actual, incoming forecast, existing forecast
    (case-insensitive substring tests; a missing type is neither)."""
    return [_type_has(in_type, "actual"), _type_has(ex_type, "actual"),
            _type_has(in_type, "forecast"), _type_has(ex_type, "forecast")]


def pick_by_flags(incoming: Column, existing: Column, in_actual: Column, ex_actual: Column,
                  in_fc: Column, ex_fc: Column) -> Column:
    """:func:`pick_by_ledger_type` over type flags already computed."""
    return (F.when(in_actual & ex_actual, existing)
            .when(in_actual & ex_fc, incoming)
            .when(in_fc & ex_fc, incoming)
            .otherwise(F.coalesce(incoming, existing)))


def pick_by_ledger_type(incoming: Column, existing: Column, in_type: Column, ex_type: Column) -> Column:
    """Choose a metric value by the two rows' ledger types.

    Both actual: existing (even NULL). Incoming actual over existing forecast:
    incoming. Both forecast: incoming. Anything else, including a missing
    side: incoming, or existing when incoming is NULL.
    """
    return pick_by_flags(incoming, existing, *ledger_type_flags(in_type, ex_type))


_FLAGS = ["_in_actual", "_ex_actual", "_in_forecast", "_ex_forecast"]


def reconcile(incoming: DataFrame, existing: DataFrame, run_period: int,
              keys: Sequence[str] = RECONCILE_KEYS) -> DataFrame:
    """Merge this run's rows with the previous run's, carrying unmatched old rows.

    A full outer join on ``keys`` (NULL never pairs): one shuffle on the keys,
    whose rows are unique per side after aggregation, so no key can explode.
    Each of the fourteen metrics is chosen by :func:`pick_by_ledger_type`; the
    four ledger-type tests are computed once per joined row and shared by all
    fourteen. The ledger type and the keys take incoming's value, else
    existing's.
    """
    values = [*METRICS, *USD_METRICS]
    i, e = incoming.alias("i"), existing.alias("e")
    cond = [F.col(f"i.{k}") == F.col(f"e.{k}") for k in keys]
    j = i.join(e, cond, "full")
    flags = ledger_type_flags(F.col("i.LedgerTypeName"), F.col("e.LedgerTypeName"))
    j = j.select("*", *[f.alias(n) for f, n in zip(flags, _FLAGS)])
    flag_cols = [F.col(n) for n in _FLAGS]
    picked = {m: pick_by_flags(F.col(f"i.{m}"), F.col(f"e.{m}"), *flag_cols) for m in values}
    others = {c: F.coalesce(F.col(f"i.{c}"), F.col(f"e.{c}"))
              for c in SNAPSHOT_COLUMNS if c not in values and c != RUN}
    cols = {RUN: F.lit(run_period).cast("int"), **others, **picked}
    return j.select(*[cols[c].alias(c) for c in SNAPSHOT_COLUMNS])


class SnapshotTable:
    """Monthly snapshot table partitioned by run period, stored as Parquet.

    Every write also stores the writing run's id in ``_run_id``.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self.stored = StoredTable(spark, table)

    def exists(self) -> bool:
        return self.stored.exists()

    def create_like(self, df: DataFrame) -> None:
        """Create the table with ``df``'s columns if absent."""
        if not self.exists():
            empty = df.limit(0).withColumn("_run_id", F.lit(None).cast("string"))
            cols = [c for c in empty.columns if c != RUN] + [RUN]
            empty.select(*cols).write.format("parquet").partitionBy(RUN).saveAsTable(self.table)

    def periods(self) -> list[int]:
        """Stored run periods, from the catalog's partition list (no data read)."""
        if not self.exists():
            return []
        self.stored.recover()
        return sorted(int(r[0].split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect())

    def latest(self) -> int | None:
        periods = self.periods()
        return periods[-1] if periods else None

    def read(self, period: int | None = None) -> DataFrame:
        df = self.stored.read()
        if period is not None:
            df = df.filter(F.col(RUN) == period)
        return df.drop("_run_id")

    @property
    def run_log(self) -> str:
        """The table beside the snapshots recording every load decision."""
        return f"{self.table}_runs"

    def record_run(self, period: int, outcome: str, rows: int, run_id: str, latest_before: int | None) -> None:
        """Append one row to the run log (creating it when absent)."""
        schema = T.StructType.fromDDL("load_order bigint, RunPeriodFiscal int, outcome string, rows_written bigint, "
                                      "latest_before int, run_id string")
        create_table_like(self.spark, self.run_log, schema)
        order = self.spark.table(self.run_log).count() + 1
        row = [order, int(period), outcome, int(rows), latest_before, run_id]
        self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema)]) \
            .write.insertInto(self.run_log)

    def runs(self) -> DataFrame:
        return self.spark.table(self.run_log)

    def write_period(self, df: DataFrame, period: int, run_id: str) -> int:
        """Replace the partition ``period`` with ``df``, which may read this table.

        A period without rows is dropped, so the stored periods are those with data.
        A new period is written once, without the copy that protects replaced rows.
        Returns the number of rows.
        """
        rows = df.withColumn(RUN, F.lit(period).cast("int")).withColumn("_run_id", F.lit(run_id))
        if period not in self.periods():
            return self.stored.add(rows)
        return self.stored.replace(rows, [(period,)]).get((period,), 0)

    def drop_periods(self, periods: Sequence[int]) -> None:
        for p in periods:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION ({RUN} = {int(p)})")


def load_period(snapshots: SnapshotTable, df: DataFrame, period: int, run_id: str | None = None) -> str:
    """Load one run period; returns 'first_load', 'append', 'replace' or 'skip'.

    Absent or empty table: first load. Newer than the latest stored period:
    append. Equal: replace all rows of that period. Older: nothing is written
    and 'skip' is returned rather than raised. Every decision, with the rows
    written and the run id, is appended to the table's run log.
    """
    run_id = run_id or uuid.uuid4().hex
    snapshots.create_like(df)
    latest = snapshots.latest()
    if latest is None:
        outcome = "first_load"
    elif period > latest:
        outcome = "append"
    elif period == latest:
        outcome = "replace"
    else:
        outcome = "skip"
    rows = 0 if outcome == "skip" else snapshots.write_period(df.select(*SNAPSHOT_COLUMNS), period, run_id)
    snapshots.record_run(period, outcome, rows, run_id, latest)
    return outcome


def apply_retention(snapshots: SnapshotTable, months: int = 13) -> list[int]:
    """Drop whole periods at or before latest minus ``months``; returns them.

    Counts from the table's latest period, not the clock. An absent or empty
    table is left alone.
    """
    periods = snapshots.periods()
    if not periods:
        return []
    cutoff = shift_period_value(periods[-1], -months)
    expired = [p for p in periods if p <= cutoff]
    snapshots.drop_periods(expired)
    return expired


def backfill(snapshots: SnapshotTable, incoming: DataFrame, first: int, run_id: str | None = None) -> list[int]:
    """Redo the stored run ``first`` and all later ones from ``incoming``; returns them.

    ``incoming`` holds the converted metrics of these runs. Each is reconciled with the
    stored run before it and replaces its own period, in ascending order; earlier periods
    stay untouched. Repeating the repair changes nothing, so one that stopped is simply
    started again.
    """
    run_id = run_id or uuid.uuid4().hex
    redone = [p for p in snapshots.periods() if p >= first]
    for period in redone:
        previous = snapshots.read(shift_period_value(period, -1))
        snapshots.write_period(reconcile(incoming.filter(F.col(RUN) == period), previous, period), period, run_id)
    return redone


def restate_rates(snapshots: SnapshotTable, rates: DataFrame, run_period: int) -> int:
    """Convert every stored run at the budget rates of ``run_period``; returns the rows changed.

    Rows in USD, in a currency without a rate in that run, or with the same rate already
    stay as they are. A rate of 0 makes the USD values NULL.
    """
    source = (usd_rate(rates).filter((F.col(RUN) == run_period) & F.col("_stored_rate").isNotNull())
              .select("CurrencyISOCode", "_stored_rate"))
    rate = F.col("source._stored_rate")
    updates = {f"{m}_USD": F.when(rate != 0, F.col(f"target.{m}").cast("double") / rate.cast("double")) for m in METRICS}
    other = (F.col("target.CurrencyISOCode") != "USD") & ~F.col(f"target.{RATE}").eqNullSafe(rate)
    return snapshots.stored.update(source, ["CurrencyISOCode"], {RATE: rate, **updates}, other)


def drop_stale_forecasts(snapshots: SnapshotTable, calendar: DataFrame) -> int:
    """Delete stored forecasts of months that were closed in their own run; returns how many.

    A month is closed in a run when all its days in that run's calendar are. Months
    without days there stay.
    """
    closed = (calendar.groupBy(F.col("extract_period").alias(RUN), "FiscalPeriodId")
              .agg(F.bool_and("PeriodClosed").alias("closed")).filter("closed"))
    return snapshots.stored.delete(F.col("LedgerTypeName") == "Forecast", closed, [RUN, "FiscalPeriodId"])


def monthly_run(snapshots: SnapshotTable, incoming: DataFrame, period: int, retention: int = 13,
                run_id: str | None = None) -> str:
    """One monthly run: first load, or reconcile with the stored previous
    period, check columns, load by period and apply retention."""
    run_id = run_id or uuid.uuid4().hex
    if snapshots.latest() is None:
        assert_same_columns(incoming.select(*SNAPSHOT_COLUMNS), incoming)
        return load_period(snapshots, incoming, period, run_id)
    existing = snapshots.read(shift_period_value(period, -1))
    merged = reconcile(incoming, existing, period).select(*SNAPSHOT_COLUMNS)
    assert_same_columns(merged, incoming, existing)
    outcome = load_period(snapshots, merged, period, run_id)
    apply_retention(snapshots, retention)
    return outcome
