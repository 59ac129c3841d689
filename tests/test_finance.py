import pytest
from pyspark.sql import functions as F

from freshet.operators.finance import (RUN, SNAPSHOT_COLUMNS, SnapshotTable, apply_retention, drop_stale_forecasts,
                                       load_period, pick_by_ledger_type, restate_rates)
from freshet.operators.stored import StoredTable
from freshet.plans import finance as fi
from freshet.session import new_database
from tests.oracle import assert_matches

CASES = [
    (fi.ledger_metrics_job, fi.LEDGER_METRICS_SQL),
    (fi.ledger_metrics_usd, fi.LEDGER_METRICS_USD_SQL),
    (fi.ledger_reconcile_pair, fi.LEDGER_RECONCILE_PAIR_SQL),
    (fi.period_load_sequence, fi.PERIOD_LOAD_SEQUENCE_SQL),
    (fi.period_retention, fi.PERIOD_RETENTION_SQL),
    (fi.fiscal_period_labels, fi.FISCAL_PERIOD_LABELS_SQL),
    (fi.currency_rate_gaps, fi.CURRENCY_RATE_GAPS_SQL),
    (fi.ledger_orphan_entries, fi.LEDGER_ORPHAN_ENTRIES_SQL),
    (fi.budget_rate_changes, fi.BUDGET_RATE_CHANGES_SQL),
    (fi.forecast_accuracy, fi.FORECAST_ACCURACY_SQL),
    (fi.channel_gsv_usd_trend, fi.CHANNEL_GSV_USD_TREND_SQL),
    (fi.reconcile_rate_split_audit, fi.RECONCILE_RATE_SPLIT_AUDIT_SQL),
    (fi.finance_run_log, fi.FINANCE_RUN_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


def test_channel_customers_within_five_percent(spark, sf_small):
    got = {(r[0], r[1]): r[2] for r in fi.channel_customers_approx(spark, sf_small).collect()}
    exact = {(r[0], r[1]): r[2] for r in fi.ledger_metrics_job(spark, sf_small)
             .groupBy(RUN, "OrgChannel").agg(F.countDistinct("CustomerCode")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _shift(p, n):
    i = (p // 100) * 12 + p % 100 - 1 + n
    return (i // 12) * 100 + i % 12 + 1


def test_monthly_run_matches_a_replay_in_sql(spark, sf_small):
    from tests.oracle import canonical, duck
    import duckdb, os
    from tests.conftest import TABLES
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t + '.parquet')}')")
    con.execute(f"CREATE TABLE usd_all AS WITH {fi.STAR_CTE} SELECT * FROM usd")
    periods = [r[0] for r in con.execute("SELECT DISTINCT extract_period FROM ledger_entries ORDER BY 1").fetchall()]
    con.execute(f"CREATE TABLE snap AS SELECT * FROM usd_all WHERE RunPeriodFiscal = {periods[0]}")
    for p in periods[1:]:
        merged = fi.reconcile_select_sql(p, f"(SELECT * FROM usd_all WHERE RunPeriodFiscal = {p})",
                                         f"(SELECT * FROM snap WHERE RunPeriodFiscal = {_shift(p, -1)})")
        con.execute(f"INSERT INTO snap {merged}")
        con.execute(f"DELETE FROM snap WHERE RunPeriodFiscal <= {_shift(p, -13)}")
    want = canonical(con.execute("SELECT * FROM snap").fetchall())
    got_df = fi.finance_monthly_run(spark, sf_small)
    assert got_df.columns == SNAPSHOT_COLUMNS
    got = canonical([tuple(r) for r in got_df.collect()])
    assert len(got) == len(want)
    assert got == want
    assert sorted({r[0] for r in got}) == [p for p in periods if p > _shift(periods[-1], -13)]


def test_load_outcomes_and_retention(spark):
    schema = ", ".join(f"`{c}` string" if c != RUN else f"`{c}` int" for c in SNAPSHOT_COLUMNS)
    table = SnapshotTable(spark, f"{new_database(spark, 'test_periods')}.snap")
    assert apply_retention(table) == []  # absent table is left alone

    def rows(p, n):
        return spark.createDataFrame([tuple([p] + [f"v{i}"] * (len(SNAPSHOT_COLUMNS) - 1)) for i in range(n)], schema)

    assert load_period(table, rows(202501, 2), 202501) == "first_load"
    assert load_period(table, rows(202502, 3), 202502) == "append"
    assert load_period(table, rows(202502, 1), 202502) == "replace"
    assert load_period(table, rows(202501, 5), 202501) == "skip"
    assert load_period(table, rows(202502, 0), 202502) == "replace"
    counts = {r[0]: r[1] for r in table.read().groupBy(RUN).count().collect()}
    assert counts == {202501: 2}
    for p in range(202503, 202513):
        load_period(table, rows(p, 1), p)
    load_period(table, rows(202601, 1), 202601)
    load_period(table, rows(202602, 1), 202602)
    assert apply_retention(table) == [202501]
    assert apply_retention(table) == []


def test_new_periods_are_written_once(spark, monkeypatch):
    def no_copy(*_):
        raise AssertionError("nothing stored is replaced, so no copy is needed")

    monkeypatch.setattr(StoredTable, "replace", no_copy)
    schema = ", ".join(f"`{c}` string" if c != RUN else f"`{c}` int" for c in SNAPSHOT_COLUMNS)
    first = spark.createDataFrame([tuple([202501] + [f"v{i}"] * (len(SNAPSHOT_COLUMNS) - 1)) for i in (1, 1, 2)], schema)
    table = SnapshotTable(spark, f"{new_database(spark, 'test_new_periods')}.snap")
    assert load_period(table, first, 202501) == "first_load"
    # What a load that was stopped while its files were moved into place leaves behind.
    table.read(202501).drop(RUN).write.parquet(f"{table.stored.location}/{RUN}=202502")
    assert load_period(table, table.read(202501).filter("GSV = 'v2'"), 202502) == "append"
    assert load_period(table, first.limit(0), 202503) == "append"
    assert {r[0]: r[1] for r in table.read().groupBy(RUN).count().collect()} == {202501: 3, 202502: 1}
    assert [r[0] for r in table.runs().orderBy("load_order").select("rows_written").collect()] == [3, 1, 0]


@pytest.mark.parametrize("inc,ex,iv,ev,want", [
    ("Actual", "Actual", 1, None, None), ("Actual", "Forecast", None, 2, None),
    ("Forecast", "Forecast", 1, 2, 1), ("Forecast", "Actual", None, 2, 2),
    ("Forecast", None, 1, None, 1), (None, "Actual", None, 2, 2), ("ACTUAL", "actual", 1, 2, 2)])
def test_ledger_type_priority(spark, inc, ex, iv, ev, want):
    df = spark.createDataFrame([(inc, ex, iv, ev)], "it string, et string, iv int, ev int")
    got = df.select(pick_by_ledger_type(F.col("iv"), F.col("ev"), F.col("it"), F.col("et"))).first()[0]
    assert got == want


def test_stale_forecasts_are_deleted_once(spark, sf_small):
    snapshots = fi.run_all_months(spark, sf_small, "test_stale")
    before = snapshots.read().select(*SNAPSHOT_COLUMNS).toPandas()
    calendar = spark.read.parquet(f"{sf_small}/fiscal_calendar.parquet")
    closed = calendar.toPandas().groupby(["extract_period", "FiscalPeriodId"])["PeriodClosed"].all()
    stale = [kind == "Forecast" and bool(closed.get((run, month), False))
             for kind, run, month in zip(before.LedgerTypeName, before[RUN], before.FiscalPeriodId)]
    assert 0 < sum(stale) < len(stale)
    assert drop_stale_forecasts(snapshots, calendar) == sum(stale)
    kept = before[[not s for s in stale]].itertuples(index=False)
    assert sorted(map(str, snapshots.read().select(*SNAPSHOT_COLUMNS).toPandas().itertuples(index=False))) == sorted(map(str, kept))
    assert drop_stale_forecasts(snapshots, calendar) == 0


def test_restated_rates_change_nothing_the_second_time(spark, sf_small):
    snapshots = fi.load_sequence(spark, sf_small, "test_restated")
    rates = spark.read.parquet(f"{sf_small}/budget_rates.parquet")
    assert restate_rates(snapshots, rates, fi.RECONCILE_PERIOD) > 0
    assert_matches(snapshots.read().select(*SNAPSHOT_COLUMNS), sf_small, fi.FINANCE_CONSTANT_CURRENCY_SQL)
    files = snapshots.read().inputFiles()
    assert restate_rates(snapshots, rates, fi.RECONCILE_PERIOD) == 0
    assert snapshots.read().inputFiles() == files
