import decimal

import pytest
from pyspark.sql import functions as F

from freshet.operators.finance import METRICS, RUN, SNAPSHOT_COLUMNS, LedgerStar, backfill
from freshet.plans import finance as fi
from freshet.plans import finance_reports as reports
from tests.oracle import assert_matches, canonical

CASES = [(reports.finance_run_bridge, reports.FINANCE_RUN_BRIDGE_SQL),
         (reports.finance_channel_report, reports.FINANCE_CHANNEL_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


def test_totals_of_two_tables_are_compared(spark):
    schema = "k string, " + ", ".join(f"{m} decimal(28,2)" for m in METRICS)
    row = lambda key, amount: (key, *[decimal.Decimal(amount)] * len(METRICS))
    old = spark.createDataFrame([row("a", 1), row("a", 2), row(None, 3)], schema)
    new = spark.createDataFrame([row("a", 5), row("b", 7)], schema)
    got = reports.compare_totals(old, new, ["k"]).filter("metric = 'NIV'").drop("metric")
    assert canonical(got.collect()) == canonical([("a", 2, 1, 3, 5), ("b", 0, 1, 0, 7), (None, 1, 0, 3, 0)])


def test_backfill_gives_the_table_of_complete_extracts(spark, sf_small):
    star, broken = fi.read_star(spark, sf_small), 202601
    part = star.ledger_entries.filter((F.col("extract_period") != broken) | (F.col("entry_id") % 2 == 0))
    snapshots = fi.run_all_months(spark, sf_small, "test_backfill", LedgerStar(star.t | {"ledger_entries": part}))
    rows = lambda table: canonical(table.read().select(*SNAPSHOT_COLUMNS).collect())
    files = lambda: set(snapshots.read().filter(F.col(RUN) < broken).inputFiles())
    want, untouched = rows(fi.run_all_months(spark, sf_small, "test_complete")), files()
    assert rows(snapshots) != want
    full = fi.stored_metrics_usd(spark, star, "test_backfill")
    for _ in range(2):
        assert backfill(snapshots, full, broken) == [202601, 202602, 202603]
        assert rows(snapshots) == want and files() == untouched
