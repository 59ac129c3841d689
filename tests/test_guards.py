"""Faults that must be reported or survived rather than lose data."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from freshet.operators.finance import RUN, SnapshotTable, usd_rate
from freshet.operators.history import history_violations
from freshet.session import new_database


def test_two_budget_rates_for_one_currency_raise(spark):
    rates = spark.createDataFrame([(202501, "EUR", 1.1), (202501, "EUR", 1.2)],
                                  "extract_period int, TargetCurrencyKey string, CurrencyBudgetRate double")
    rates = rates.withColumn("CurrencyBudgetRate", F.col("CurrencyBudgetRate").cast("decimal(18,6)"))
    assert usd_rate(rates.limit(1)).count() == 1
    with pytest.raises(Exception, match="several budget rates"):
        usd_rate(rates).collect()


def test_emptied_period_is_not_the_latest(spark):
    table = SnapshotTable(spark, f"{new_database(spark, 'guard')}.t{uuid.uuid4().hex[:6]}")
    rows = lambda period: spark.createDataFrame([(1, period)], f"v int, {RUN} int")
    for period in (202501, 202502):
        table.create_like(rows(period))
        table.write_period(rows(period), period, "run")
    table.write_period(rows(202502).limit(0), 202502, "run")
    assert table.latest() == 202501


def test_closed_last_version_is_no_gap(spark):
    day = lambda d: dt.date(2024, 1, d)
    history = spark.createDataFrame(
        [(1, day(1), day(5)), (2, day(1), day(3)), (2, day(4), None), (3, day(1), day(6)), (3, day(4), None)],
        "id long, start date, end date")
    found = history_violations(history, "id", None, "start", "end", F.col("end").isNull()).collect()
    assert {tuple(r) for r in found} == {(1, "no_current"), (2, "gap"), (3, "gap"), (3, "overlap")}
