"""Employee jobs over the ``employee_changes`` stream: type-2 history and
type-1 latest rows kept by streaming flows, plus reports derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.cdc import (END, START, event_history, history_law_violations, latest_events, version_at,
                                   with_neighbours)
from freshet.session import run_dir
from freshet.sources.tables import read_table, stream_table
from freshet.streaming.cdc import ChangeFlow

CHANGES = "employee_changes"
KEY, SEQ = "emp_id", "record_created_at"
COLS = ["emp_name", "emp_location", "salary"]
AS_OF = dt.datetime(2025, 7, 1)
# The file source skips files older than this relative to the newest one seen;
# extracts may be re-delivered late, so keep it far above any real delay.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CHANGES)


def run_change_flow(spark: SparkSession, source_dir: str, root: str, mode: str) -> ChangeFlow:
    """Apply ``employee_changes`` as a stream to the flow stored under ``root``.

    Each call picks up only what earlier calls with the same ``root`` have not
    applied; calling again with nothing new changes nothing.
    """
    flow = ChangeFlow(spark, root, KEY, SEQ, COLS, mode=mode)
    flow.run(stream_table(spark, source_dir, CHANGES, **STREAM_OPTIONS))
    return flow


def employee_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history kept by a streaming flow; run twice to show a restart adds nothing."""
    root = run_dir(spark, "employee_history")
    run_change_flow(spark, source_dir, root, "history")
    flow = run_change_flow(spark, source_dir, root, "history")
    return flow.read().select(KEY, *COLS, START, END)


def employee_latest_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest row per employee kept by a streaming upsert flow."""
    root = run_dir(spark, "employee_latest")
    run_change_flow(spark, source_dir, root, "latest")
    flow = run_change_flow(spark, source_dir, root, "latest")
    return flow.read().select(KEY, *COLS)


_COLS_SQL = ", ".join(COLS)
_EVENTS_CTE = f"""
ev AS (SELECT DISTINCT {KEY}, {_COLS_SQL}, {SEQ} FROM employee_changes),
marked AS (
  SELECT *, row_number() OVER w = 1
            {''.join(f" OR {c} IS DISTINCT FROM lag({c}) OVER w" for c in COLS)} AS opens
  FROM ev WINDOW w AS (PARTITION BY {KEY} ORDER BY {SEQ})),
hist AS (
  SELECT {KEY}, {_COLS_SQL}, {SEQ} AS __START_AT,
         lead({SEQ}) OVER (PARTITION BY {KEY} ORDER BY {SEQ}) AS __END_AT
  FROM marked WHERE opens)
"""

EMPLOYEE_HISTORY_SCD2_SQL = f"WITH {_EVENTS_CTE} SELECT * FROM hist"

EMPLOYEE_LATEST_SCD1_SQL = f"""
SELECT {KEY}, {_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {SEQ} DESC) AS rn FROM employee_changes) t
WHERE rn = 1
"""


def employee_history_all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history in which every distinct event is a version."""
    return event_history(_changes(spark, source_dir), KEY, SEQ, COLS, keep_unchanged=True)


EMPLOYEE_HISTORY_ALL_EVENTS_SQL = f"""
SELECT {KEY}, {_COLS_SQL}, {SEQ} AS __START_AT,
       lead({SEQ}) OVER (PARTITION BY {KEY} ORDER BY {SEQ}) AS __END_AT
FROM (SELECT DISTINCT {KEY}, {_COLS_SQL}, {SEQ} FROM employee_changes) t
"""


def employee_active_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history with a flag on each employee's open version."""
    history = event_history(_changes(spark, source_dir), KEY, SEQ, COLS)
    return history.withColumn("active", F.col(END).isNull())


EMPLOYEE_ACTIVE_VERSIONS_SQL = f"WITH {_EVENTS_CTE} SELECT *, __END_AT IS NULL AS active FROM hist"


def employee_history_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each employee's version valid at ``as_of``."""
    instant = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    changes = _changes(spark, source_dir).filter(F.col(SEQ) <= instant)
    history = event_history(changes, KEY, SEQ, COLS)
    return version_at(history, instant).select(KEY, *COLS, F.col(START).alias("valid_from"))


EMPLOYEE_HISTORY_AS_OF_SQL = f"""
WITH {_EVENTS_CTE}
SELECT {KEY}, {_COLS_SQL}, __START_AT AS valid_from FROM hist
WHERE __START_AT <= TIMESTAMP '{AS_OF.isoformat(sep=" ")}'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMP '{AS_OF.isoformat(sep=" ")}')
"""


def employee_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event (emp_id, record_created_at) with its number of deliveries.

    Deliveries of one event are identical, so taking each column's maximum
    picks their shared value while combining partially before the shuffle.
    """
    return (_changes(spark, source_dir).groupBy(KEY, SEQ)
            .agg(*[F.max(c).alias(c) for c in COLS], F.count(F.lit(1)).alias("deliveries")))


EMPLOYEE_EVENT_DEDUP_SQL = f"""
SELECT {KEY}, {SEQ}, max(emp_name) AS emp_name, max(emp_location) AS emp_location, max(salary) AS salary,
       count(*) AS deliveries
FROM employee_changes GROUP BY {KEY}, {SEQ}
"""


def employee_salary_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each salary change between consecutive versions, NULL counting as a value."""
    history = event_history(_changes(spark, source_dir), KEY, SEQ, COLS)
    nb = with_neighbours(history, KEY, START, prev=["salary"])
    return (nb.filter(F.col("_has_prev") & ~F.col("salary").eqNullSafe(F.col("_prev_salary")))
            .select(KEY, F.col(START).alias("changed_at"), F.col("_prev_salary").alias("old_salary"),
                    F.col("salary").alias("new_salary")))


EMPLOYEE_SALARY_CHANGES_SQL = f"""
WITH {_EVENTS_CTE}
SELECT {KEY}, changed_at, old_salary, new_salary FROM (
  SELECT {KEY}, __START_AT AS changed_at, lag(salary) OVER w AS old_salary, salary AS new_salary,
         row_number() OVER w AS pos
  FROM hist WINDOW w AS (PARTITION BY {KEY} ORDER BY __START_AT)) t
WHERE pos > 1 AND old_salary IS DISTINCT FROM new_salary
"""


def location_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees and mean salary per latest location, locations as stored."""
    latest = latest_events(_changes(spark, source_dir), KEY, SEQ, COLS)
    return latest.groupBy("emp_location").agg(F.count(F.lit(1)).alias("employees"),
                                              F.avg("salary").alias("avg_salary"))


LOCATION_HEADCOUNT_SQL = f"""
SELECT emp_location, count(*) AS employees, avg(salary) AS avg_salary FROM ({EMPLOYEE_LATEST_SCD1_SQL}) l
GROUP BY emp_location
"""


def employee_history_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the history laws in the streamed history (empty when correct)."""
    history = employee_history_scd2(spark, source_dir)
    return history_law_violations(history, _changes(spark, source_dir), KEY, COLS)


# A correct history has no violations.
EMPLOYEE_HISTORY_INTEGRITY_SQL = """
SELECT CAST(NULL AS BIGINT) AS emp_id, CAST(NULL AS VARCHAR) AS violation WHERE FALSE
"""


def employee_location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and salary total per location at the start of every month.

    Read from the type-2 history: an employee counts at a month start t under
    the version with __START_AT <= t < __END_AT. Each version is exploded into
    the month starts it spans (bounded by the calendar), so the interval match
    is a generate-and-aggregate, never a join of every version with every month.
    Months run from the first month start after the earliest event to the first
    month start after the latest one.
    """
    changes = _changes(spark, source_dir)
    last = changes.agg(F.max(SEQ)).first()[0]
    if last is None:
        return spark.createDataFrame([], "month_start date, emp_location string, employees bigint, "
                                         "salaried_employees bigint, salary_total decimal(28,2)")
    history = event_history(changes, KEY, SEQ, COLS)
    horizon = F.add_months(F.trunc(F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz"), "MM"), 1)
    first = F.trunc(F.col(START), "MM")
    until = F.coalesce(F.col(END), horizon.cast("timestamp_ntz"))
    months = F.sequence(first, F.trunc(until, "MM"), F.expr("INTERVAL 1 MONTH"))
    spans = (history.select(KEY, "emp_location", "salary", START, END, F.explode(months).alias("month_start"))
             .filter((F.col("month_start").cast("timestamp_ntz") >= F.col(START))
                     & (F.col(END).isNull() | (F.col("month_start").cast("timestamp_ntz") < F.col(END)))
                     & (F.col("month_start") <= horizon)))
    # Salaries are amounts in cents: summing them as decimals keeps totals exact.
    return spans.groupBy("month_start", "emp_location").agg(
        F.count(F.lit(1)).alias("employees"), F.count("salary").alias("salaried_employees"),
        F.sum(F.col("salary").cast("decimal(18,2)")).cast("decimal(28,2)").alias("salary_total"))


EMPLOYEE_LOCATION_HISTORY_SQL = f"""
WITH {_EVENTS_CTE},
bounds AS (SELECT date_trunc('month', min({SEQ})) AS lo,
                  date_trunc('month', max({SEQ})) + INTERVAL 1 MONTH AS hi FROM employee_changes),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds)
SELECT m.month_start, h.emp_location, count(*) AS employees, count(h.salary) AS salaried_employees,
       CAST(sum(CAST(h.salary AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS salary_total
FROM months m JOIN hist h
  ON CAST(m.month_start AS TIMESTAMP) >= h.__START_AT
 AND (h.__END_AT IS NULL OR CAST(m.month_start AS TIMESTAMP) < h.__END_AT)
GROUP BY ALL
"""


def history_with_leavers(spark: SparkSession, changes: DataFrame, root: str, leaving: Column) -> DataFrame:
    """Type-2 history from a change stream in which ``leaving`` marks leaving notices.

    A notice closes the open version, and a later record opens a new one after a gap.
    Notices are stored as events like all others, so a late record that is older than a
    notice brings nobody back.
    """
    flow = ChangeFlow(spark, root, KEY, SEQ, [*COLS, "has_left"])
    flow.run(changes.withColumn("has_left", leaving))
    return flow.read().filter("NOT has_left").select(KEY, *COLS, START, END)
