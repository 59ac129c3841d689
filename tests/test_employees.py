import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from freshet.operators.cdc import END, START, event_history
from freshet.plans import employees as em
from freshet.streaming.cdc import ChangeFlow
from tests.oracle import assert_matches, canonical

CASES = [
    (em.employee_history_scd2, em.EMPLOYEE_HISTORY_SCD2_SQL),
    (em.employee_latest_scd1, em.EMPLOYEE_LATEST_SCD1_SQL),
    (em.employee_history_all_events, em.EMPLOYEE_HISTORY_ALL_EVENTS_SQL),
    (em.employee_active_versions, em.EMPLOYEE_ACTIVE_VERSIONS_SQL),
    (em.employee_history_as_of, em.EMPLOYEE_HISTORY_AS_OF_SQL),
    (em.employee_event_dedup, em.EMPLOYEE_EVENT_DEDUP_SQL),
    (em.employee_salary_changes, em.EMPLOYEE_SALARY_CHANGES_SQL),
    (em.location_headcount, em.LOCATION_HEADCOUNT_SQL),
    (em.employee_history_integrity, em.EMPLOYEE_HISTORY_INTEGRITY_SQL),
    (em.employee_location_history, em.EMPLOYEE_LOCATION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


SCHEMA = "emp_id long, emp_name string, emp_location string, salary double, record_created_at timestamp_ntz"


def _t(day):
    return dt.datetime(2025, 1, day)


EVENTS = [
    (1, "A", "Oslo", 10.0, _t(1)),
    (1, "A", "Oslo", 10.0, _t(3)),   # unchanged
    (1, "A", "Rome", 10.0, _t(5)),
    (1, "A", "Oslo", None, _t(2)),   # late, lands between day 1 and day 3
    (2, "B", "Remote", 5.0, _t(1)),
    (2, "B", "remote ", 5.0, _t(4)),
    (2, "B", "remote ", 5.0, _t(4)),  # delivered twice
    (3, "C", None, None, _t(2)),
]


@pytest.mark.parametrize("mode", ["history", "latest"])
def test_flow_is_order_and_batch_free(spark, tmp_path, mode):
    want = None
    for trial in range(3):
        order = list(EVENTS)
        random.Random(trial).shuffle(order)
        land = tmp_path / f"land{trial}"
        flow = ChangeFlow(spark, str(tmp_path / f"state{trial}"), "emp_id", "record_created_at",
                          ["emp_name", "emp_location", "salary"], mode=mode, buckets=4)
        # Deliver in increments of one to three events, running the flow after each.
        i, part = 0, 0
        while i < len(order):
            n = 1 + (part % 3)
            spark.createDataFrame(order[i:i + n], SCHEMA).write.parquet(str(land / f"part{part}"))
            i, part = i + n, part + 1
            stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(land))
            flow.run(stream)
        flow.run(spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(land)))
        got = canonical(flow.read().collect())
        if want is None:
            want = got
        assert got == want
        flow.apply_batch(spark.createDataFrame(order[:3], SCHEMA), 0)  # a replayed batch
        assert canonical(flow.read().collect()) == want
    batch = spark.createDataFrame(EVENTS, SCHEMA)
    if mode == "history":
        expect = event_history(batch, "emp_id", "record_created_at", ["emp_name", "emp_location", "salary"])
        assert want == canonical(expect.select(*flow.read().columns).collect())
        emp1 = sorted((r for r in flow.read().collect() if r.emp_id == 1), key=lambda r: r[START])
        assert [(r.emp_location, r.salary, r[START].day, r[END] and r[END].day) for r in emp1] == [
            ("Oslo", 10.0, 1, 2), ("Oslo", None, 2, 3), ("Oslo", 10.0, 3, 5), ("Rome", 10.0, 5, None)]
    else:
        latest = {r.emp_id: r for r in flow.read().collect()}
        assert latest[1].emp_location == "Rome" and latest[3].salary is None
        assert latest[2].emp_location == "remote "


@pytest.mark.parametrize("keep_unchanged", [False, True])
def test_two_different_events_at_one_time_are_refused(spark, keep_unchanged):
    # Made up: employee 1 gets two salaries in the same second; the first equals the one before.
    events = spark.createDataFrame([(1, 10, 5.0), (1, 20, 5.0), (1, 20, 7.0), (2, 20, 5.0)], "k long, t long, v double")
    with pytest.raises(Exception, match="different events for k 1 at 20"):
        event_history(events, "k", "t", ["v"], keep_unchanged=keep_unchanged).collect()
    assert event_history(events.filter("v < 6"), "k", "t", ["v"], keep_unchanged=keep_unchanged).count() == 2 + keep_unchanged


def test_leavers_close_their_version_in_any_order(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n)
    # A salary of 0 stands for a leaving notice here.
    rows = [(1, "A", "Oslo", 1.0, day(1)), (1, "A", "Oslo", 1.0, day(2)), (1, "A", "Oslo", 0.0, day(3)),
            (1, "A", "Oslo", 0.0, day(4)), (1, "A", "Oslo", 1.0, day(6)), (2, "B", None, 0.0, day(1))]
    schema = "emp_id long, emp_name string, emp_location string, salary double, record_created_at timestamp_ntz"
    for name, order in (("a", rows), ("b", rows[::-1])):
        for i, row in enumerate(order):
            spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / name / "in" / str(i)))
            if i % 3 == 2:
                stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                          .parquet(str(tmp_path / name / "in")))
                got = em.history_with_leavers(spark, stream, str(tmp_path / name / "state"), F.col("salary") == 0)
        assert sorted(map(tuple, got.collect())) == [(1, "A", "Oslo", 1.0, day(1), day(3)), (1, "A", "Oslo", 1.0, day(6), None)]
