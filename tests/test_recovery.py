"""A batch that fails after writing is replayed on restart and leaves the same result."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freshet.operators.cdc import END, START, event_history
from freshet.session import new_database
from freshet.streaming.cdc import ChangeFlow
from freshet.streaming.totals import RunningTotals
from pyspark.sql import functions as F

SCHEMA = "emp_id long, emp_name string, emp_location string, salary double, record_created_at timestamp_ntz"
EVENTS = [(1, "A", "Oslo", 1.0, dt.datetime(2025, 1, 1)), (1, "A", "Rome", 1.0, dt.datetime(2025, 1, 3)),
          (2, "B", None, None, dt.datetime(2025, 1, 2)), (1, "A", "Oslo", 2.0, dt.datetime(2025, 1, 2))]


class Crash(RuntimeError):
    pass


def _stream(spark, land):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(land))


@pytest.mark.parametrize("mode", ["history", "latest"])
def test_change_flow_survives_a_crash_after_write(spark, tmp_path, mode):
    land = tmp_path / "land"
    spark.createDataFrame(EVENTS[:2], SCHEMA).write.parquet(str(land / "a"))
    spark.createDataFrame(EVENTS[2:], SCHEMA).write.parquet(str(land / "b"))
    cols = ["emp_name", "emp_location", "salary"]
    flow = ChangeFlow(spark, str(tmp_path / "state"), "emp_id", "record_created_at", cols, mode=mode, buckets=4)
    crashed = []

    def crash_once(batch, batch_id):
        flow.apply_batch(batch, batch_id)
        if not crashed:
            crashed.append(batch_id)
            raise Crash("lost after the write")

    with pytest.raises(Exception):
        from freshet.streaming.runner import run_available
        run_available(_stream(spark, land), flow.checkpoint, crash_once)
    flow.run(_stream(spark, land))
    clean = ChangeFlow(spark, str(tmp_path / "clean"), "emp_id", "record_created_at", cols, mode=mode, buckets=4)
    clean.run(_stream(spark, land))
    assert sorted(map(tuple, flow.read().collect()), key=str) == sorted(map(tuple, clean.read().collect()), key=str)


def test_running_totals_survive_a_crash_after_write(spark, tmp_path):
    land = tmp_path / "land"
    spark.createDataFrame(EVENTS, SCHEMA).write.parquet(str(land / "a"))
    totals = RunningTotals(spark, f"{new_database(spark, 'test_totals')}.t", str(tmp_path / "ck"), ["emp_id"])
    crashed = []
    original = totals.store

    def crash_once(updates, batch_id):
        original(updates, batch_id)
        if not crashed:
            crashed.append(batch_id)
            raise Crash("lost after the write")

    totals.store = crash_once
    aggs = [F.count(F.lit(1)).alias("events"), F.sum("salary").alias("salary_total")]
    with pytest.raises(Exception):
        totals.run(_stream(spark, land), aggs)
    totals.store = original
    totals.run(_stream(spark, land), aggs)
    spark.createDataFrame(EVENTS[:1], SCHEMA).write.parquet(str(land / "b"))
    totals.run(_stream(spark, land), aggs)
    assert sorted(map(tuple, totals.read().collect())) == [(1, 4, 5.0), (2, 1, None)]


def _brute_history(events):
    """Type-2 history by hand: sort each key's distinct events, drop repeats of the previous values."""
    out = []
    for key in sorted({e[0] for e in events}):
        mine = sorted(set(e for e in events if e[0] == key), key=lambda e: e[4])
        kept = [e for i, e in enumerate(mine) if i == 0 or e[1:4] != mine[i - 1][1:4]]
        for i, e in enumerate(kept):
            out.append((key, e[1], e[2], e[3], e[4], kept[i + 1][4] if i + 1 < len(kept) else None))
    return sorted(out, key=str)


EVENT = st.tuples(st.integers(1, 3), st.sampled_from(["A", "B"]), st.sampled_from(["Oslo", "Remote", None]),
                  st.sampled_from([1.0, None]), st.integers(1, 6).map(lambda d: dt.datetime(2025, 1, d)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=12))
def test_event_history_matches_brute_force(spark, events):
    # One event per (key, time): the change table promises repeats of an event are copies.
    unique = {}
    for e in events:
        unique.setdefault((e[0], e[4]), e)
    events = list(unique.values())
    events = events + events[:2]
    df = spark.createDataFrame(events, SCHEMA)
    got = event_history(df, "emp_id", "record_created_at", ["emp_name", "emp_location", "salary"])
    rows = sorted((tuple(r) for r in got.select("emp_id", "emp_name", "emp_location", "salary", START, END)
                   .collect()), key=str)
    assert rows == _brute_history(events)


def test_history_of_a_hot_key_split_over_partitions(spark):
    # One key holds most events; with 5 partitions its events span several of them.
    base = dt.datetime(2025, 1, 1)
    events = [(1, "A", ["Oslo", "Rome"][(i // 3) % 2], 1.0, base + dt.timedelta(hours=i)) for i in range(200)]
    events += [(k, "B", "Pisa", None, base + dt.timedelta(hours=k)) for k in range(2, 12)]
    df = spark.createDataFrame(events, SCHEMA)
    cols = ["emp_name", "emp_location", "salary"]
    for keep in (False, True):
        got = event_history(df, "emp_id", "record_created_at", cols, keep_unchanged=keep, partitions=5)
        rows = sorted((tuple(r) for r in got.select("emp_id", *cols, START, END).collect()), key=str)
        if keep:
            ordered = sorted(set(events), key=lambda e: (e[0], e[4]))
            want = [(e[0], e[1], e[2], e[3], e[4],
                     ordered[i + 1][4] if i + 1 < len(ordered) and ordered[i + 1][0] == e[0] else None)
                    for i, e in enumerate(ordered)]
            assert rows == sorted(want, key=str)
        else:
            assert rows == _brute_history(events)
