"""Updates and deletes in stored tables, and replacements that were interrupted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators import finance
from freshet.operators.history import DimensionTable, dimension_schema
from freshet.operators.stored import StoredFolder, StoredTable
from freshet.plans.customers import apply_snapshots
from freshet.session import new_database
from freshet.streaming.cdc import ChangeFlow
from freshet.streaming.totals import RunningTotals

ROWS = [(1, "a", 1), (2, "b", 1), (2, "b", 1), (3, "c", 2), (None, "d", 2), (4, "e", 3)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def table(spark):
    name = f"{new_database(spark, 'test_stored')}.t"
    spark.createDataFrame(ROWS, "id int, v string, p int").write.partitionBy("p").saveAsTable(name)
    return StoredTable(spark, name)


def files(table, partition):
    return set(table.read().filter(F.col("p") == partition).inputFiles())


def test_update_rewrites_only_partitions_with_a_match(spark, table):
    source = spark.createDataFrame([(2, "new"), (4, "e"), (9, "none")], "id int, w string")
    before = {p: files(table, p) for p in (1, 2, 3)}
    change = lambda: table.update(source, ["id"], {"v": F.col("source.w")}, F.col("target.v") != F.col("source.w"))
    assert change() == 2
    assert rows_of(table.read()) == sorted([(i, "new" if i == 2 else v, p) for i, v, p in ROWS], key=str)
    assert files(table, 1) != before[1] and all(files(table, p) == before[p] for p in (2, 3))
    assert change() == 0


def test_delete_keeps_equal_rows_and_null_conditions(spark, table):
    before = files(table, 1)
    assert table.delete(F.col("id") >= 3) == 2
    assert rows_of(table.read()) == sorted(ROWS[:3] + ROWS[4:5], key=str)
    assert files(table, 1) == before
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table.table}").collect()] == ["p=1", "p=2"]
    assert table.delete(F.col("id") >= 3) == 0
    keys = spark.createDataFrame([(1, 1), (1, 1), (None, 2)], "id int, p int")
    assert table.delete(F.lit(True), keys, ["id", "p"]) == 1
    assert rows_of(table.read()) == sorted([ROWS[1], ROWS[2], ROWS[4]], key=str)


def stop_in_the_middle(monkeypatch, kind, keep):
    """Let the next replacement write only the rows for which ``keep`` is true, then fail."""
    overwrite, stopped = kind._overwrite, []

    def stop(self, rows):
        if stopped:
            return overwrite(self, rows)
        stopped.append(True)
        overwrite(self, rows.filter(keep))
        raise RuntimeError("stopped between two partitions")

    monkeypatch.setattr(kind, "_overwrite", stop)


def test_interrupted_replacement_is_finished_on_opening(spark, table, monkeypatch):
    stop_in_the_middle(monkeypatch, StoredTable, F.col("p") == 1)
    with pytest.raises(RuntimeError):
        table.replace(table.read().filter("p < 3").withColumn("v", F.upper("v")), [(1,), (2,), (3,)])
    assert rows_of(StoredTable(spark, table.table).read()) == sorted([(i, v.upper(), p) for i, v, p in ROWS if p < 3], key=str)


SNAPSHOT = "customer_id long, customer_name string, email string, city string, state string, postal_code string, " \
           "phone string, snapshot_date date"


def snapshot(day, *cities):
    """Made-up customers 1, 2, ... who live in ``cities``."""
    return [(i + 1, "N", None, city, None, None, None, dt.date(2025, 1, day)) for i, city in enumerate(cities)]


def test_dimension_survives_a_stop_between_its_two_partitions(spark, monkeypatch):
    snaps = spark.createDataFrame(snapshot(1, "Oslo", "Rome") + snapshot(8, "Bern", "Rome", "Pisa"), SNAPSHOT)
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 8)]
    make = lambda name: DimensionTable(spark, f"{new_database(spark, name)}.dim", dimension_schema(snaps.schema))
    whole = apply_snapshots(make("test_whole"), snaps, days)
    dim = apply_snapshots(make("test_stopped"), snaps, days[:1])
    stop_in_the_middle(monkeypatch, StoredTable, F.col("effective_to").isNotNull())
    with pytest.raises(RuntimeError):
        apply_snapshots(dim, snaps, days[1:])
    opened = DimensionTable(spark, dim.table, dimension_schema(snaps.schema))
    assert rows_of(opened.read()) == rows_of(whole.read())
    assert rows_of(apply_snapshots(opened, snaps, days[1:]).read()) == rows_of(whole.read())


def test_snapshot_rows_without_a_key_are_refused(spark):
    snaps = spark.createDataFrame([(None, *snapshot(1, "Oslo")[0][1:])], SNAPSHOT)
    dim = DimensionTable(spark, f"{new_database(spark, 'test_null')}.dim", dimension_schema(snaps.schema))
    with pytest.raises(Exception, match="without customer_id"):
        dim.apply(snaps, dt.date(2025, 1, 1))


EVENT = "emp_id long, emp_name string, at timestamp_ntz"


def events(*rows):
    return [(key, name, dt.datetime(2025, 1, day)) for key, name, day in rows]


@pytest.mark.parametrize("mode", ["history", "latest"])
def test_change_flow_survives_a_stop_while_replacing(spark, tmp_path, monkeypatch, mode):
    first, second = events((1, "A", 1), (2, "B", 1), (3, "C", 1)), events((1, "D", 2), (2, "E", 3))
    flows = [ChangeFlow(spark, str(tmp_path / name), "emp_id", "at", ["emp_name"], mode=mode, buckets=2) for name in "ab"]
    for flow in flows:
        flow.apply_batch(spark.createDataFrame(first, EVENT), 0)
    flows[0].apply_batch(spark.createDataFrame(second, EVENT), 1)
    stop_in_the_middle(monkeypatch, StoredFolder, F.lit(False))
    with pytest.raises(RuntimeError):
        flows[1].apply_batch(spark.createDataFrame(second, EVENT), 1)
    again = ChangeFlow(spark, str(tmp_path / "b"), "emp_id", "at", ["emp_name"], mode=mode, buckets=2)
    again.apply_batch(spark.createDataFrame(second, EVENT), 1)
    assert rows_of(again.read()) == rows_of(flows[0].read())


def test_latest_rows_refuse_different_events_at_one_time(spark, tmp_path):
    flow = ChangeFlow(spark, str(tmp_path / "f"), "emp_id", "at", ["emp_name"], mode="latest", buckets=2)
    flow.apply_batch(spark.createDataFrame(events((1, "A", 1), (1, "A", 1), (1, None, 2)), EVENT), 0)
    assert [r.emp_name for r in flow.read().collect()] == [None]
    with pytest.raises(Exception, match="different events for emp_id 1"):
        flow.apply_batch(spark.createDataFrame(events((1, "B", 2)), EVENT), 1)


def test_running_totals_survive_a_failed_write(spark, tmp_path):
    land = tmp_path / "land"
    totals = RunningTotals(spark, f"{new_database(spark, 'test_failed')}.t", str(tmp_path / "ck"), ["emp_id"])
    run = lambda: totals.run(spark.readStream.schema(EVENT).option("recursiveFileLookup", "true").parquet(str(land)),
                             [F.count("*").alias("n")])
    spark.createDataFrame(events((1, "A", 1), (2, "B", 1), (3, "C", 1)), EVENT).write.parquet(str(land / "a"))
    run()
    spark.createDataFrame(events((1, "A", 2)), EVENT).write.parquet(str(land / "b"))
    spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # not available, so every write fails
    try:
        with pytest.raises(Exception):
            run()
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    run()
    assert rows_of(totals.read()) == [(1, 2), (2, 1), (3, 1)]


def test_snapshot_rows_keep_the_id_of_their_run(spark):
    row = {c: None for c in finance.SNAPSHOT_COLUMNS} | {finance.RUN: 202501, "GSV": 1}
    schema = ", ".join(f"{c} {'int' if c in (finance.RUN, 'GSV') else 'string'}" for c in finance.SNAPSHOT_COLUMNS)
    run = spark.createDataFrame([tuple(row.values())], schema)
    snapshots = finance.SnapshotTable(spark, f"{new_database(spark, 'test_run_id')}.s")
    finance.monthly_run(snapshots, run, 202501, run_id="first")
    finance.monthly_run(snapshots, run, 202501, run_id="second")
    assert [r._run_id for r in spark.table(snapshots.table).collect()] == ["second"]
    with pytest.raises(ValueError, match="extra"):
        finance.monthly_run(snapshots, run.withColumn("more", F.lit(1)), 202502)
