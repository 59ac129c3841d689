import pytest
from pyspark.sql import functions as F

from freshet.plans import customers as cu
from freshet.session import new_database
from freshet.streaming.fan_in import FanInTarget
from freshet.streaming.snapshots import SnapshotStream
from freshet.streaming.totals import CorrectedTotals
from tests.oracle import canonical


def _increments(df, order, n):
    """Split ``df`` into ``n`` consecutive increments of ``order`` (cutting anywhere)."""
    rows = df.orderBy(*order).collect()
    step = -(-len(rows) // n)
    return [rows[i:i + step] for i in range(0, len(rows), step)]


def test_fan_in_flows_do_not_lose_rows(spark, tmp_path):
    schema = "sale_id long, feed string"
    target = FanInTarget(spark, str(tmp_path / "target"), spark.createDataFrame([], schema).schema,
                         ["alder", "birch"])
    target.create()
    assert target.read().count() == 0
    land = tmp_path / "land"
    spark.createDataFrame([(1, "alder"), (1, "alder"), (2, "birch"), (3, "store")], schema) \
        .write.parquet(str(land / "a"))

    def feed(name):
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
            .parquet(str(land)).filter(F.col("feed") == name)

    target.run_flow("alder", feed("alder"))
    spark.createDataFrame([(4, "birch"), (5, "alder")], schema).write.parquet(str(land / "b"))
    target.run_flow("birch", feed("birch"))
    target.run_flow("birch", feed("birch"))
    assert sorted(tuple(r) for r in target.read().collect()) == [
        (1, "alder"), (1, "alder"), (2, "birch"), (4, "birch")]
    target.run_flow("alder", feed("alder"))
    assert sorted(r.sale_id for r in target.read().collect()) == [1, 1, 2, 4, 5]


def test_snapshot_stream_split_inside_snapshots(spark, sf_small, tmp_path):
    snaps = spark.read.parquet(f"{sf_small}/customer_snapshots.parquet")
    dim = cu.new_customer_dimension(spark, snaps, "test_stream")
    flow = SnapshotStream(dim, str(tmp_path / "ck"))
    land = tmp_path / "land"
    parts = _increments(snaps, ["snapshot_date", "customer_id"], 5)
    for i, part in enumerate(parts):
        spark.createDataFrame(part, snaps.schema).write.parquet(str(land / f"inc{i}"))
        flow.run(spark.readStream.schema(snaps.schema).option("recursiveFileLookup", "true").parquet(str(land)))
    flow.apply_batch(spark.createDataFrame(parts[-1], snaps.schema), 0)  # a replayed increment
    flow.apply_batch(spark.createDataFrame(parts[1], snaps.schema), 1)  # an old replay
    assert canonical(dim.read().collect()) == canonical(cu.customer_dim_scd2(spark, sf_small).collect())
    # Made up: a customer of the first snapshot who arrives after all others were applied.
    late = {**parts[0][0].asDict(), "customer_id": -1}
    with pytest.raises(ValueError, match="arrived after"):
        flow.apply_batch(spark.createDataFrame([late], snaps.schema), 99)


def test_corrected_totals_take_back_what_a_row_added(spark):
    # Sale, time of delivery, store, revenue; later deliveries correct earlier ones.
    rows = [(1, 1, 10, 100), (1, 2, 20, 50), (2, 1, 10, 7), (2, 3, 10, None), (3, 5, None, 1), (3, 2, 20, 9), (4, 1, 30, None)]
    want = [(10, None, 1), (20, 50, 1), (30, None, 1), (None, 1, 1)]
    schema = "sale long, at int, store long, revenue int"
    for batches in ([rows], [rows[:2], rows[2:5], rows[5:]], [rows[4:], rows[1:4], rows[:1]]):
        totals = CorrectedTotals(spark, new_database(spark, "test_corrected"), "", "sale", ["at"], "store", "revenue")
        for number, batch in enumerate(batches):
            for _ in range(2):  # every batch is replayed
                totals.apply_batch(spark.createDataFrame(batch, schema), number)
        assert sorted(map(tuple, totals.read().collect()), key=str) == sorted(want, key=str)
