import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators.stored import upsert_latest
from freshet.operators.tables import (add_surrogate_keys, append_merge_schema, assert_same_columns,
                                      create_table_like, delete_where, materialize, replace_table,
                                      update_matched)
from freshet.session import new_database


def test_surrogate_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("v"))
    out = add_surrogate_keys(df, ["k"], "sk", start=41, partitions=7).collect()
    assert sorted(r.sk for r in out) == list(range(42, 1042))
    assert all(r.sk == r.k + 42 for r in out)


def test_update_matched_only_touches_matches(spark):
    target = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True)], "k int, v string, cur boolean")
    source = spark.createDataFrame([(1, "a"), (2, "z"), (9, "n")], "k int, v string")
    out = update_matched(target, source, ["k"], {"cur": F.lit(False)},
                         condition=F.col("target.v") != F.col("source.v"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", True), (2, "b", False), (3, "c", True)]
    twice = source.unionByName(spark.createDataFrame([(2, "y")], "k int, v string"))
    with pytest.raises(ValueError):
        update_matched(target, twice, ["k"], {"cur": F.lit(False)})


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "p int")
    assert sorted((r.p for r in delete_where(df, F.col("p") > 2).collect()), key=str) == [1, None]


def test_append_merge_schema_widens(spark):
    table = f"{new_database(spark, 'test_append')}.t"
    assert append_merge_schema(spark, spark.createDataFrame([(1, "a")], "id int, name string"), table) == 1
    wide = spark.createDataFrame([(2, "b", "food"), (3, "c", None)], "id int, name string, category string")
    assert append_merge_schema(spark, wide, table) == 2
    rows = sorted(tuple(r) for r in spark.table(table).select("id", "name", "category").collect())
    assert rows == [(1, "a", None), (2, "b", "food"), (3, "c", None)]


def test_upsert_latest_is_order_free_and_replay_safe(spark):
    table = f"{new_database(spark, 'test_upsert')}.t"
    ts = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    inc1 = spark.createDataFrame([(1, ts[1], "new"), (2, ts[0], "only")], "k int, at timestamp_ntz, v string")
    inc2 = spark.createDataFrame([(1, ts[0], "old"), (3, ts[2], "late")], "k int, at timestamp_ntz, v string")
    upsert_latest(spark, table, inc1, "k", ["at"])
    upsert_latest(spark, table, inc2, "k", ["at"])
    upsert_latest(spark, table, inc2, "k", ["at"])
    assert sorted((r.k, r.v) for r in spark.table(table).collect()) == [(1, "new"), (2, "only"), (3, "late")]


def test_materialize_replace_and_schema_checks(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    back = materialize(df, str(tmp_path / "m"))
    assert back.collect() == df.collect()
    table = f"{new_database(spark, 'test_replace')}.t"
    create_table_like(spark, table, df.schema)
    replace_table(spark, df, table)
    replace_table(spark, spark.table(table).withColumn("v", F.upper("v")), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "A")]
    assert_same_columns(df, df.select("v", "id"))
    with pytest.raises(ValueError):
        assert_same_columns(df, df.drop("v"))
