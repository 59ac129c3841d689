import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.functions.quality import email_is_valid
from freshet.operators.history import DimensionTable, attach_version, dimension_schema, snapshot_history
from freshet.plans import customers as cu
from freshet.session import new_database
from tests.oracle import assert_matches, canonical

CASES = [
    (cu.customer_snapshot_stage, cu.CUSTOMER_SNAPSHOT_STAGE_SQL),
    (cu.customer_dim_initial_load, cu.CUSTOMER_DIM_INITIAL_LOAD_SQL),
    (cu.customer_dim_scd2, cu.CUSTOMER_DIM_SCD2_SQL),
    (cu.customer_dim_current, cu.CUSTOMER_DIM_CURRENT_SQL),
    (cu.customer_dim_as_of, cu.CUSTOMER_DIM_AS_OF_SQL),
    (cu.customer_latest_scd1, cu.CUSTOMER_LATEST_SCD1_SQL),
    (cu.customer_snapshot_diff, cu.CUSTOMER_SNAPSHOT_DIFF_SQL),
    (cu.customer_dim_changes, cu.CUSTOMER_DIM_CHANGES_SQL),
    (cu.customer_version_counts, cu.CUSTOMER_VERSION_COUNTS_SQL),
    (cu.customer_email_check, cu.CUSTOMER_EMAIL_CHECK_SQL),
    (cu.customer_email_quality, cu.CUSTOMER_EMAIL_QUALITY_SQL),
    (cu.customer_history_ordered, cu.CUSTOMER_HISTORY_ORDERED_SQL),
    (cu.customer_mailing_list_stream, cu.CUSTOMER_MAILING_LIST_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql)


def test_integrity_is_empty(spark, sf_small):
    assert cu.customer_dim_integrity(spark, sf_small).count() == 0


SCHEMA = ("customer_id long, customer_name string, email string, city string, state string, "
          "postal_code string, phone string, snapshot_date date")
D1, D2, D3 = dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 1, 20)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_back_and_forth_and_missing_key(spark):
    rows = [
        (1, "Ann", "a@x.io", "Oslo", None, "1", "p", D1),
        (1, "Ann", "a@x.io", "Oslo", None, "1", "p", D1),  # identical repeat
        (2, "Bo", None, None, "X", "2", "q", D1),
        (1, "Ann", "a@x.io", "Rome", None, "1", "p", D2),
        (2, "Bo", None, "X", None, "2", "q", D2),  # swap keeps the hash, still a change
        (3, "Cy", "c@x.io", "Pisa", "PI", "3", "r", D2),
        (1, "Ann", "a@x.io", "Oslo", None, "1", "p", D3),  # back to the first city
        (3, "Cy", "c@x.io", "Pisa", "PI", "3", "r", D3),
        # customer 2 is missing from D3 and stays current
    ]
    snaps = _rows(spark, rows)
    dim = DimensionTable(spark, f"{new_database(spark, 'test_dim')}.dim", dimension_schema(snaps.schema))
    cu.apply_snapshots(dim, snaps, [D1, D2, D3, D3])
    got = canonical(dim.read().collect())
    want = canonical(snapshot_history(snaps).collect())
    assert got == want
    by_key = {}
    for r in dim.read().collect():
        by_key.setdefault(r.customer_id, []).append(r)
    assert len(by_key[1]) == 3 and len(by_key[2]) == 2 and len(by_key[3]) == 1
    assert sorted(r.customer_sk for r in dim.read().collect()) == [1, 2, 3, 4, 5, 6]
    swapped = sorted(by_key[2], key=lambda r: r.effective_from)
    assert swapped[0].record_hash == swapped[1].record_hash
    assert swapped[1].is_current and swapped[1].effective_to is None


def test_two_different_rows_for_one_customer_and_date_are_refused(spark):
    # Made up: the same customer in two cities on one day.
    snaps = _rows(spark, [(1, "Ann", None, city, None, "1", "p", D1) for city in ("Oslo", None)])
    dim = DimensionTable(spark, f"{new_database(spark, 'test_conflict')}.dim", dimension_schema(snaps.schema))
    with pytest.raises(Exception, match="different snapshot rows for customer_id 1"):
        dim.apply(snaps, D1)
    assert dim.read().count() == 0


def test_redo_of_a_split_date_gives_single_apply_keys(spark):
    rows = [(i, f"n{i}", None, "c", None, None, None, D1) for i in (5, 1, 9)]
    rows += [(i, f"m{i}", None, "c", None, None, None, D2) for i in (9, 4, 1, 7)]
    snaps = _rows(spark, rows)
    schema = dimension_schema(snaps.schema)
    whole = DimensionTable(spark, f"{new_database(spark, 'test_whole')}.dim", schema)
    cu.apply_snapshots(whole, snaps, [D1, D2])
    split = DimensionTable(spark, f"{new_database(spark, 'test_split')}.dim", schema)
    d2 = snaps.filter(F.col("snapshot_date") == D2)
    split.apply(snaps.filter(F.col("snapshot_date") == D1), D1)
    split.apply(d2.filter("customer_id in (9, 7)"), D2)
    split.apply(d2.filter("customer_id in (4, 1)"), D2, redo=True)
    split.apply(d2.filter("customer_id in (4)"), D2, redo=True)  # a replayed increment
    assert canonical(split.read().collect()) == canonical(whole.read().collect())


def test_erased_customers_stay_erased(spark, tmp_path):
    # Made-up people; customers 1 and 4 ask to be erased after the second snapshot.
    person = lambda i, city, day: (i, f"secret {i}", f"s{i}@x.org", city, None, "1", "p", day)
    snaps = _rows(spark, [person(i, "Oslo", D1) for i in (1, 2, 3)] + [person(i, "Rome", D2) for i in (1, 2, 4)]
                  + [person(i, "Bern", D3) for i in (1, 2, 4, 5)])
    make = lambda name: DimensionTable(spark, f"{new_database(spark, name)}.dim", dimension_schema(snaps.schema))
    dim, plain = make("test_erasure"), cu.apply_snapshots(make("test_plain"), snaps, [D1, D2])
    cu.apply_snapshots(dim, snaps, [D1, D2])
    requests = dim.read().filter("customer_id in (1, 4)")
    assert dim.erase(requests) == 3 and dim.erase(requests) == 0
    late = _rows(spark, [person(1, "Pisa", D2), person(3, "Pisa", D2)])
    dim.apply(late, D2, redo=True)  # the rest of the second snapshot arrives after the erasure
    plain.apply(late.filter("customer_id = 3"), D2, redo=True)
    kept = ["customer_sk", "customer_id", "effective_from", "effective_to", "is_current"]
    assert canonical(dim.read().select(kept).collect()) == canonical(plain.read().select(kept).collect())
    cu.apply_snapshots(dim, snaps, [D3, D3])
    rows = dim.read().collect()
    erased = [r for r in rows if r.customer_id in (1, 4)]
    assert {tuple(r[c] for c in cu.TRACKED) for r in erased} == {(None,) * 6}
    assert {r.record_hash for r in erased} == {"d41d8cd98f00b204e9800998ecf8427e"}
    assert [(r.customer_id, r.effective_from) for r in erased if r.is_current] in ([(1, D2), (4, D2)], [(4, D2), (1, D2)])
    assert sorted(r.customer_sk for r in rows) == list(range(1, len(rows) + 1))
    assert dim.not_applied(snaps.filter(F.col("snapshot_date") == D2), D2).count() == 0
    assert spark.read.parquet(dim.stored.location).filter("customer_name in ('secret 1', 'secret 4')").isEmpty()


def test_email_shapes(spark):
    # Made-up addresses for the test.
    cases = [("a.b+c@ex-ample.co", True), ("A@B.CD", True), ("a@b.co\n", True), ("a@b.co\r\n", False),
             ("a@b.co\n\n", False), ("a@b.c", False), ("a@@b.co", False), ("a b@c.de", False),
             (" a@b.co", False), ("ä@b.co", False), ("a@bco", False), ("", False), (None, False)]
    df = spark.createDataFrame([(e,) for e, _ in cases], "email string")
    got = [r.v for r in df.select(email_is_valid(F.col("email")).alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_history_is_returned_in_order(spark, sf_small):
    rows = cu.customer_history_ordered(spark, sf_small).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = {r.customer_sk: r.customer_id for r in cu.customer_dim_scd2(spark, sf_small).collect()}
    order = [(keys[r.customer_sk], r.effective_from) for r in rows]
    assert order == sorted(order)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_mailing_list_in_any_order(spark, tmp_path, order):
    # Made-up addresses; the second and third rows of customer 1 have none that is valid.
    snaps = [[(1, "A", "a@b.org", D1), (2, "B", "no address", D1)], [(1, "Z", None, D2), (2, "B", "b@b.org", D2)],
             [(1, "Z", "a@@b", D3), (2, "C", "b@b.org", D3), (3, "D", None, D3)]]
    schema = "customer_id long, customer_name string, email string, snapshot_date date"
    mailing = cu.MailingList(spark, f"{new_database(spark, 'test_mailing')}.m", str(tmp_path / "ck"))
    for i in order:
        spark.createDataFrame(snaps[i], schema).write.parquet(str(tmp_path / "in" / str(i)))
        mailing.run(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
    assert sorted(map(tuple, mailing.read().collect())) == [(1, "A", "a@b.org", D1), (2, "C", "b@b.org", D3)]


def test_versions_on_a_date_with_a_very_frequent_customer(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    versions = [(1, day(5 * i), day(5 * i + 5) if i < 9 else None, f"city {i}") for i in range(1, 10)]
    versions += [(2, day(3), day(6), "gone"), (3, day(0), None, None)]
    history = spark.createDataFrame(versions, "customer_id long, effective_from date, effective_to date, city string")
    facts = [(i, 1, day(i % 60)) for i in range(600)] + [(700 + i, 2, day(i)) for i in range(9)]
    facts += [(800, 3, day(0)), (801, 4, day(1)), (802, None, day(1)), (803, 1, None)]
    got = attach_version(spark.createDataFrame(facts, "n long, customer_id long, day date"), history, "day", ["city"],
                         partitions=7)
    valid = lambda key, on: next((city for k, a, b, city in versions if k == key and on and a <= on and (not b or on < b)), None)
    assert sorted(map(tuple, got.collect())) == sorted((n, k, on, valid(k, on)) for n, k, on in facts)
