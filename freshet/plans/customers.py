"""Customer master jobs over ``customer_snapshots``: staging, the type-2
dimension (maintained snapshot by snapshot, or rebuilt in one pass for
reports), type-1 latest values, snapshot diffs and email quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.hashing import rows_differ
from freshet.functions.quality import email_is_valid
from freshet.operators.history import (KEY, SK, TRACKED, DimensionTable, change_feed, dimension_schema,
                                       history_violations, snapshot_history, snapshot_versions,
                                       stage_snapshots)
from freshet.operators.stored import StoredTable, upsert_latest
from freshet.operators.tables import add_surrogate_keys
from freshet.session import new_database, run_dir
from freshet.sources.tables import read_table, stream_table
from freshet.streaming.runner import run_available
from freshet.streaming.snapshots import SnapshotStream

SNAPSHOTS = "customer_snapshots"
AS_OF = dt.date(2025, 2, 1)


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SNAPSHOTS)


def snapshot_dates(snapshots: DataFrame) -> list:
    """Distinct snapshot dates in ascending order (one small value per date)."""
    return [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def customer_snapshot_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct snapshot rows with effective_from and the tracked-column record hash."""
    return stage_snapshots(_snapshots(spark, source_dir))


_TRACKED_SQL = ", ".join(TRACKED)
_HASH_SQL = f"md5(concat_ws('||', {_TRACKED_SQL}))"

CUSTOMER_SNAPSHOT_STAGE_SQL = f"""
SELECT DISTINCT customer_id, {_TRACKED_SQL}, snapshot_date, snapshot_date AS effective_from,
       {_HASH_SQL} AS record_hash
FROM customer_snapshots
"""


def apply_snapshots(dim: DimensionTable, snapshots: DataFrame, dates: list) -> DimensionTable:
    """Apply the snapshot of each date in ``dates`` (ascending) to ``dim``."""
    for d in dates:
        dim.apply(snapshots.filter(F.col("snapshot_date") == F.lit(d)), d)
    return dim


def new_customer_dimension(spark: SparkSession, snapshots: DataFrame, name: str) -> DimensionTable:
    table = f"{new_database(spark, name)}.customer_dim"
    return DimensionTable(spark, table, dimension_schema(snapshots.schema))


def customer_dim_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the dimension from the earliest snapshot; the load is run twice to
    show that repeating it adds and changes nothing."""
    snaps = _snapshots(spark, source_dir)
    dates = snapshot_dates(snaps)
    dim = new_customer_dimension(spark, snaps, "customer_dim_initial")
    apply_snapshots(dim, snaps, dates[:1] * 2)
    return dim.read()


def customer_dim_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the type-2 dimension by applying every snapshot in date order.

    Each apply reads only current versions and writes the current partition and
    the partition of versions it closes. The last snapshot is applied a second
    time, which leaves the dimension unchanged.
    """
    snaps = _snapshots(spark, source_dir)
    dates = snapshot_dates(snaps)
    dim = new_customer_dimension(spark, snaps, "customer_dim")
    apply_snapshots(dim, snaps, dates + dates[-1:])
    return dim.read()


_VERSIONS_CTE = f"""
rows AS (SELECT DISTINCT customer_id, {_TRACKED_SQL}, snapshot_date FROM customer_snapshots),
marked AS (
  SELECT *, row_number() OVER w = 1
            {''.join(f" OR {c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)} AS opens
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
versions AS (
  SELECT customer_id, {_TRACKED_SQL}, snapshot_date AS effective_from,
         lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS effective_to
  FROM marked WHERE opens),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY effective_from, customer_id) AS BIGINT) AS customer_sk,
         customer_id, {_TRACKED_SQL}, effective_from, effective_to,
         effective_to IS NULL AS is_current, {_HASH_SQL} AS record_hash
  FROM versions)
"""

CUSTOMER_DIM_SCD2_SQL = f"WITH {_VERSIONS_CTE} SELECT * FROM dim"

CUSTOMER_DIM_INITIAL_LOAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id, {_TRACKED_SQL},
       snapshot_date AS effective_from, CAST(NULL AS DATE) AS effective_to, TRUE AS is_current,
       {_HASH_SQL} AS record_hash
FROM (SELECT DISTINCT customer_id, {_TRACKED_SQL}, snapshot_date FROM customer_snapshots
      WHERE snapshot_date = (SELECT min(snapshot_date) FROM customer_snapshots)) t
"""


def customer_dim_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current attributes per customer and the date they took effect."""
    versions = snapshot_versions(_snapshots(spark, source_dir))
    return versions.filter(F.col("is_current")).select(
        KEY, *TRACKED, F.col("effective_from").alias("current_since"))


CUSTOMER_DIM_CURRENT_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT customer_id, {_TRACKED_SQL}, effective_from AS current_since FROM versions WHERE effective_to IS NULL
"""


def latest_rows(snapshots: DataFrame, date_name: str) -> DataFrame:
    """Each customer's row in the latest snapshot containing it.

    ``max_by`` over a struct combines partially before the shuffle on the key,
    so no per-customer sort or window is needed.
    """
    packed = F.struct(*[F.col(c) for c in TRACKED])
    return (snapshots.groupBy(KEY)
            .agg(F.max_by(packed, F.col("snapshot_date")).alias("_row"),
                 F.max("snapshot_date").alias(date_name))
            .select(KEY, *[F.col(f"_row.{c}").alias(c) for c in TRACKED], date_name))


def customer_dim_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer attributes valid on ``as_of``: the row of the latest snapshot on or before it."""
    snaps = _snapshots(spark, source_dir).filter(F.col("snapshot_date") <= F.lit(as_of))
    return latest_rows(snaps, "_last").select(KEY, *TRACKED, F.lit(as_of).alias("as_of"))


CUSTOMER_DIM_AS_OF_SQL = f"""
SELECT customer_id, {_TRACKED_SQL}, DATE '{AS_OF.isoformat()}' AS as_of FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS rn
  FROM customer_snapshots WHERE snapshot_date <= DATE '{AS_OF.isoformat()}') t
WHERE rn = 1
"""


def customer_latest_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 table: latest values per customer, never deleted."""
    return latest_rows(_snapshots(spark, source_dir), "last_snapshot_date")


CUSTOMER_LATEST_SCD1_SQL = f"""
SELECT customer_id, {_TRACKED_SQL}, snapshot_date AS last_snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS rn
  FROM customer_snapshots) t
WHERE rn = 1
"""


def customer_dim_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the type-2 laws in the maintained dimension (empty when correct)."""
    dim = customer_dim_scd2(spark, source_dir)
    return history_violations(dim, KEY, SK, "effective_from", "effective_to", F.col("is_current"))


# A correct dimension has no violations.
CUSTOMER_DIM_INTEGRITY_SQL = """
SELECT CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS violation WHERE FALSE
"""


def customer_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, deletes and updates between each snapshot and the previous one.

    Each row is shifted to the next snapshot date of the table and joined with
    that date's rows on (customer_id, date): one shuffle join, no per-date loop.
    """
    snaps = _snapshots(spark, source_dir)
    dates = snapshot_dates(snaps)
    rows = snaps.select(KEY, *TRACKED, "snapshot_date").dropDuplicates()
    if len(dates) < 2:
        return rows.limit(0).select("snapshot_date", KEY, F.lit("").alias("change_type"),
                                    F.array().cast("array<string>").alias("changed_columns"))
    following = F.create_map(*[x for p, n in zip(dates, dates[1:]) for x in (F.lit(p), F.lit(n))])
    prev = rows.withColumn("snapshot_date", following[F.col("snapshot_date")]).filter(
        F.col("snapshot_date").isNotNull())
    cur = rows.filter(F.col("snapshot_date") > F.lit(dates[0]))
    # Presence flags: a side is present when the join found a row for it.
    j = (cur.withColumn("_c", F.lit(True)).alias("c")
         .join(prev.withColumn("_p", F.lit(True)).alias("p"), [KEY, "snapshot_date"], "full"))
    in_c, in_p = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    diffs = F.filter(F.array(*[F.when(~F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}")), F.lit(c))
                               for c in TRACKED]), lambda x: x.isNotNull())
    change = (F.when(in_c & ~in_p, "insert").when(in_p & ~in_c, "delete")
              .when(rows_differ("c", "p", TRACKED), "update"))
    empty = F.array().cast("array<string>")
    out = j.select("snapshot_date", KEY, change.alias("change_type"),
                   F.when(in_c & in_p, diffs).otherwise(empty).alias("changed_columns"))
    return out.filter(F.col("change_type").isNotNull())


CUSTOMER_SNAPSHOT_DIFF_SQL = f"""
WITH rows AS (SELECT DISTINCT customer_id, {_TRACKED_SQL}, snapshot_date FROM customer_snapshots),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
      FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
c AS (SELECT r.* FROM rows r JOIN d USING (snapshot_date) WHERE d.prev_date IS NOT NULL),
p AS (SELECT r.*, d.snapshot_date AS next_date FROM rows r JOIN d ON r.snapshot_date = d.prev_date)
SELECT snapshot_date, customer_id, change_type, changed_columns FROM (
  SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date,
         coalesce(c.customer_id, p.customer_id) AS customer_id,
         CASE WHEN p.customer_id IS NULL THEN 'insert'
              WHEN c.customer_id IS NULL THEN 'delete'
              WHEN {' OR '.join(f"c.{x} IS DISTINCT FROM p.{x}" for x in TRACKED)} THEN 'update' END AS change_type,
         CASE WHEN c.customer_id IS NOT NULL AND p.customer_id IS NOT NULL
              THEN list_filter([{', '.join(f"CASE WHEN c.{x} IS DISTINCT FROM p.{x} THEN '{x}' END" for x in TRACKED)}], lambda x: x IS NOT NULL)
              ELSE CAST([] AS VARCHAR[]) END AS changed_columns
  FROM c FULL JOIN p ON c.customer_id = p.customer_id AND c.snapshot_date = p.next_date) t
WHERE change_type IS NOT NULL
"""


def customer_dim_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted and updated dimension rows per applied snapshot date."""
    return change_feed(snapshot_history(_snapshots(spark, source_dir)))


CUSTOMER_DIM_CHANGES_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT effective_from AS applied_date, 'insert' AS change_type, customer_sk, customer_id, effective_from,
       CAST(NULL AS DATE) AS effective_to, TRUE AS is_current, record_hash FROM dim
UNION ALL
SELECT effective_to, 'update_preimage', customer_sk, customer_id, effective_from,
       CAST(NULL AS DATE), TRUE, record_hash FROM dim WHERE effective_to IS NOT NULL
UNION ALL
SELECT effective_to, 'update_postimage', customer_sk, customer_id, effective_from,
       effective_to, FALSE, record_hash FROM dim WHERE effective_to IS NOT NULL
"""


def customer_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions, first and last sighting and missed snapshots per customer."""
    snaps = _snapshots(spark, source_dir)
    dates = snapshot_dates(snaps)
    versions = snapshot_versions(snaps).groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    seen = snaps.groupBy(KEY).agg(F.min("snapshot_date").alias("first_seen"),
                                  F.max("snapshot_date").alias("last_seen"),
                                  F.countDistinct("snapshot_date").alias("_n"))
    all_dates = F.array(*[F.lit(d) for d in dates])
    later = F.size(F.filter(all_dates, lambda d: d > F.col("first_seen")))
    return (versions.join(seen, KEY)
            .select(KEY, "versions", "first_seen", "last_seen",
                    (later - (F.col("_n") - 1)).cast("long").alias("missing_snapshots")))


CUSTOMER_VERSION_COUNTS_SQL = f"""
WITH {_VERSIONS_CTE},
seen AS (SELECT customer_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
                count(DISTINCT snapshot_date) AS n FROM customer_snapshots GROUP BY customer_id),
alld AS (SELECT DISTINCT snapshot_date FROM customer_snapshots)
SELECT s.customer_id, CAST((SELECT count(*) FROM versions v WHERE v.customer_id = s.customer_id) AS BIGINT) AS versions,
       first_seen, last_seen,
       CAST((SELECT count(*) FROM alld WHERE alld.snapshot_date > s.first_seen) - (n - 1) AS BIGINT)
         AS missing_snapshots
FROM seen s
"""


def customer_email_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every snapshot row with a flag for a validly shaped email."""
    return _snapshots(spark, source_dir).select(
        KEY, "snapshot_date", "email", email_is_valid(F.col("email")).alias("email_valid"))


def customer_email_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid, invalid and missing emails per snapshot date."""
    valid = email_is_valid(F.col("email"))
    return (_snapshots(spark, source_dir).groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(valid).alias("valid_emails"),
                 F.count_if(~valid & F.col("email").isNotNull()).alias("invalid_emails"),
                 F.count_if(F.col("email").isNull()).alias("null_emails")))


# DuckDB's regexp_full_match anchors at both ends and gives the same answers
# as the Java pattern above, including the one optional final line feed.
_EMAIL_SQL = "coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}\\n?'), false)"

CUSTOMER_EMAIL_CHECK_SQL = f"""
SELECT customer_id, snapshot_date, email, {_EMAIL_SQL} AS email_valid FROM customer_snapshots
"""

CUSTOMER_EMAIL_QUALITY_SQL = f"""
SELECT snapshot_date, count(*) AS total_rows,
       count(*) FILTER (WHERE {_EMAIL_SQL}) AS valid_emails,
       count(*) FILTER (WHERE NOT {_EMAIL_SQL} AND email IS NOT NULL) AS invalid_emails,
       count(*) FILTER (WHERE email IS NULL) AS null_emails
FROM customer_snapshots GROUP BY snapshot_date
"""


def customer_dim_scd2_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 dimension maintained from ``customer_snapshots`` read as a
    stream; run twice to show that a restart with nothing new changes nothing."""
    snaps = _snapshots(spark, source_dir)
    dim = new_customer_dimension(spark, snaps, "customer_dim_stream")
    flow = SnapshotStream(dim, f"{run_dir(spark, 'customer_dim_stream')}/checkpoint")
    for _ in range(2):
        flow.run(stream_table(spark, source_dir, SNAPSHOTS, maxFileAge="36500d"))
    return dim.read()


CUSTOMER_DIM_SCD2_STREAM_SQL = CUSTOMER_DIM_SCD2_SQL


def customer_history_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 history in reading order: a customer's versions together, oldest first."""
    numbered = add_surrogate_keys(snapshot_history(_snapshots(spark, source_dir)), [KEY, "effective_from"], "position")
    return numbered.orderBy("position").select("position", SK, "city", "phone", "effective_from", "effective_to",
                                               "is_current")


CUSTOMER_HISTORY_ORDERED_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT row_number() OVER (ORDER BY customer_id, effective_from) AS position, customer_sk, city, phone,
       effective_from, effective_to, is_current
FROM dim ORDER BY position
"""

VALID_EMAILS = "customers_with_valid_email"


class MailingList:
    """Each customer's latest valid email address, kept from a stream of snapshot rows.

    Rows without a valid address never reach the list, so they cannot overwrite one.
    """

    def __init__(self, spark: SparkSession, table: str, checkpoint: str):
        self.spark, self.table, self.checkpoint = spark, table, checkpoint

    def run(self, snapshots: DataFrame) -> None:
        """Apply what the stream has not delivered before, read through a named view."""
        snapshots.filter(email_is_valid(F.col("email"))).createOrReplaceTempView(VALID_EMAILS)
        rows = self.spark.sql(f"SELECT {KEY}, customer_name, email, snapshot_date AS valid_on FROM {VALID_EMAILS}")
        run_available(rows, self.checkpoint, self.apply_batch)
        self.spark.catalog.dropTempView(VALID_EMAILS)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        upsert_latest(self.spark, self.table, rows, KEY, ["valid_on"])

    def read(self) -> DataFrame:
        return StoredTable(self.spark, self.table).read().select(KEY, "customer_name", "email", "valid_on")


def customer_mailing_list_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mailing list after the whole stream; the second run finds nothing new."""
    mailing = MailingList(spark, f"{new_database(spark, 'mailing_list')}.mailing_list",
                          f"{run_dir(spark, 'mailing_list')}/checkpoint")
    for _ in range(2):
        mailing.run(stream_table(spark, source_dir, SNAPSHOTS, maxFileAge="36500d"))
    return mailing.read()


CUSTOMER_MAILING_LIST_STREAM_SQL = f"""
SELECT customer_id, customer_name, email, snapshot_date AS valid_on FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS rn
  FROM customer_snapshots WHERE {_EMAIL_SQL}) t
WHERE rn = 1
"""
