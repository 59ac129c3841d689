"""Type-2 dimension history from full snapshots.

Two equivalent ways to build it:

* :func:`snapshot_versions` replays every snapshot at once as the event history
  of the snapshot rows (range-partitioned, so no key is windowed whole); used
  by reports over the whole history.
* :func:`apply_snapshot` applies one snapshot date to a stored dimension: only
  current versions are joined with the snapshot and new versions get surrogate
  keys after the current maximum. Applying snapshots in date order gives
  exactly the rows and keys of :func:`snapshot_history`.

The stored dimension is partitioned by ``effective_to``: current versions live
in the NULL partition, closed ones in the partition of the day they closed.
Applying date ``d`` replaces only the current partition and partition ``d``, so
closed history is never read or rewritten. An apply that stops between the two is
finished when the dimension is opened again (:class:`StoredTable`).

Keys whose personal data was erased are kept in a table of their own beside the
dimension, so that later snapshots cannot bring the data back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.functions.hashing import record_hash, rows_differ
from freshet.operators.cdc import END, PART, START, event_history, with_neighbours
from freshet.operators.stored import StoredTable
from freshet.operators.tables import add_surrogate_keys, create_table_like

KEY = "customer_id"
TRACKED = ["customer_name", "email", "city", "state", "postal_code", "phone"]
SNAPSHOT_DATE = "snapshot_date"
SK = "customer_sk"


def dimension_columns(key: str = KEY, tracked: Sequence[str] = TRACKED, sk: str = SK) -> list[str]:
    return [sk, key, *tracked, "effective_from", "effective_to", "is_current", "record_hash"]


def dimension_schema(snapshot_schema: T.StructType, key: str = KEY, tracked: Sequence[str] = TRACKED,
                     sk: str = SK) -> T.StructType:
    fields = [T.StructField(sk, T.LongType())]
    fields += [T.StructField(c, snapshot_schema[c].dataType) for c in [key, *tracked]]
    fields += [T.StructField("effective_from", T.DateType()), T.StructField("effective_to", T.DateType()),
               T.StructField("is_current", T.BooleanType()), T.StructField("record_hash", T.StringType())]
    return T.StructType(fields)


def stage_snapshots(snapshots: DataFrame, tracked: Sequence[str] = TRACKED,
                    date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """Distinct snapshot rows with ``effective_from`` and the tracked-column ``record_hash``."""
    return (snapshots.dropDuplicates()
            .withColumn("effective_from", F.col(date_col))
            .withColumn("record_hash", record_hash(tracked)))


def snapshot_versions(snapshots: DataFrame, key: str = KEY, tracked: Sequence[str] = TRACKED,
                      date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """All versions (without surrogate keys) after applying every snapshot in date order.

    A row opens a version when it differs from the key's previous snapshot row
    (NULL equal to NULL); the version ends where the key's next version starts.
    Keys missing from a snapshot are untouched, so A -> B -> A is three versions.
    This is the event history of the snapshot rows sequenced by date.
    """
    versions = event_history(snapshots, key, date_col, tracked)
    return versions.select(key, *tracked, F.col(START).alias("effective_from"), F.col(END).alias("effective_to"),
                           F.col(END).isNull().alias("is_current"), record_hash(tracked).alias("record_hash"))


def snapshot_history(snapshots: DataFrame, key: str = KEY, tracked: Sequence[str] = TRACKED,
                     date_col: str = SNAPSHOT_DATE, sk: str = SK) -> DataFrame:
    """:func:`snapshot_versions` numbered densely by (effective_from, key)."""
    versions = snapshot_versions(snapshots, key, tracked, date_col)
    return add_surrogate_keys(versions, ["effective_from", key], sk).select(
        *dimension_columns(key, tracked, sk))


def apply_snapshot(current: DataFrame, snapshot: DataFrame, as_of, max_sk: int, key: str = KEY,
                   tracked: Sequence[str] = TRACKED, sk: str = SK, reopened: DataFrame | None = None) -> DataFrame:
    """Versions that applying one snapshot (rows of one date) writes.

    ``current`` holds the dimension's current versions, ``max_sk`` the largest
    surrogate key given so far. Returns the new current versions plus the
    versions closed at ``as_of``. A current version that differs from its
    snapshot row is closed at ``as_of`` and a new version opens; new keys get a
    first version. Keys missing from the snapshot and unchanged keys keep their
    version, so re-applying the same snapshot changes nothing. Two different rows
    for one key raise an error, as either could be the right one, and so does a row
    without a key. Keys in ``reopened`` get a new version even if nothing differs.

    The full join of current versions and snapshot rows (one shuffle on the
    key) is staged once in the checkpoint folder with its change flags; kept
    and opened versions both read that stage, so the result never reads
    ``current`` lazily and may overwrite the partitions it came from.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    cols = dimension_columns(key, tracked, sk)
    snap_cols = [key, *tracked]
    low, high = F.col("_low"), F.col("_high")
    conflict = F.raise_error(F.concat(F.lit(f"different snapshot rows for {key} "), F.col(key).cast("string")))
    snap = (snapshot.groupBy(key).agg(F.min(F.struct(*tracked)).alias("_low"), F.max(F.struct(*tracked)).alias("_high"))
            .select(key, F.when(F.col(key).isNull(), F.raise_error(F.lit(f"snapshot row without {key}")))
                    .when(low.eqNullSafe(high), low).otherwise(conflict).alias("_row"))
            .select(key, "_row.*").withColumn("_reopened", F.lit(False)))
    if reopened is not None:
        snap = snap.drop("_reopened").join(reopened.select(key).distinct().withColumn("_reopened", F.lit(True)), key, "left")
    joined = current.alias("c").join(snap.alias("s"), F.col(f"c.{key}") == F.col(f"s.{key}"), "full")
    has_cur, has_snap = F.col(f"c.{sk}").isNotNull(), F.col(f"s.{key}").isNotNull()
    staged = joined.select(
        *[F.col(f"c.{c}").alias(f"c_{c}") for c in cols],
        *[F.col(f"s.{c}").alias(f"s_{c}") for c in snap_cols],
        has_cur.alias("_has_cur"), has_snap.alias("_has_snap"),
        (has_cur & has_snap & (rows_differ("c", "s", tracked) | F.coalesce("s._reopened", F.lit(False)))).alias("_changed"),
    ).checkpoint(eager=True)
    changed = F.col("_changed")
    kept = staged.filter(F.col("_has_cur")).select(
        *[F.col(f"c_{c}").alias(c) for c in cols if c not in ("effective_to", "is_current")],
        F.when(changed, day).cast("date").alias("effective_to"),
        (~changed).alias("is_current"),
    ).select(*cols)
    opened = staged.filter(F.col("_has_snap") & (~F.col("_has_cur") | changed)).select(
        *[F.col(f"s_{c}").alias(c) for c in snap_cols],
        day.alias("effective_from"), F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"), record_hash([f"s_{c}" for c in tracked]).alias("record_hash"))
    opened = add_surrogate_keys(opened, [key], sk, start=max_sk).select(*cols)
    return kept.unionByName(opened)


class DimensionTable:
    """A type-2 dimension stored as a Parquet catalog table partitioned by ``effective_to``."""

    def __init__(self, spark: SparkSession, table: str, schema: T.StructType, key: str = KEY,
                 tracked: Sequence[str] = TRACKED, sk: str = SK):
        self.spark, self.table = spark, table
        self.key, self.tracked, self.sk = key, list(tracked), sk
        self.columns = dimension_columns(key, tracked, sk)
        if not spark.catalog.tableExists(table):
            # Partition column last, as the catalog stores it.
            ordered = T.StructType([schema[c] for c in self.columns if c != "effective_to"]
                                   + [schema["effective_to"]])
            (spark.createDataFrame([], ordered).write.format("parquet")
             .partitionBy("effective_to").saveAsTable(table))
        self.stored = StoredTable(spark, table)
        self.erased_table = f"{table}_erased"
        create_table_like(spark, self.erased_table, T.StructType([schema[key]]))

    def read(self) -> DataFrame:
        return self.stored.read().select(*self.columns)

    def current(self) -> DataFrame:
        """Current versions only; the filter prunes to the NULL partition."""
        return self.read().filter(F.col("effective_to").isNull())

    def max_sk(self) -> int:
        """The largest surrogate key given so far.

        Keys grow with ``effective_from`` and versions opened at the latest
        date are still current, so the current partition holds the maximum;
        closed history is not read.
        """
        return self.current().agg(F.max(self.sk)).first()[0] or 0

    def last_effective_date(self):
        """The latest ``effective_from`` stored (None when empty), read from the
        current partition for the same reason as :meth:`max_sk`."""
        return self.current().agg(F.max("effective_from")).first()[0]

    def not_applied(self, snapshot: DataFrame, as_of) -> DataFrame:
        """Snapshot rows of a past date that differ from the version valid on it."""
        day = F.lit(as_of).cast("date")
        valid = self.read().filter((F.col("effective_from") <= day)
                                   & (F.col("effective_to").isNull() | (F.col("effective_to") > day)))
        same = F.col(f"s.{self.key}") == F.col(f"v.{self.key}")
        for c in self.tracked:
            same &= F.col(f"s.{c}").eqNullSafe(F.col(f"v.{c}"))
        rows = self._without_erased(snapshot).filter(F.col(self.key).isNotNull())
        return rows.alias("s").join(valid.alias("v"), same, "left_anti")

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.spark.table(self.erased_table), self.key, "left_anti")

    def erase(self, keys: DataFrame) -> int:
        """Erase the tracked values of ``keys`` from every version; returns how many versions changed.

        Surrogate keys and validity dates stay, so facts keep their version. The keys are
        noted first: from then on snapshot rows of them are ignored, and repeating an
        erasure that was interrupted completes it. Partitions without a value to erase keep
        their files. The old files of the others are deleted.
        """
        self._without_erased(keys.select(self.key).filter(F.col(self.key).isNotNull()).distinct()).write.insertInto(
            self.erased_table)
        blank = {c: F.lit(None) for c in self.tracked} | {"record_hash": F.md5(F.lit(""))}
        filled = reduce(or_, [F.col(f"target.{c}").isNotNull() for c in self.tracked])
        return self.stored.update(self.spark.table(self.erased_table).distinct(), [self.key], blank, filled)

    def apply(self, snapshot: DataFrame, as_of, redo: bool = False) -> None:
        """Apply the snapshot rows of one date, replacing two partitions.

        With ``redo`` (``as_of`` must be the latest applied date) the date is
        recomputed from the state before it, with the rows it already applied
        plus ``snapshot``'s: this lets one snapshot's rows arrive in several
        increments and still get the keys a single apply would give. Versions
        closed at ``as_of`` are closed again by the recomputation, so the same
        two partitions are overwritten and nothing else is touched.

        Rows of erased keys are ignored; these keys keep their versions.
        """
        snapshot, reopened = self._without_erased(snapshot), None
        if redo:
            day = F.lit(as_of).cast("date")
            dim = self.read()
            opened = dim.filter(F.col("effective_from") == day)
            current = dim.filter(F.col("effective_to").isNull() & (F.col("effective_from") != day)).unionByName(
                dim.filter(F.col("effective_to") == day)
                .withColumn("effective_to", F.lit(None).cast("date"))
                .withColumn("is_current", F.lit(True)))
            # Versions of erased keys are all alike, so those opened on this date must be named.
            reopened = opened.join(self.spark.table(self.erased_table), self.key, "left_semi")
            snapshot = opened.select(self.key, *self.tracked).unionByName(
                snapshot.select(self.key, *self.tracked))
            # Keys opened before ``as_of`` with the largest values are current or
            # were closed at ``as_of``: only those two partitions are read.
            latest_before = dim.filter((F.col("effective_to").isNull() | (F.col("effective_to") == day))
                                       & (F.col("effective_from") != day))
            max_sk = latest_before.agg(F.max(self.sk)).first()[0] or 0
        else:
            current, max_sk = self.current(), self.max_sk()
        self.stored.replace(apply_snapshot(current, snapshot, as_of, max_sk, self.key, self.tracked, self.sk, reopened))


def attach_version(facts: DataFrame, history: DataFrame, on: str, cols: Sequence[str], key: str = KEY,
                   partitions: int | None = None) -> DataFrame:
    """``facts`` with ``cols`` of the version of their ``key`` that is valid on the date ``on``.

    One row per fact. ``cols`` are NULL when no version is valid, or when key or date are.

    Facts and versions are range-partitioned together by key and date, so the facts of one
    very frequent key are dealt to many tasks. Each fact takes the last version before it in its
    partition, or else the last one of all earlier partitions, of which there is one row each.
    """
    n = partitions or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fact, version = F.struct(*facts.columns), F.struct(F.col("effective_to").alias("_until"), *cols)
    # Versions come first on their day; the facts of one day are spread by a hash.
    turn = F.shiftrightunsigned(F.xxhash64(*facts.columns), 2) + 1
    rows = (history.select(F.col(key).alias("_key"), F.col("effective_from").alias("_at"),
                           F.lit(0).cast("long").alias("_turn"), version.alias("_version"))
            .unionByName(facts.select(F.col(key).alias("_key"), F.col(on).alias("_at"), turn.alias("_turn"),
                                      fact.alias("_fact")), allowMissingColumns=True))
    order = ["_key", "_at", "_turn"]
    ranged = (rows.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
              .withColumn(PART, F.spark_partition_id()).checkpoint(eager=True))
    found = F.last("_version", ignorenulls=True).over(
        Window.partitionBy(PART, "_key").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0))
    last = F.max(F.when(F.col("_version").isNotNull(), F.struct("_key", "_at", "_version")))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(PART).agg(last.alias("_last"))  # one row per partition
               .select(PART, F.max("_last").over(earlier).alias("_carried")))
    valid = F.coalesce("_found", F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._version")))
    return (ranged.withColumn("_found", found).filter(F.col("_fact").isNotNull())
            .join(F.broadcast(carried), PART, "left").select("_fact", "_at", valid.alias("_valid"))
            .withColumn("_open", F.col("_valid._until").isNull() | (F.col("_valid._until") > F.col("_at")))
            .select("_fact.*", *[F.when(F.col("_open"), F.col(f"_valid.{c}")).alias(c) for c in cols]))


def change_feed(history: DataFrame, key: str = KEY, sk: str = SK) -> DataFrame:
    """Row changes made by each applied date: inserts and update pre/post images."""
    base = [sk, key, "effective_from"]
    inserts = history.select(F.col("effective_from").alias("applied_date"), F.lit("insert").alias("change_type"),
                             *base, F.lit(None).cast("date").alias("effective_to"),
                             F.lit(True).alias("is_current"), "record_hash")
    closed = history.filter(F.col("effective_to").isNotNull())
    pre = closed.select(F.col("effective_to").alias("applied_date"), F.lit("update_preimage").alias("change_type"),
                        *base, F.lit(None).cast("date").alias("effective_to"),
                        F.lit(True).alias("is_current"), "record_hash")
    post = closed.select(F.col("effective_to").alias("applied_date"), F.lit("update_postimage").alias("change_type"),
                         *base, "effective_to", F.lit(False).alias("is_current"), "record_hash")
    return inserts.unionByName(pre).unionByName(post)


def history_violations(dim: DataFrame, key: str, sk: str, start: str, end: str,
                       current: Column) -> DataFrame:
    """One row per (key, violation) of the type-2 laws; empty for a correct history.

    ``no_current`` / ``many_current``: a key without, or with several, current
    versions; ``overlap``: the next version starts before this one ends;
    ``gap``: a closed version whose end differs from the next version's start;
    ``bad_flag``: the current flag disagrees with an open end; ``sk_repeat``:
    a surrogate key used twice (reported under its smallest key). Neighbouring
    versions come from :func:`with_neighbours`, so no key is windowed whole.
    """
    flagged = dim.withColumn("_current", current)
    per_key = flagged.groupBy(key).agg(F.count_if(F.col("_current")).alias("n_current"))
    no_cur = per_key.filter(F.col("n_current") == 0).select(key, F.lit("no_current").alias("violation"))
    many = per_key.filter(F.col("n_current") > 1).select(key, F.lit("many_current").alias("violation"))
    nb = with_neighbours(flagged, key, start, nxt=[start])
    nxt = F.col(f"_next_{start}")
    overlap = nb.filter(F.col("_has_next") & (F.col(end).isNull() | (nxt < F.col(end)))
                        ).select(key, F.lit("overlap").alias("violation"))
    gap = nb.filter(F.col("_has_next") & F.col(end).isNotNull() & ~F.col(end).eqNullSafe(nxt)).select(key, F.lit("gap").alias("violation"))
    bad_flag = flagged.filter(F.col("_current") != F.col(end).isNull()).select(
        key, F.lit("bad_flag").alias("violation"))
    parts = [no_cur, many, overlap, gap, bad_flag]
    if sk is not None and sk in dim.columns:
        parts.append(flagged.groupBy(sk).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias(key))
                     .filter(F.col("n") > 1).select(key, F.lit("sk_repeat").alias("violation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
