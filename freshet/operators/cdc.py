"""Keyed, sequenced change events turned into version history or latest rows.

Every function here depends only on the set of events: identical repeated
events count once and arrival order never matters, so the streaming jobs can
rebuild a key's history from its stored events whenever a late one arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


START, END = "__START_AT", "__END_AT"


PART = "_part"


def with_neighbours(df: DataFrame, key: str, seq: str, prev: Sequence[str] = (), nxt: Sequence[str] = (),
                    partitions: int | None = None) -> DataFrame:
    """``df`` with the values of each row's previous and next row of the same key by ``seq``.

    Adds ``_has_prev`` and ``_prev_<c>`` for each ``c`` in ``prev``, and
    ``_has_next`` and ``_next_<c>`` for each ``c`` in ``nxt`` (NULL when there
    is no such row). Rows must be unique in (key, seq).

    A key may hold a large share of all rows, so keys are not windowed whole:
    rows are range-partitioned by (key, seq) -- a hot key is split over several
    partitions in ``seq`` order -- and checkpointed so the split is fixed.
    ``lag``/``lead`` run inside each (partition, key) chunk; at chunk edges the
    neighbour is the last row of the nearest earlier, or the first row of the
    nearest later, non-empty partition when it has the same key. Those come
    from one boundary row per partition, a table of at most ``partitions``
    rows that is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col(seq).asc_nulls_first())
              .withColumn(PART, F.spark_partition_id())
              .checkpoint(eager=True))
    chunk = Window.partitionBy(PART, key).orderBy(seq)
    edges = Window.orderBy(PART)
    # Each partition's first and last row; the window runs over one row per partition.
    bounds = (ranged.groupBy(PART)
              .agg(F.max(_edge(key, seq, prev)).alias("_last"), F.min(_edge(key, seq, nxt)).alias("_first"))
              .select(PART, F.lag("_last").over(edges).alias("_before"), F.lead("_first").over(edges).alias("_after")))
    out = (ranged.select("*", *[F.lag(c).over(chunk).alias(f"_lag_{c}") for c in prev],
                         *[F.lead(c).over(chunk).alias(f"_lead_{c}") for c in nxt],
                         (F.row_number().over(chunk) == 1).alias("_chunk_first"),
                         F.lead(F.lit(1)).over(chunk).isNull().alias("_chunk_last"))
           .join(F.broadcast(bounds), PART, "left"))
    before = F.col("_chunk_first") & F.coalesce(F.col("_before._k") == F.col(key), F.lit(False))
    after = F.col("_chunk_last") & F.coalesce(F.col("_after._k") == F.col(key), F.lit(False))
    added = [(~F.col("_chunk_first") | before).alias("_has_prev"), (~F.col("_chunk_last") | after).alias("_has_next")]
    added += [F.when(F.col("_chunk_first"), F.when(before, F.col(f"_before._v_{c}")))
              .otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}") for c in prev]
    added += [F.when(F.col("_chunk_last"), F.when(after, F.col(f"_after._v_{c}")))
              .otherwise(F.col(f"_lead_{c}")).alias(f"_next_{c}") for c in nxt]
    return out.select(*df.columns, *added)


def _edge(key: str, seq: str, cols: Sequence[str]) -> Column:
    """A boundary row as a struct ordered by (key, seq), carrying ``cols``."""
    return F.struct(F.col(key).alias("_k"), F.col(seq).alias("_s"), *[F.col(c).alias(f"_v_{c}") for c in cols])


def differs_from_prev(cols: Sequence[str]) -> Column:
    """True when a row has no previous row or any of ``cols`` differs from it (NULL equal to NULL)."""
    out = ~F.col("_has_prev")
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return out


def event_history(events: DataFrame, key: str, seq: str, cols: Sequence[str],
                  keep_unchanged: bool = False, partitions: int | None = None) -> DataFrame:
    """Type-2 versions per ``key`` ordered by ``seq``; ``seq`` itself is left out.

    An event equal to the key's preceding event in every column of ``cols``
    (NULL equal to NULL) opens no version unless ``keep_unchanged``. Each
    version runs from its event's ``seq`` to the next version's, the last one
    open (NULL). Neighbours come from :func:`with_neighbours`, so a key with a
    large share of the events is processed by many tasks. Two different events of
    one key at one time raise an error, as their order is unknown.
    """
    tie = F.raise_error(F.concat(F.lit(f"different events for {key} "), F.col(key).cast("string"), F.lit(" at "),
                                 F.col(seq).cast("string")))
    kept = events.select(key, seq, *cols).dropDuplicates()
    if not keep_unchanged:
        kept = (with_neighbours(kept, key, seq, prev=[seq, *cols], partitions=partitions)
                .filter(F.when(F.col("_has_prev") & (F.col(f"_prev_{seq}") == F.col(seq)), tie)
                        .otherwise(differs_from_prev(cols))).select(key, seq, *cols))
    ends = with_neighbours(kept, key, seq, nxt=[seq], partitions=partitions)
    following = F.col(f"_next_{seq}")
    return ends.select(key, *cols, F.col(seq).alias(START),
                       F.when(following == F.col(seq), tie).otherwise(following).alias(END))


def latest_events(events: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the event with the greatest ``seq`` (its NULLs kept).

    A max over a struct led by ``seq`` combines partially before the shuffle,
    so a key with many events never gathers them in one place. Two different
    latest events of one key at one time raise an error, as either could be the last.
    """
    packed = F.struct(F.col(seq), *[F.col(c) for c in cols])
    # Of the latest events, the greatest and the least digest agree if all are copies.
    digest = F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])
    greatest = F.max(F.struct(F.col(seq), digest.alias("d")))["d"]
    least = F.bitwise_not(F.max(F.struct(F.col(seq), F.bitwise_not(digest).alias("d")))["d"])
    tie = F.raise_error(F.concat(F.lit(f"different events for {key} "), F.col(key).cast("string"), F.lit(" at one time")))
    return (events.groupBy(key).agg(F.max(packed).alias("_e"), (greatest == least).alias("_same"))
            .select(key, F.when(F.col("_same"), F.col("_e")).otherwise(tie).alias("_e"))
            .select(key, *[F.col(f"_e.{c}").alias(c) for c in [seq, *cols]]))


def version_at(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant``: start <= instant < end."""
    return history.filter((F.col(START) <= instant) & (F.col(END).isNull() | (F.col(END) > instant)))


def history_law_violations(history: DataFrame, events: DataFrame, key: str,
                           cols: Sequence[str]) -> DataFrame:
    """One row per (key, violation) of the laws of an event history.

    ``no_active`` / ``many_active``: not exactly one open version; ``overlap`` /
    ``gap``: a version ending after / before the next one starts (or an open
    version that is not last); ``empty``: an end not later than its start;
    ``unchanged``: two consecutive versions with equal values; ``missing``: a
    key of ``events`` without versions.
    """
    per_key = history.groupBy(key).agg(F.count_if(F.col(END).isNull()).alias("n_open"))
    nb = with_neighbours(history, key, START, prev=cols, nxt=[START])
    nxt = F.col(f"_next_{START}")
    bad_link = nb.filter(F.col("_has_next") & ~F.col(END).eqNullSafe(nxt))
    parts = [
        per_key.filter(F.col("n_open") == 0).select(key, F.lit("no_active").alias("violation")),
        per_key.filter(F.col("n_open") > 1).select(key, F.lit("many_active").alias("violation")),
        bad_link.select(key, F.when(F.col(END).isNull() | (F.col(END) > nxt), "overlap")
                        .otherwise("gap").alias("violation")),
        nb.filter(F.col(END).isNotNull() & (F.col(END) <= F.col(START)))
        .select(key, F.lit("empty").alias("violation")),
        nb.filter(~differs_from_prev(cols)).select(key, F.lit("unchanged").alias("violation")),
        events.select(key).distinct().join(history.select(key).distinct(), key, "left_anti")
        .select(key, F.lit("missing").alias("violation")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
