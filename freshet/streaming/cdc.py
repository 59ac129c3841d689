"""Change-data-capture flows: a keyed, sequenced event stream applied to a
type-2 history or a type-1 latest-row table.

State lives in Parquet below a root folder:

* ``events/``  every distinct event seen, partitioned by key bucket and
  batch id. A batch overwrites its own partitions, so a replay rewrites the
  same files instead of adding copies.
* ``target/``  the maintained table, partitioned by key bucket.

A batch touches only the buckets of the keys it carries. For a history it
rebuilds those keys from their stored events and copies the buckets' other keys, so
a late event splits or revives versions exactly as if it had arrived in order; for
a latest-row table it takes the maximum by sequence, which is also order-free.
Either way the result depends only on the set of events. A batch that stops while
it replaces buckets is finished when the flow is opened again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.cdc import END, START, event_history, latest_events
from freshet.operators.stored import StoredFolder
from freshet.operators.tables import BUCKET, key_bucket, session_conf
from freshet.streaming.runner import run_available


class ChangeFlow:
    """Apply a change stream keyed by ``key`` and ordered by ``seq``.

    ``mode`` is ``"history"`` (type 2: versions with ``__START_AT`` and
    ``__END_AT``; ``keep_unchanged`` keeps events that change nothing) or
    ``"latest"`` (type 1: one row per key, with ``seq`` kept so that later
    arrivals can be ordered).
    """

    def __init__(self, spark: SparkSession, root: str, key: str, seq: str, cols: Sequence[str],
                 mode: str = "history", keep_unchanged: bool = False, buckets: int = 16):
        if mode not in ("history", "latest"):
            raise ValueError(f"unknown mode {mode!r}")
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.seq, self.cols = key, seq, list(cols)
        self.mode, self.keep_unchanged, self.buckets = mode, keep_unchanged, buckets
        self.events_path = f"{self.root}/events"
        stored = [START, END] if mode == "history" else [seq]
        self.target = StoredFolder(spark, f"{self.root}/target", [key, *self.cols, *stored, BUCKET], [BUCKET])
        self.checkpoint = f"{self.root}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(self.key, self.seq, *self.cols).dropDuplicates()
                .withColumn(BUCKET, key_bucket(self.key, self.buckets)))
        staged = rows.withColumn("_batch", F.lit(batch_id)).checkpoint(eager=True)
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        in_bucket, keys = F.col(BUCKET).isin(touched), staged.select(self.key).distinct()
        stored = self.target.read().filter(in_bucket) if self.target.exists() else None
        if self.mode == "history":
            with session_conf(staged.sparkSession, spark__sql__sources__partitionOverwriteMode="dynamic"):
                staged.write.mode("overwrite").partitionBy(BUCKET, "_batch").parquet(self.events_path)
            events = self.spark.read.parquet(self.events_path).filter(in_bucket).join(keys, self.key, "left_semi")
            out = event_history(events, self.key, self.seq, self.cols, self.keep_unchanged)
            if stored is not None:
                out = out.unionByName(stored.drop(BUCKET).join(keys, self.key, "left_anti"))
        else:
            incoming = staged.drop("_batch", BUCKET)
            if stored is not None:
                incoming = incoming.unionByName(stored.drop(BUCKET))
            out = latest_events(incoming, self.key, self.seq, self.cols)
        self.target.replace(out.withColumn(BUCKET, key_bucket(self.key, self.buckets)))

    def run(self, stream: DataFrame) -> None:
        """Apply everything the stream has that this flow has not seen yet."""
        run_available(stream, self.checkpoint, self.apply_batch)

    def read(self) -> DataFrame:
        """The maintained table, without the bucket column."""
        return self.target.read().drop(BUCKET)
