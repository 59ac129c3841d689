"""Run a streaming query over whatever input is available, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  name: str | None = None, output_mode: str = "append") -> None:
    """Process every input not yet seen by ``checkpoint`` with ``handle``.

    ``availableNow`` processes the backlog in one or more batches and stops;
    the checkpoint remembers the progress, so the next run starts after it.
    ``handle`` gets each batch and its id and must be idempotent: after a
    failure Spark replays the last batch with the same id and rows.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_available(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> None:
    """Append every input not yet seen by ``checkpoint`` to the Parquet folder ``path``.

    The file sink commits each batch in ``path/_spark_metadata``; readers of
    ``path`` see committed batches only, and a replayed batch is not added twice.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
