"""Apply snapshot rows arriving as a stream to a type-2 dimension.

Rows arrive in nondecreasing snapshot date, but an increment may end inside a
snapshot. Each batch applies its rows grouped by date in ascending order:

* a date later than every applied one is applied normally;
* the latest applied date is recomputed with its earlier rows plus the new
  ones (:meth:`DimensionTable.apply` with ``redo``), so the surrogate keys are
  those a single apply of the whole snapshot gives;
* rows of an earlier date come from a replayed batch if the dimension already
  says the same for that date, and are skipped. Any other row is late; it raises
  an error, because later dates have been applied on top of its date.

The dimension itself is the progress record; the stream checkpoint remembers
which input files were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.history import DimensionTable
from freshet.streaming.runner import run_available


class SnapshotStream:
    def __init__(self, dim: DimensionTable, checkpoint: str, date_col: str = "snapshot_date"):
        self.dim, self.checkpoint, self.date_col = dim, checkpoint, date_col

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(self.dim.key, *self.dim.tracked, self.date_col).dropDuplicates().checkpoint(eager=True)
        dates = [r[0] for r in staged.select(self.date_col).distinct().orderBy(self.date_col).collect()]
        for d in dates:
            last = self.dim.last_effective_date()
            rows = staged.filter(F.col(self.date_col) == F.lit(d))
            if last is not None and d < last:
                late = self.dim.not_applied(rows, d).select(self.dim.key).first()
                if late is not None:
                    raise ValueError(f"snapshot row of {d} arrived after {last} was applied: {self.dim.key} {late[0]}")
                continue
            self.dim.apply(rows, d, redo=last is not None and d == last)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.checkpoint, self.apply_batch)
