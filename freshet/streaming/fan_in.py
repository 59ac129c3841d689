"""Several named streams appended to one shared target.

Each flow writes its own folder below the target with its own file sink and
checkpoint: two queries writing one sink folder would overwrite each other's
commit log and lose rows. The target is the union of the flow folders; each is
read through its sink's commit log, so readers (batch or streaming) see every
committed row of every flow exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freshet.streaming.runner import append_available


class FanInTarget:
    """A target fed by the named flows ``flows``, created empty with ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, flows: Sequence[str]):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.flows = list(flows)

    def flow_path(self, flow: str) -> str:
        return f"{self.root}/flow={flow}"

    def create(self) -> None:
        """Create every flow folder with an empty Parquet file, so the target
        exists and reads as empty before any flow has run."""
        for flow in self.flows:
            try:
                self.spark.read.schema(self.schema).parquet(self.flow_path(flow)).limit(0).collect()
            except Exception:
                self.spark.createDataFrame([], self.schema).write.parquet(self.flow_path(flow))

    def run_flow(self, flow: str, stream: DataFrame) -> None:
        """Append what ``stream`` has not delivered to this flow before."""
        if flow not in self.flows:
            raise ValueError(f"undeclared flow {flow!r}")
        append_available(stream.select(*self.schema.fieldNames()), self.flow_path(flow),
                         f"{self.root}/_checkpoints/{flow}", name=f"fan_in_{flow}")

    def read(self) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(self.flow_path(f)) for f in self.flows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_stream(self) -> DataFrame:
        parts = [self.spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
                 .parquet(self.flow_path(f)) for f in self.flows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
