"""Training shards that each hold the same mixture of sources.

Proportional stratified interleaving: the rows of a source are put in a seeded random
order and numbered; dividing by the source's size gives each row a fraction between 0
and 1. Sorting all rows by that fraction spreads every source evenly over the whole
order, and cutting the order into equal runs gives shards whose row counts differ by at
most one and whose mixture matches the corpus.

No source is ever ordered in one task: random order values are dealt into cells of
bounded size, cells are numbered independently, and running totals of the cell counts
give their offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.session import run_dir, stage
from freshet.sources.tables import read_table

#: Rows of one ordering cell, on average. Bounds the work of a task, not the data.
CELL_ROWS = 2_000
_STRATUM, _ORDER, _KEY, _CELL, _RANK, _SHARE = (f"__{n}" for n in ("stratum", "order", "key", "cell", "rank", "share"))


def _numbered(rows: DataFrame, within: list[str], cell: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``__rank`` (from 0, gapless) and the ``__total`` rows of their ``within`` group.

    ``cell`` must not decrease along ``order`` inside a group.
    """
    rows = rows.withColumn(_CELL, cell)
    keys = [*within, _CELL]
    counts = stage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), "cell-counts")
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = group.orderBy(_CELL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
                            F.sum("__n").over(group).alias("__total"))
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (rows.withColumn(_RANK, position).join(offsets, keys)
            .withColumn(_RANK, F.col(_RANK) + F.col("__before")).drop("__before", _CELL))


def interleave(rows: DataFrame, shards: int, seed: int = 17, key: str = "doc_id",
               stratum: str = "source") -> DataFrame:
    """``rows`` with their ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in a shard).

    Null strata form a stratum of their own. Rows with equal keys get places next to
    each other in the random order. Columns named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result; with fewer rows than shards some stay empty.
    """
    total = rows.count()
    cells = max(1, -(-total // CELL_ROWS))
    rows = (rows.drop("shard", "slot")
            .withColumn(_STRATUM, F.xxhash64(F.col(stratum).isNull(), F.col(stratum)))
            .withColumn(_KEY, F.col(key))
            .withColumn(_ORDER, F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 32)))
    random_cell = F.shiftright(F.col(_ORDER) * F.lit(cells), 32)
    ranked = _numbered(rows, [_STRATUM], random_cell, [_ORDER, _KEY])
    # Ranks are unique inside a stratum, so (share, stratum) is a total order.
    shared = ranked.withColumn(_SHARE, (F.col(_RANK) + 0.5) / F.col("__total")).drop("__total", _RANK)
    placed = _numbered(shared, [], F.floor(F.col(_SHARE) * cells), [_SHARE, _STRATUM])
    shard = F.expr(f"{_RANK} * {shards} div __total")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col(_RANK) - F.expr(f"(shard * __total + {shards - 1}) div {shards}"))
            .drop(_STRATUM, _ORDER, _KEY, _RANK, _SHARE, "__total"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 17, key: str = "doc_id",
                 stratum: str = "source") -> DataFrame:
    """Write ``docs`` to ``path`` in one folder per shard and read them back.

    Places are worked out on the key and stratum alone and joined to the documents, so
    whole texts are shuffled once. Repeated or null keys cannot be joined back; then the
    documents themselves are interleaved.
    """
    light = stage(docs.select(key, stratum), "shard-keys")
    repeated = light.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    if repeated.isEmpty():
        places = stage(interleave(light, shards, seed, key, stratum).select(key, "shard", "slot"), "shard-places")
        placed = docs.drop("shard", "slot").join(places, key)
    else:
        placed = interleave(docs, shards, seed, key, stratum)
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def corpus_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Shard all documents by source mixture and list what each shard holds.

    ``law`` is ``rows``: row counts of the shards differ by at most one.
    """
    docs = read_table(spark, source_dir, "documents")
    written = write_shards(docs, run_dir(spark, "shards"), shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return written.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
