"""Exact deduplication against a persistent digest index.

Two texts are equal when they are identical after deleting all ASCII white space.
The index is a table of SHA-256 digests, bucketed and sorted by digest, so a new
batch is compared with everything seen before by a sort-merge anti-join that never
shuffles the index. New digests are appended; a bucket that several batches added to is
sorted within its task.

Null text counts as empty, and empty texts are equal to each other. Rows that repeat
both id and text are one document: they share one decision, and :func:`drop_copies`
keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import free_name, join_frequent, strip_whitespace
from freshet.session import new_database, stage
from freshet.sources.tables import read_table


def _digest(text: str):
    return F.unhex(F.sha2(strip_whitespace(F.col(text)).cast("binary"), 256))


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (32 bytes) and ``n_chars`` of the original text."""
    return docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest"),
                       F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"))


class DigestIndex:
    """A table of known digests: ``digest, keep_id, n_chars, group_size``.

    ``keep_id`` is the document that stays for a text, ``group_size`` the number of
    rows that held it in the batch that brought it.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets

    def _create(self, id_type: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, n_chars INT, "
                       f"group_size BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS")

    def add(self, batch: DataFrame) -> None:
        """Append the texts of ``batch`` (from :func:`digests`) that the index lacks.

        Of equal texts the longest original stays, then the smallest id. Adding a
        batch again changes nothing, so an interrupted job can be repeated.
        """
        best = F.max_by(F.struct("doc_id", "n_chars"), F.struct("n_chars", -F.col("doc_id")))
        fresh = (batch.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                 .select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.n_chars").alias("n_chars"),
                         "group_size"))
        self._create(batch.schema["doc_id"].dataType.simpleString())
        # Dealt like the buckets before the join, the batch meets the index where it lies.
        fresh = fresh.repartition(self.buckets, "digest").join(
            self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (fresh.write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def decide(self, batch: DataFrame, only: bool = False) -> DataFrame:
        """``batch`` with ``keep_id``, ``group_size`` and ``kept`` of each row's text.

        ``only`` says that the index holds nothing but this batch, so its group sizes are
        the batch's own and need not be counted again.
        """
        known, rows = self.spark.table(self.table).drop("n_chars"), "group_size"
        if not only:
            rows = "batch_rows"
            known = stage(known.join(batch.groupBy("digest").agg(F.count(F.lit(1)).alias(rows)), "digest"), "known-texts")
        decided = join_frequent(batch, known, "digest", rows).drop("batch_rows")
        return decided.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def dedup_decisions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    index: DigestIndex | None = None) -> DataFrame:
    """Add ``docs`` to ``index`` and return one decision row per document.

    Texts that the index already has keep their earlier document. Without an index, a new
    one is made.
    """
    spark = docs.sparkSession
    batch = stage(digests(docs, id_col, text_col), "digests")
    only = index is None
    index = index or DigestIndex(spark, f"{new_database(spark, 'digests')}.known_texts")
    index.add(batch)
    return index.decide(batch, only)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                index: DigestIndex | None = None) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns; ``index`` as in :func:`dedup_decisions`."""
    kept = stage(dedup_decisions(docs, id_col, text_col, index).filter("kept").select("doc_id", "digest"), "kept-texts")
    name = free_name(docs, "_digest")
    keyed = docs.withColumn(name, _digest(text_col))
    same = keyed[id_col].eqNullSafe(kept["doc_id"]) & (keyed[name] == kept["digest"])
    result = keyed.join(kept, same, "left_semi")
    if not kept.groupBy("doc_id", "digest").count().filter("count > 1").isEmpty():
        result = result.dropDuplicates([id_col, name])
    return result.drop(name)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the document that stays for its text, and how many share it."""
    decided = dedup_decisions(read_table(spark, source_dir, "documents"))
    return decided.select("doc_id", "keep_id", "group_size", "kept",
                          F.lower(F.hex("digest")).alias("text_sha256"))
