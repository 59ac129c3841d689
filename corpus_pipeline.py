"""Clean a document table and pack it for training, one stored stage after another.

Every stage takes ``(spark, docs, source_dir)``, where ``docs`` is what the stage before
it kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freshet.llm.exact_dedup import drop_copies
from freshet.llm.jaccard_join import drop_near_copies
from freshet.llm.packing import pack_documents
from freshet.llm.quality_rules import drop_low_quality
from freshet.llm.toxicity import drop_toxic, fit_toxicity
from freshet.session import stage
from freshet.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below one half, by models of the labelled ones among them."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, source_dir, "labels")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents within the limits and not outliers for their language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per text, white space aside."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per group of near duplicates."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids; one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("toxicity", remove_toxic), ("quality rules", remove_low_quality), ("exact dedup", remove_copies),
          ("near duplicates", remove_near_copies), ("packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; each is stored before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
