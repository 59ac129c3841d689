"""Helpers shared by the corpus operators: staging, folds, words and clash-free names."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: The ASCII white space that separates words.
WHITESPACE = " \t\n\x0b\f\r"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    Sessions started in another folder would not find it otherwise. Where the package is
    installed on every machine this changes nothing.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the workers."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


#: A key held by more than this share of all rows is joined by broadcast. At most
#: 1 / FREQUENT_SHARE keys can be that frequent, whatever the size of the data.
FREQUENT_SHARE = 0.001


def join_frequent(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``table`` (unique by ``key``; ``count``: rows that have the key).

    A very frequent key would send all its rows to one task, so those few keys are
    broadcast and only the other rows are shuffled.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = table.filter(F.col(count) > FREQUENT_SHARE * total)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(table, key))


#: Rows of a small table that are sent to every task; longer tables are shuffled.
BROADCAST_ROWS = 500_000


def small_side(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast join if its row count allows it.

    ``table`` must be narrow and stored, as it is counted first.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def crc_fold(id_col: str, folds: int) -> Column:
    """Fold 0 .. folds - 1 of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)).cast("int")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def strip_whitespace(text: Column) -> Column:
    """``text`` without any ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")
