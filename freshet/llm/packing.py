"""Pack tokenised documents into fixed-size training sequences with little padding.

Documents are cut into full sequences and one remainder each. Remainders are packed by
Karmarkar-Karp multiway differencing: every partial packing is a set of window sums, and
the two most uneven packings are merged with opposing imbalances, largest against
smallest, until one near-equal packing is left. The number of windows starts at the
least possible and rises whenever a window exceeds its capacity.

Documents are dealt to groups of bounded size by a hash of their id, and each group is
tokenised and packed by itself, so no task grows with the corpus or with one source.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import share_package
from freshet.llm.tokenizers import rank_encoder
from freshet.sources.tables import read_table

#: Documents of one packing group, on average. Bounds a task's work, not the data.
GROUP_DOCS = 512
#: Id appended to every document.
END_ID = 0
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items of ``sizes`` to at most ``windows`` windows with near-equal sums.

    Returns each used window as its sum and item numbers. Only non-zero sums are kept:
    the rest of a partial packing is empty windows.
    """
    order = count()
    heap = [(-size, next(order), [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)  # windows used by both packings
        # Both are sorted from large to small: oppose the smallest of each.
        merged = a[: len(a) - shared] + b[: len(b) - shared]
        merged += [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[len(a) - shared:], reversed(b[len(b) - shared:]))]
        merged.sort(key=lambda w: w[0], reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(order), merged))
    return heap[0][2] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per window; no window holds more than ``capacity``. No item may exceed it."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        packed = difference(sizes, windows)
        if not packed or packed[0][0] <= capacity:
            return [items for _, items in packed]
        windows += max(1, windows // 100)


def _pack_group(docs: pd.DataFrame, ranks: str, capacity: int) -> Iterator[tuple]:
    """Tokenise the documents of one group, cut them and place every piece."""
    encode = rank_encoder(ranks)
    group, pieces, rest = int(docs["group"].iloc[0]), [], []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
        for start in range(0, len(ids), capacity):
            part = ids[start:start + capacity]
            (pieces if len(part) == capacity else rest).append((doc_id, start, len(part), len(ids), part.tobytes()))
    sequence = count(group << 32)
    for doc_id, start, length, total, ids in pieces:
        yield doc_id, start, length, total, next(sequence), 0, ids
    for window in pack([r[2] for r in rest], capacity):
        number, offset = next(sequence), 0
        for i in window:
            doc_id, start, length, total, ids = rest[i]
            yield doc_id, start, length, total, number, offset, ids
            offset += length


def pack_documents(docs: DataFrame, ranks: str, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their token ``ids`` and their place in a sequence.

    ``ranks`` is the path of a ``.tiktoken`` rank file that every executor can open.
    ``ids`` holds little-endian unsigned 32-bit token ids. Null and empty texts are the
    end id alone. Every row of ``docs`` is packed, repeated ids included.
    """
    share_package(docs.sparkSession)
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    group = F.pmod(F.xxhash64(F.col(id_col)), F.lit(groups))
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        rows = list(_pack_group(table.to_pandas(), ranks, capacity))
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), types)})

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        group.alias("group"))
    return named.groupBy("group").applyInArrow(run, SCHEMA)


def training_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens; one row per piece."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return sequence_digests(pack_documents(read_table(spark, source_dir, "documents"), ranks))


def sequence_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a CRC-32 of their token ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
