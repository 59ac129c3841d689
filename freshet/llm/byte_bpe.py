"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging always takes the lowest-ranked pair of neighbouring tokens, leftmost first. The
tokens form a linked list, and each merge rank has a bucket with the positions where that
pair begins. A two-level bitmap marks the ranks whose buckets are not empty, so finding
the next rank is two find-first-set steps, whatever the length. A position whose pair has
changed since it was queued is stale and skipped. A word of n bytes takes O(n log n) time
where rescanning it after every merge would take O(n^2), which matters for very long words.

Words do not affect each other, so all new words of some texts share one list and one
queue, with a gap after each word, and a bucket is merged as a whole with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import map_arrow
from freshet.llm.tokenizers import SPLIT_PATTERN, load_ranks
from freshet.sources.tables import read_table

#: Ranks per leaf of the bitmap.
LEAF_BITS = 8
#: Encoded words that a worker remembers; beyond this it starts afresh. Bounds memory only.
CACHE_WORDS = 400_000
#: Characters of the texts that are encoded together. Bounds memory only; texts stay whole.
GROUP_CHARS = 1_000_000


class RankQueue:
    """Positions by merge rank, taken one rank at a time."""

    def __init__(self) -> None:
        self.top = 0  # bit i: leaf i has a set bit
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to the buckets of their ranks."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), ends):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            leaf = rank >> LEAF_BITS
            self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & (1 << LEAF_BITS) - 1)
            self.top |= 1 << leaf

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in ascending order."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.top ^= 1 << leaf
        rank = leaf << LEAF_BITS | low.bit_length() - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


def _apart(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The positions to merge, leftmost first: in a run like ``aaaa``, every other one."""
    at = np.arange(len(positions))
    head = np.ones(len(positions), bool)
    head[1:] = after[positions[:-1]] != positions[1:]
    return positions[(at - np.maximum.accumulate(np.where(head, at, 0))) % 2 == 0]


class Merger:
    """Merges the bytes of words into the tokens of one vocabulary.

    Whole buckets can be merged at once because, in a vocabulary made by BPE training, a
    merge never opens the way for one of lower rank. :meth:`check` proves this for a rank
    file and all texts; run it once for a file of unknown origin.
    """

    #: Stands between words; no vocabulary has this id.
    GAP = (1 << 31) - 1

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, merged = np.array([*pairs, (self.GAP << 32, -1)], np.int64).T
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], merged[order]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def check(self, tokens: Iterable[bytes]) -> None:
        """Raise an error unless every token of the vocabulary can be built in rank order."""
        self.merge(list(tokens))

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; -1 for pairs that do not merge."""
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.merged[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of every word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        gaps = np.cumsum([len(w) + 1 for w in words]) - 1
        tokens = self.byte_ids[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        tokens[gaps] = self.GAP
        # The last position is a gap, so -1 before the first word is one as well.
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        pair = np.append(self.ranks_of(tokens[:-1], tokens[1:]), -1)
        alive = tokens != self.GAP
        queue = RankQueue()
        queue.push(pair[pair >= 0], np.flatnonzero(pair >= 0))
        while queue.top:
            rank, i = queue.pop()
            i = _apart(i[pair[i] == rank], after)  # others are stale: a neighbour has merged meanwhile
            if not len(i):
                continue
            j = after[i]
            k = after[j]
            tokens[i], pair[j], alive[j] = rank, -1, False
            after[i], before[k] = k, i
            h = before[i]
            changed = np.concatenate([i, h[tokens[h] != rank]])
            pair[changed] = new = self.ranks_of(tokens[changed], tokens[after[changed] % len(tokens)])
            opened = new >= 0
            if opened.any():
                new = new[opened]
                if new.min() < rank:
                    raise ValueError("the ranks are not in the order of a trained vocabulary")
                queue.push(new, changed[opened])
        ids = tokens[alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(alive)[gaps]).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts; remembers the ids of words, as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split, self.merger = regex.compile(SPLIT_PATTERN).findall, Merger(ranks)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known, split = self.known, [self.split(text) for text in texts]
        new = list(set().union(*split).difference(known))
        for word, ids in zip(new, self.merger.merge([w.encode("utf-8") for w in new])):
            known[word] = ids
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 64:
                del known[word]
        return encoded


@lru_cache(maxsize=4)
def _encoder(path: str) -> Encoder:
    return Encoder(load_ranks(path))


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``GROUP_CHARS`` characters; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a ``.tiktoken`` rank file that every executor can open. Null
    text counts as empty and has no ids. Control strings are encoded as ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            ids = pa.array((ids for group in _groups(batch.column(1)) for ids in encoder(group)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), text_col), run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (from :func:`encode`) with ``bytes``: the UTF-8 bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(ranks).__getitem__
        for batch in batches:
            texts = pa.array((b"".join(map(token, np.frombuffer(i.as_py(), "<u4").tolist()))
                              for i in batch.column("ids")), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "bytes"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_arrow(encoded.select("doc_id", "ids"), run, f"doc_id {kind}, ids binary, bytes binary")


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(read_table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
