"""Rearrange documents for fill-in-the-middle training.

A document is cut at two token boundaries into prefix, middle and suffix, and written as
``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle`` (``spm``).
The rest stays as it is (``plain``). A token is a word with the white space before it, or
the white space at the end of a text.

Corpora repeat passages, so tokens are counted per chunk and remembered. A rolling hash of
the last 32 bytes decides where chunks end, so equal passages fall into equal chunks
wherever they stand. A chunk's summary says how many words and characters it has and
whether it starts or ends inside a word. Summaries of neighbouring chunks add up to
the document's token count, and only the chunk that holds a cut is searched for its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import WHITESPACE, map_arrow
from freshet.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
_BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACES = WHITESPACE.encode()
#: Bytes that continue a UTF-8 character.
_CONTINUATION = bytes(range(0x80, 0xC0))
LONGEST_CHUNK = 4096


class Summary(NamedTuple):
    """What a chunk adds to a document's counts."""

    words: int
    characters: int
    starts_in_word: bool
    ends_in_word: bool


def summarise(chunk: bytes) -> Summary:
    return Summary(len(chunk.split()), len(chunk.translate(None, _CONTINUATION)),
                   chunk[0] not in _SPACES, chunk[-1] not in _SPACES)


def chunk_ends(text: bytes) -> list[int]:
    """Where chunks end: after 32 bytes whose hash starts with 8 zero bits, or at the longest size."""
    rolled = _BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        shifted = rolled[:-width] << np.uint32(width)
        rolled = rolled.copy()
        rolled[width:] += shifted
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolled < (1 << 24)) + 1).tolist(), len(text)]:
        ends += range(last + LONGEST_CHUNK, end, LONGEST_CHUNK)
        if end > last:
            ends.append(end)
        last = end
    return ends


class ChunkCache:
    """Summaries by chunk content; emptied when ``size`` chunks are held."""

    def __init__(self, size: int = 1 << 15):
        self.size, self.known = size, {}

    def get(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= self.size:
                self.known.clear()
            found = self.known[chunk] = summarise(chunk)
        return found


class TokenCuts:
    """Token count of one text, and the places of its token boundaries."""

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text, self.ends = text, chunk_ends(text) if text else []
        self.starts = [0, *self.ends[:-1]]
        parts = [cache.get(text[a:b]) for a, b in zip(self.starts, self.ends)]
        # A word that runs on into the next chunk counts where it ends.
        runs_on = [a.ends_in_word and b.starts_in_word for a, b in zip(parts, parts[1:])] + [False]
        words = np.array([p.words - r for p, r in zip(parts, runs_on)], np.int64)
        self.words_ended = np.cumsum(words)
        self.characters = np.cumsum([0, *(p.characters for p in parts)])
        self.words = int(words.sum())
        self.tokens = self.words + bool(parts and not parts[-1].ends_in_word)

    def boundary(self, tokens: int) -> tuple[int, int]:
        """Bytes and characters before the boundary that follows the first ``tokens`` tokens."""
        if tokens == 0:
            return 0, 0
        if tokens > self.words:
            return len(self.text), int(self.characters[-1])
        at = int(np.searchsorted(self.words_ended, tokens))
        start, wanted = self.starts[at], tokens - (int(self.words_ended[at - 1]) if at else 0)
        chunk = self.text[start:self.ends[at]]
        for _, word in zip(range(wanted), _WORD.finditer(chunk)):
            cut = word.end()
        return start + cut, int(self.characters[at]) + len(chunk[:cut].translate(None, _CONTINUATION))


def rearrange(text: bytes, draws: list[int], rate: int, suffix_first: int, cache: ChunkCache) -> tuple:
    """Token count, form, output, and characters of prefix and middle of one document."""
    cuts = TokenCuts(text, cache)
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in _MARKS):
        return cuts.tokens, "plain", text, None, None
    (a, before), (b, until) = map(cuts.boundary, sorted(d % (cuts.tokens + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = _MARKS
    if draws[3] % 100 < suffix_first:
        return cuts.tokens, "spm", b"".join((s, suffix, p, prefix, m, middle)), before, until - before
    return cuts.tokens, "psm", b"".join((p, prefix, s, suffix, m, middle)), before, until - before


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, output, prefix_chars, middle_chars`` of every document.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of these in
    form ``spm``. Draws depend on ``seed`` and the id alone. Empty and null texts, and texts
    that contain a mark, stay plain; the lengths are then null. Repeated rows are
    rearranged alike, and an empty table gives an empty one.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    names = ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for batch in batches:
            if batch.num_rows:
                done = [rearrange((text.as_py() or "").encode(), draw.as_py(), rate, suffix_first, cache)
                        for text, draw in zip(batch.column("text"), batch.column("draws"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *[pa.array(column, kind) for column, kind in zip(zip(*done), kinds)]], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), draws.alias("draws")), run,
                     f"doc_id {kind}, n long, form string, output string, prefix_chars long, middle_chars long")


def original_text(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from what :func:`fill_in_middle` wrote."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix = F.when(form == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange every document; digests show what was written and that it can be undone."""
    done = fill_in_middle(read_table(spark, source_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
