"""Score documents with a bigram language model kept in memory-mapped Elias-Fano tries.

The model covers every training document, so it grows with the corpus. It is built and
stored in parts that never pass through the driver:

* Words: parts of the hash range, each a sorted list of word hashes with counts. A word's
  id is its place in the whole list.
* Successors: every pair of neighbouring words belongs to one part by its hash, so even
  the most frequent word is spread over all parts. A part is a trie: its context ids, a
  monotone pointer from each context to its successors, and the successors themselves.
  These are stored relative to their context, as one ever-growing sequence. Beside each
  stands its smoothed probability, quantised to 256 levels.

Tasks map the parts into memory from the shared folder and read only the pages they need.
A pair's probability mixes how often the word follows its context with how often it
occurs at all: ``PAIR_WEIGHT * c(context, word) / c(context) + (1 - PAIR_WEIGHT) * p(word)``,
where ``p(word) = (c(word) + 1) / (N + V + 1)``. After a word that no training document
has, ``p(word)`` alone counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from freshet.llm.common import crc_fold, map_arrow, share_package
from freshet.llm.elias_fano import EliasFano, U, map_arrays, write_arrays
from freshet.llm.words import mix, word_hashes
from freshet.session import run_dir
from freshet.sources.tables import read_table

PAIR_WEIGHT = 0.2
END, START = U(2), U(1)
#: Documents per part of the model, on average. Bounds a task's work, not the data.
PART_DOCS = 8_000
#: Words handled at once inside a task.
CHUNK_WORDS = 1 << 20
LEVELS = 256


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, token hashes and document starts of some documents at a time. Each ends with END."""
    ids, tokens, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            tokens.append(np.append(word_hashes(text.as_py()), END))
            size += len(tokens[-1])
            if size >= CHUNK_WORDS:
                yield ids, np.concatenate(tokens), np.cumsum([0] + [len(t) for t in tokens[:-1]])
                ids, tokens, size = [], [], 0
    if ids:
        yield ids, np.concatenate(tokens), np.cumsum([0] + [len(t) for t in tokens[:-1]])


def _blocks(keys: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Distinct keys and their counts, one row per part."""
    keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
    part = part[first]
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    slices = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int64)), pa.array([keys[s].tobytes() for s in slices], pa.binary()),
         pa.array([counts[s].astype(np.uint32).tobytes() for s in slices], pa.binary())], ["part", "keys", "counts"])


def _merge(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of one part with their total counts."""
    keys = np.concatenate([np.frombuffer(k.as_py(), U) for k in blocks["keys"]])
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in blocks["counts"]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)


def _built(docs: DataFrame, blocks, build, folder: str) -> list[dict]:
    """Count ``blocks`` of all documents, ``build`` a file from each part, and list the files.

    Every attempt writes a file of its own and only files of finished tasks are listed, so
    lost executors and repeated tasks do no harm.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, counts = _merge(table)
        uri = f"{folder}/{uuid.uuid4().hex}"
        write_arrays(uri, build(keys, counts))
        return pa.table({"part": [table["part"][0].as_py()], "uri": [uri], "size": [len(keys)],
                         "total": [int(counts.sum())]})

    counted = map_arrow(docs, blocks, "part long, keys binary, counts binary")
    rows = counted.groupBy("part").applyInArrow(run, "part long, uri string, size long, total long").collect()
    return sorted((r.asDict() for r in rows), key=lambda r: r["part"])


class Vocabulary:
    """Memory-mapped word hashes and counts. A word's id is its place among all words."""

    def __init__(self, parts: int, files: list[dict], documents: int):
        self.parts = parts
        self.files = {f["part"]: map_arrays(f["uri"]) for f in files}
        starts = np.cumsum([0] + [f["size"] for f in files])
        self.starts = {f["part"]: int(s) for f, s in zip(files, starts)}
        self.size, self.tokens, self.documents = int(starts[-1]), sum(f["total"] for f in files), documents

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> U(32)) * U(self.parts) >> U(32)).astype(np.int64)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of every token. Unknown words have count 0 and an id beyond all others."""
        words, back = np.unique(tokens, return_inverse=True)
        ids, counts = np.full(len(words), self.size, np.int64), np.zeros(len(words), np.int64)
        edges = np.searchsorted(self.part_of(words), np.arange(self.parts + 1))
        for part, (hashes, known) in self.files.items():
            a, b = edges[part], edges[part + 1]
            at = np.minimum(np.searchsorted(hashes, words[a:b]), len(hashes) - 1)
            hit = hashes[at] == words[a:b]
            ids[a:b] = np.where(hit, self.starts[part] + at, self.size)
            counts[a:b] = np.where(hit, known[at], 0)
        return ids[back], counts[back]

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Counts of known words by id, and of the start of documents."""
        order, counts = np.argsort(ids), np.full(len(ids), self.documents, np.int64)
        for part, (_, known) in self.files.items():
            start = self.starts[part]
            rows = order[slice(*np.searchsorted(ids, [start, start + len(known)], sorter=order))]
            counts[rows] = known[ids[rows] - start]
        return counts

    def contexts(self, ids: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of the token before each token; a document's start has an id of its own."""
        before, seen = np.roll(ids, 1), np.roll(counts, 1)
        before[starts], seen[starts] = self.size + 1, self.documents
        return before, seen

    def log_frequency(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.size + 1))


class Successors:
    """One part of the trie: successors of each context and their log probabilities."""

    def __init__(self, arrays: list[np.ndarray]):
        n = EliasFano.ARRAYS
        self.contexts, self.pointers, self.successors = (EliasFano(*arrays[i * n:(i + 1) * n]) for i in range(3))
        self.codes, self.levels = arrays[3 * n].view(np.uint8), arrays[3 * n + 1].view(np.float64)

    @staticmethod
    def encode(context: np.ndarray, word: np.ndarray, log_p: np.ndarray) -> list[np.ndarray]:
        """Arrays of a part, from pairs sorted by context and word."""
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        last = word[np.concatenate([starts[1:], [len(word)]]) - 1]
        # Each context's successors continue where the previous context's ended.
        base = np.concatenate([[0], np.cumsum(last + 1)[:-1]])
        grown = np.repeat(base, np.diff(np.append(starts, len(word)))) + word
        levels = np.quantile(log_p, (np.arange(LEVELS) + 0.5) / LEVELS)
        codes = np.searchsorted((levels[1:] + levels[:-1]) / 2, log_p).astype(np.uint8)
        codes = np.concatenate([codes, np.zeros(-len(codes) % 8, np.uint8)])
        return [*EliasFano.encode(context[starts]), *EliasFano.encode(starts), *EliasFano.encode(grown),
                codes.view(U), levels.view(U)]

    def log_probability(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log probability of each pair, NaN for pairs that were never seen."""
        result = np.full(len(word), np.nan)
        at = self.contexts.find(context.astype(U))
        known = np.flatnonzero(at >= 0)
        start = self.pointers.get(at[known]).astype(np.int64)
        base = np.where(start > 0, self.successors.get(np.maximum(start - 1, 0)) + U(1), U(0))
        found = self.successors.find(base + word[known].astype(U))
        # A number beyond this context's last successor belongs to the next context.
        following = np.minimum(at[known] + 1, self.contexts.size - 1)
        end = np.where(at[known] + 1 < self.contexts.size, self.pointers.get(following).astype(np.int64),
                       self.successors.size)
        hit = (found >= start) & (found < end)
        result[known[hit]] = self.levels[self.codes[found[hit]]]
        return result


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.astype(U) << U(32) | word.astype(U)


def _pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> U(32)).astype(np.int64), (keys & U(2 ** 32 - 1)).astype(np.int64)


def _pair_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(keys) >> U(32)) * U(parts) >> U(32)).astype(np.int64)


class LanguageModel:
    """Where the files of a fitted model are. Small; tasks map the files themselves."""

    def __init__(self, parts: int, documents: int, words: list[dict], pairs: list[dict]):
        self.parts, self.documents, self.words, self.pairs = parts, documents, words, pairs
        self.key = uuid.uuid4().hex

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.parts, self.words, self.documents)


_opened: dict[str, tuple[Vocabulary, dict[int, Successors]]] = {}


def _open(model: LanguageModel) -> tuple[Vocabulary, dict[int, Successors]]:
    """The model's mapped files; a worker keeps the last model open."""
    if model.key not in _opened:
        _opened.clear()
        _opened[model.key] = (model.vocabulary(), {f["part"]: Successors(map_arrays(f["uri"])) for f in model.pairs})
    return _opened[model.key]


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Count every word and pair of ``docs`` and store the model in the shared work folder."""
    spark = docs.sparkSession
    share_package(spark)
    texts, documents = docs.select(id_col, text_col), docs.count()
    parts, folder = max(1, -(-documents // PART_DOCS)), run_dir(spark, "language-model")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _chunks(batches):
            yield _blocks(tokens, ((tokens >> U(32)) * U(parts) >> U(32)).astype(np.int64))

    word_files = _built(texts, words, lambda keys, counts: [keys, counts], f"{folder}/words")
    if sum(f["size"] for f in word_files) >= 2 ** 32 - 2:
        raise ValueError("more than 2^32 distinct words")
    model = LanguageModel(parts, documents, word_files, [])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _open(model)
        for _, tokens, starts in _chunks(batches):
            ids, counts = vocabulary.look_up(tokens)
            keys = _pair_keys(vocabulary.contexts(ids, counts, starts)[0], ids)
            yield _blocks(keys, _pair_parts(keys, parts))

    def build(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        vocabulary, _ = _open(model)
        context, word = _pair_words(keys)
        often = PAIR_WEIGHT * counts / vocabulary.counts_of(context)
        smoothed = often + (1 - PAIR_WEIGHT) * 10 ** vocabulary.log_frequency(vocabulary.counts_of(word))
        return Successors.encode(context, word, np.log10(smoothed))

    pair_files = _built(texts, pairs, build, f"{folder}/pairs")
    return LanguageModel(parts, documents, word_files, pair_files)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text: ``score`` by word pairs, ``base_score`` by words.

    Null text counts as empty: its only token is the end. ``n_known`` counts the tokens
    that occur in the training documents. A model of no documents gives known results too:
    every base probability is then 1.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parts = _open(model)
        for doc_ids, tokens, starts in _chunks(batches):
            ids, counts = vocabulary.look_up(tokens)
            context, times = vocabulary.contexts(ids, counts, starts)
            base = vocabulary.log_frequency(counts)
            # Each pair is looked up once, in the order in which the parts hold them.
            pairs, back = np.unique(_pair_keys(context, ids), return_inverse=True)
            part = _pair_parts(pairs, model.parts).astype(np.min_scalar_type(model.parts))
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(model.parts + 1))
            first, second = _pair_words(pairs[order])
            found = np.full(len(pairs), np.nan)
            for number, trie in parts.items():
                rows = slice(edges[number], edges[number + 1])
                found[order[rows]] = trie.log_probability(first[rows], second[rows])
            log_p = found[back]
            log_p = np.where(np.isnan(log_p), base + np.where(times > 0, np.log10(1 - PAIR_WEIGHT), 0), log_p)
            lengths = np.diff(np.append(starts, len(tokens)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, batch_type), pa.array(lengths.astype(np.int64)),
                 pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(starts), vocabulary.tokens, np.int64)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(log_p, starts))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    batch_type = to_arrow_type(docs.schema[id_col].dataType)
    return map_arrow(docs.select(id_col, text_col), run, f"doc_id {kind}, n_tokens long, n_known long, "
                                                         "train_tokens long, base_score double, score double")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = crc_fold("doc_id", 7) == 2
    scored = score_texts(docs, fit_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
