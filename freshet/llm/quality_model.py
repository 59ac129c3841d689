"""Learned text quality: a factorisation machine over words, structure and metadata.

Each document is a sparse vector of hashed words, measures of its structure and its
recorded length. The model scores single features and all their pairs. Every feature
has a short latent vector, and a pair's weight is the product of two of them, so pairs
never seen together still get a sensible weight. The sum over all pairs equals half the
difference between the square of the sum and the sum of squares, so scoring takes time
linear in the number of features.

It is fitted on a bounded sample of labelled documents (``per_class``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import crc_fold, map_arrow
from freshet.llm.labelled import labelled_sample, outside_fold
from freshet.llm.words import pair_hashes, word_hashes
from freshet.sources.tables import read_table

WORD_FEATURES = 1 << 14
FACTORS = 6
_SYMBOLS, _SHOUT, _UPPER, _DIGIT = (re.compile(p) for p in (r"[#*$%&|<>]", r"!", r"[A-Z]", r"[0-9]"))
STRUCTURE = 10
FEATURES = WORD_FEATURES + STRUCTURE


def features(text: str | None, n_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document. Empty texts have structure only."""
    text = text or ""
    words, length = word_hashes(text), max(1, len(text))
    bucket, times = np.unique(words % np.uint64(WORD_FEATURES), return_counts=True)
    value = np.log1p(times)
    value = value / max(1e-9, np.sqrt((value * value).sum()))
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = pair_hashes(words[:-1], words[1:]) if len(words) > 1 else words
    share = lambda pattern: min(1.0, 5 * len(pattern.findall(text)) / length)
    structure = [1.0 if not len(words) else 0.0, np.log1p(len(words)) / 10, length / max(1, len(words)) / 20,
                 share(_SYMBOLS), share(_SHOUT), share(_UPPER), share(_DIGIT),
                 1 - len(set(lines)) / max(1, len(lines)), 1 - len(np.unique(pairs)) / max(1, len(pairs)),
                 np.log1p(length if n_chars is None else max(0, n_chars)) / 12]
    return (np.concatenate([bucket.astype(np.int64), np.arange(WORD_FEATURES, FEATURES)]),
            np.concatenate([value, np.minimum(structure, 3.0)]))


class FactorisationMachine:
    """Weights of single features and their latent vectors, fitted by Adam on log loss."""

    def __init__(self, seed: int = 5):
        self.bias = np.zeros(1)
        self.weights = np.zeros(FEATURES)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, FACTORS))

    def _sums(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins of several documents, and their sums of weighted latent vectors."""
        scaled = self.factors[index] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        single = np.add.reduceat(self.weights[index] * value, starts)
        return self.bias[0] + single + 0.5 * (total * total - squares).sum(axis=1), total

    def score(self, text: str | None, n_chars: int | None = None) -> float:
        margin, _ = self._sums(*features(text, n_chars), np.zeros(1, np.int64))
        return float(1 / (1 + np.exp(-np.clip(margin[0], -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128,
            rate: float = 0.02, ridge: float = 1e-4, seed: int = 5) -> FactorisationMachine:
        random = np.random.default_rng(seed)
        balance = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
        state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (self.bias, self.weights, self.factors)]
        step = 0
        for _ in range(epochs if len(rows) else 0):
            order = random.permutation(len(rows))
            for chosen in (order[i:i + batch] for i in range(0, len(rows), batch)):
                sizes = np.array([len(rows[i][0]) for i in chosen])
                index, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
                doc = np.repeat(np.arange(len(chosen)), sizes)
                margin, total = self._sums(index, value, np.cumsum(sizes) - sizes)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * balance[chosen] / len(chosen)
                pull = (error[doc] * value)[:, None]
                slopes = [np.array([error.sum()]), np.bincount(index, pull[:, 0], FEATURES) + ridge * self.weights,
                          ridge * self.factors]
                latent = pull * (total[doc] - self.factors[index] * value[:, None])
                for k in range(FACTORS):
                    slopes[2][:, k] += np.bincount(index, latent[:, k], FEATURES)
                step += 1
                for (p, first, second), slope in zip(state, slopes):
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return self


def _recorded_length(chars_col: str | None) -> Column:
    return (F.col(chars_col) if chars_col else F.lit(None)).cast("long").alias("n_chars")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, folds: int = 4,
                held_out: int = 2, chars_col: str | None = None) -> FactorisationMachine:
    """Fit on at most ``per_class`` labelled documents of each class, none from the held-out fold.

    The sample's sparse features, not its texts, come to the driver. ``chars_col`` is as in
    :func:`score_quality`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), n.as_py()) for t, n in zip(batch.column("text"), batch.column("n_chars"))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                                              pa.array([r[1] for r in rows], pa.list_(pa.float64())),
                                              batch.column("label")], ["index", "value", "label"])

    docs = docs.select("doc_id", "text", _recorded_length(chars_col))
    sample = labelled_sample(docs, labels, "quality", outside_fold(folds, held_out), per_class, "n_chars")
    table = map_arrow(sample, run, "index array<long>, value array<double>, label int").toArrow()
    rows = [(np.asarray(i.values), np.asarray(v.values)) for i, v in zip(table["index"], table["value"])]
    return FactorisationMachine().fit(rows, table["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  chars_col: str | None = None) -> DataFrame:
    """``doc_id`` and ``score``: the probability that each whole text is of good quality.

    ``chars_col`` names a column with the recorded length; without it, and where it is
    null, the text's own length counts. Null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = [score(t.as_py(), n.as_py()) for t, n in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), text_col, _recorded_length(chars_col)), run,
                     f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out from fitting."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(docs, read_table(spark, source_dir, "labels"), chars_col="n_chars")
    return score_quality(docs, model, chars_col="n_chars").select(
        "doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
