"""Toxicity scores from two Kneser-Ney language models.

One bigram model is fitted to toxic documents and one to ordinary ones. A document's
score compares its two log-likelihoods per word. As in Kneser-Ney smoothing, an
expression counts once for each different word seen before it, and at most once per
document. A passage copied over many documents thus weighs no more than a single one, and
neither does a word that one document repeats. Both models discount what they have
seen and back off twice: from word pairs to their own words, and from there to the
counts that both classes share. An expression is discounted entirely unless the classes
clearly disagree on it. Rare and neutral expressions therefore get the same backoff
probability from both models and do not move the score.

The models are fitted on a bounded sample of labelled documents (``per_class``), so they
stay small enough to send to every task. A quarter of the sample only calibrates the
score to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.common import crc_fold, free_name, map_arrow
from freshet.llm.labelled import fit_logistic, labelled_sample, outside_fold
from freshet.llm.words import HashTable, pair_hashes, word_hashes
from freshet.sources.tables import read_table

#: Separates words here, besides white space.
PUNCTUATION = string.punctuation
#: Standard errors by which the classes must differ before an expression keeps its own counts.
CLEAR = 3.5
START = np.uint64(1)  # stands before the first word
CALIBRATION_PART = 0


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What each class gives to the shared backoff, of its counts of every expression (2 x n)."""
    share = (counts.sum(axis=1, keepdims=True) + 1.0) / (counts.sum() + 2.0)
    expected = counts.sum(axis=0) * share
    clear = np.abs(counts - expected)[0] > CLEAR * np.sqrt(expected[0] * share[1])
    return np.where(clear, np.minimum(counts, expected * (counts / expected).min(axis=0)), counts)


class ToxicityModel:
    """Log-likelihood ratios of words and word pairs, toxic against ordinary."""

    def __init__(self, words: pa.Table, pairs: pa.Table):
        """Counts ``c0`` (ordinary) and ``c1`` (toxic) of each ``word`` and each ``prev``, ``word``."""
        counted = lambda table: np.stack([table["c0"].to_numpy(), table["c1"].to_numpy()]).astype(float)
        order = np.argsort(words["word"].to_numpy().view(np.uint64))
        by_word, words = counted(words)[:, order], words["word"].to_numpy().view(np.uint64)[order]
        prev, word = (pairs[c].to_numpy().view(np.uint64) for c in ("prev", "word"))
        counts, w = counted(pairs), np.searchsorted(words, word)
        contexts, p = np.unique(prev, return_inverse=True)
        off_word, off_pair = _discounts(by_word), _discounts(counts)
        shared = (off_word.sum(axis=0) + 1.0) / (off_word.sum() + len(words) + 1.0)
        ratio = {"word": np.zeros(len(words)), "context": np.zeros(len(contexts)), "pair": np.zeros(len(word))}
        for c, sign in enumerate((-1, 1)):
            total = by_word[c].sum() + 1.0
            left = (off_word[c].sum() + 1.0) / total
            unigram = (by_word[c] - off_word[c]) / total + left * shared
            seen = np.bincount(p, counts[c], len(contexts))
            # A context that this class has not seen hands all its weight to the words.
            free = (np.bincount(p, off_pair[c], len(contexts)) + 1.0) / (seen + 1.0)
            pair = (counts[c] - off_pair[c]) / (seen + 1.0)[p] + free[p] * unigram[w]
            # Relative to an unknown word, which has the ratio 0.
            for name, value in (("word", unigram / left), ("context", free), ("pair", pair / left)):
                ratio[name] += sign * np.log(value)
        own = (off_pair < counts).any(axis=0)  # the others equal their backoff
        self.words = HashTable(words, ratio["word"].astype(np.float32))
        self.contexts = HashTable(contexts, ratio["context"].astype(np.float32))
        self.pairs = HashTable(pair_hashes(prev, word)[own], ratio["pair"][own].astype(np.float32))
        self.slope, self.intercept = 1.0, 0.0

    def ratio(self, text: str | None) -> float:
        """Mean log-likelihood ratio per word; 0 for a text without words."""
        words = word_hashes(text, PUNCTUATION)
        if not len(words):
            return 0.0
        before = np.concatenate([[START], words[:-1]])
        at, known = self.pairs.find(pair_hashes(before, words))
        split = self.contexts.get(before) + self.words.get(words)
        return float(np.where(known, self.pairs.values[at] if len(self.pairs.keys) else 0.0, split).mean())

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.ratio(text) + self.intercept, -30, 30))))


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with the two words before it and a number for its text."""
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            words = word_hashes(text.as_py(), PUNCTUATION)
            padded = np.concatenate([[START, START], words]).astype(np.uint64).view(np.int64)
            same = lambda value, kind: pa.array(np.full(len(words), value, kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array(padded[k:k + len(words)]) for k in range(3)]
                + [same(words.sum(dtype=np.uint64).view(np.int64), np.int64), same(label, np.int32)],
                ["before", "prev", "word", "text", "label"])


def _counts(rows: DataFrame, keys: list[str], context: str) -> pa.Table:
    """Per class, the smaller of an expression's numbers of contexts and of texts."""
    number = lambda column, c: F.count_distinct(F.when(F.col("label") == c, F.col(column)))
    return rows.groupBy(*keys).agg(*[F.least(number(context, c), number("text", c)).alias(f"c{c}")
                                     for c in (0, 1)]).toArrow()


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, folds: int = 5,
                 held_out: int = 0) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, none from the held-out fold.

    Without labels every document scores below one half.
    """
    sample = labelled_sample(docs, labels, "toxic", outside_fold(folds, held_out), per_class).cache()
    fitting = map_arrow(sample.filter(F.col("part") != CALIBRATION_PART), _expressions,
                        "before long, prev long, word long, text long, label int").cache()
    model = ToxicityModel(_counts(fitting, ["word"], "prev"), _counts(fitting, ["prev", "word"], "before"))
    fitting.unpersist()
    known = sample.filter(F.col("part") == CALIBRATION_PART).select("text", "label").toArrow()
    sample.unpersist()
    ratios = np.array([model.ratio(t) for t in known["text"].to_pylist()])
    model.slope, model.intercept = fit_logistic(ratios, known["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column(names.index(text_col))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, score_col])

    return map_arrow(docs, run, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    name = free_name(docs, "_toxicity")
    return score_toxicity(docs, model, text_col, name).filter(F.col(name) < limit).drop(name)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out from fitting."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
