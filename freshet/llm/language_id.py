"""Language identification by a small recurrent network that reads bytes both ways.

Two gated recurrent units run over a text's UTF-8 bytes, one from each end. At every byte
their states together give a probability for each language, and the document's
probabilities are the mean over all its bytes. Texts are read in windows of ``WINDOW``
bytes that all go through the network side by side, so a very long text costs no more per
byte than a short one and needs no more memory.

The network is trained in numpy, by backpropagation through time, on a bounded number of
windows from documents of known language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.common import crc_fold, map_arrow
from freshet.llm.labelled import outside_fold
from freshet.sources.tables import read_table

WINDOW = 64
STATE = 12
#: Windows that go through the network together when texts are scored.
TOGETHER = 1024
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts in the joined texts, window lengths, and the text each one belongs to."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + WINDOW * number
    return start, np.minimum(WINDOW, np.repeat(sizes, counts) - WINDOW * number), owner


def squash(x: np.ndarray) -> np.ndarray:
    """An S-shaped curve from -1 to 1 without exponentials; its slope is ``(1 - abs(y)) ** 2``."""
    return x / (1 + np.abs(x))


class ByteReader:
    """The network's weights. Axes: direction, part, then what the weights connect.

    The parts are the update gate, the reset gate and the new state of a recurrent unit.
    """

    def __init__(self, languages: list[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.languages = languages
        scale = lambda width, *shape: (random.normal(0, width, shape)).astype(np.float32)
        self.inputs = scale(0.3, 2, 3, 256, STATE)
        self.recurrent = scale(1 / np.sqrt(STATE), 2, 3, STATE, STATE)
        self.output = scale(0.3, 2, STATE, len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def step(self, state: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next states of both directions, with the gates and candidates that made them."""
        pushed = np.stack([self.inputs[0].take(forward, 1), self.inputs[1].take(backward, 1)])
        pulled = state[:, None] @ self.recurrent
        gates = 0.5 + 0.5 * squash(pushed[:, :2] + pulled[:, :2])
        update, reset = gates[:, 0], gates[:, 1]
        new = squash(pushed[:, 2] + reset * pulled[:, 2])
        return new + update * (state - new), update, reset, new, pulled[:, 2]

    @staticmethod
    def read(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes by position and window, and whether each position is inside its window."""
        position = np.arange(WINDOW)[:, None]
        return data[np.minimum(start + position, len(data) - 1)], position < length

    def probabilities(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Per window, the sum over its bytes of every language's probability."""
        byte, inside = self.read(data, start, length)
        state = np.zeros((2, len(start), STATE), np.float32)
        votes = np.empty((2, WINDOW, len(start), len(self.languages)), np.float32)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            state = self.step(state, byte[t], byte[back])[0]
            state[1] *= inside[back][:, None]  # nothing is read before the window's last byte
            votes[0, t], votes[1, back] = state @ self.output
        share = softmax(votes[0] + votes[1] + self.bias)
        return (share * inside).sum(axis=1).T

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of every language for each text; zeros for empty ones."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        start, length, owner = cut_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(start), TOGETHER):
            part = slice(at, at + TOGETHER)
            np.add.at(total, owner[part], self.probabilities(data, start[part], length[part]))
        return total / np.maximum(1, [[len(t)] for t in texts])

    def slopes(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss over all bytes, by backpropagation through time."""
        byte, inside = self.read(data, start, length)
        count, steps = len(start), []
        states = np.zeros((WINDOW + 1, 2, count, STATE), self.inputs.dtype)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            states[t + 1], *gates = self.step(states[t], byte[t], byte[back])
            states[t + 1, 1] *= inside[back][:, None]
            steps.append(gates)
        votes = states[1:].transpose(1, 0, 2, 3) @ self.output[:, None]
        error = softmax(votes[0] + votes[1, ::-1] + self.bias)
        error[label, :, np.arange(count)] -= 1
        error = (error * inside / inside.sum()).transpose(1, 2, 0)
        errors = np.stack([error, error[::-1]])
        output = np.einsum("tdns,dtnl->dsl", states[1:], errors, optimize=True)
        to_state = errors @ self.output[:, None].transpose(0, 1, 3, 2)
        recurrent, pushes = np.zeros_like(self.recurrent), np.empty((WINDOW, 2, 3, count, STATE), self.inputs.dtype)
        later = np.zeros_like(states[0])
        gate_slope = lambda gate: 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
        for t in reversed(range(WINDOW)):
            before, (update, reset, new, pulled) = states[t], steps[t]
            later = later + to_state[:, t]
            later[1] *= inside[WINDOW - 1 - t][:, None]
            to_new = later * (1 - update) * (1 - np.abs(new)) ** 2
            pushes[t] = np.stack([later * (before - new) * gate_slope(update), to_new * pulled * gate_slope(reset), to_new], 1)
            pull = pushes[t].copy()
            pull[:, 2] *= reset
            recurrent += before[:, None].transpose(0, 1, 3, 2) @ pull
            later = later * update + (pull @ self.recurrent.transpose(0, 1, 3, 2)).sum(axis=1)
        inputs = np.empty_like(self.inputs)
        for way, read in enumerate((byte, byte[::-1])):
            cell = (read.astype(np.int64)[..., None] * STATE + np.arange(STATE)).ravel()
            for part in range(3):
                inputs[way, part] = np.bincount(cell, pushes[:, way, part].ravel(), 256 * STATE).reshape(256, STATE)
        return [inputs, recurrent, output, error.sum(axis=(0, 1))]

    def fit(self, windows: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02,
            seed: int = 3) -> ByteReader:
        """Adam on random batches that hold every language equally often."""
        random = np.random.default_rng(seed)
        data = np.frombuffer(b"".join(windows), np.uint8)
        length = np.array([len(w) for w in windows], np.int64)
        start, members = np.cumsum(length) - length, [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        weights = [self.inputs, self.recurrent, self.output, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            wanted = random.integers(0, len(members), batch)
            chosen = np.array([random.choice(members[k]) for k in wanted])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, (mean, square), slope in zip(weights, moments, self.slopes(data, start[chosen], length[chosen], wanted)):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                w -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        return self


def softmax(votes: np.ndarray) -> np.ndarray:
    """Probabilities from votes whose last axis is the language; that axis comes first in the result."""
    votes = np.ascontiguousarray(np.moveaxis(votes, -1, 0))
    share = np.exp(votes - votes.max(axis=0))
    return share / share.sum(axis=0)


def sample_windows(docs: DataFrame, usable: Column, per_language: int, per_document: int) -> DataFrame:
    """``lang`` and ``windows``: up to ``per_document`` windows spread evenly over each sampled text.

    At most ``per_language`` documents of each language are taken, in an order that depends
    on their id alone. Documents without text or language are not used.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("language"), F.col("doc_id")), "doc_id")
    known = docs.filter(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang")
    # A draw that leaves about twice as many as wanted keeps frequent languages out of the sort.
    draw = F.pmod(F.xxhash64(F.lit("draw"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    counts = known.groupBy("lang").agg(F.count("*").alias("size"))  # one row per language
    drawn = known.join(F.broadcast(counts), "lang").filter(draw * F.col("size") <= 2 * per_language)
    picked = (drawn.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
              .dropDuplicates(["doc_id"]).select("doc_id", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            places = [np.linspace(0, max(0, len(t) - WINDOW), min(per_document, -(-len(t) // WINDOW)), dtype=int)
                      for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([[t[p:p + WINDOW] for p in at] for t, at in zip(texts, places)],
                                                pa.list_(pa.binary()))], ["lang", "windows"])

    # At most per_language ids of each language, whatever the size of the table.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("lang", "text")
    return map_arrow(sample, run, "lang string, windows array<binary>")


def fit_languages(docs: DataFrame, per_language: int = 600, per_document: int = 6, folds: int = 3,
                  held_out: int = 1) -> ByteReader:
    """A network for the languages of ``docs`` (``doc_id, text, lang``), not trained on the held-out fold.

    Without any usable document it knows no language.
    """
    rows = sample_windows(docs, outside_fold(folds, held_out), per_language, per_document).toArrow().to_pylist()
    languages = sorted({r["lang"] for r in rows})
    pairs = sorted((languages.index(r["lang"]), w) for r in rows for w in r["windows"])
    model = ByteReader(languages)
    return model.fit([w for _, w in pairs], np.array([k for k, _ in pairs])) if len(languages) > 1 else model


def predict_languages(docs: DataFrame, model: ByteReader, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every whole text.

    Texts that are null or have no letter get ``und`` and 0, and so does every text if the
    model knows no language. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shared.value
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            worded = [i for i, t in enumerate(texts) if reader.languages and _LETTER.search(t)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if worded:
                share = reader.score([texts[i].encode() for i in worded])
                scores[worded] = np.minimum(share.max(axis=1), 1.0)
                for i, best in zip(worded, share.argmax(axis=1)):
                    names[i] = reader.languages[best]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                     f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return predict_languages(docs, fit_languages(docs)).select(
        "doc_id", (crc_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
