"""Format conversations as token sequences for supervised fine-tuning.

A turn is written as ``<turn>role<says>text</turn>``. The three marks are reserved token
ids that lie beyond the tokenizer's vocabulary. Roles and texts are encoded separately
and the reserved ids are spliced in between, so no text can ever merge with a mark. The
loss mask covers the tokens of assistant texts; it comes from prefix sums over segment
lengths. Marks that occur in a text are escaped reversibly with backslashes, so the
rendered string can be parsed as safely as the ids.

Null roles and texts count as empty. Rows of equal turn number are ordered by role and
text. One conversation is one row of the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.common import map_arrow
from freshet.llm.tokenizers import load_ranks, rank_encoder

MARKS = ("<turn>", "<says>", "</turn>")
TRAINED_ROLE = "assistant"
_TO_ESCAPE = re.compile(r"\\|<(?=turn>|says>|/turn>)")
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """``text`` with doubled backslashes and a backslash after the ``<`` of every mark."""
    return _TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else "<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def assemble(turns: list[dict], encode, first_mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of one conversation."""
    segments, trained = [], []
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        segments += [[first_mark], encode(escape(role)), [first_mark + 1], encode(escape(text)), [first_mark + 2]]
        trained += [0, 0, 0, int(role == TRAINED_ROLE), 0]
    ends = np.cumsum([len(s) for s in segments], dtype=np.int64)
    steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
    flags = np.array(trained, np.int8)
    # +1 where a trained segment starts and -1 where it ends; empty segments cancel out.
    np.add.at(steps, np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(flags)], flags)
    np.add.at(steps, ends, -flags)
    ids = np.concatenate([np.asarray(s, np.int32) for s in segments]) if segments else np.zeros(0, np.int32)
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays), kind))


def format_conversations(turns: DataFrame, ranks: str) -> DataFrame:
    """``conv_id``, token ``ids`` and ``loss_mask`` (1: trained) of every conversation.

    ``turns`` has the columns ``conv_id, turn, role, text``; ``ranks`` is the path of a
    ``.tiktoken`` rank file that every executor can open. The marks take the three ids
    after the vocabulary's end-of-text id.
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = rank_encoder(ranks), first_mark(ranks)
        for batch in batches:
            if batch.num_rows:
                done = [assemble(t.as_py(), encode, first) for t in batch.column("turns")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), _lists([d[0] for d in done], pa.int32()),
                     _lists([d[1] for d in done], pa.int8())], ["conv_id", "ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_arrow(listed, run, f"conv_id {kind}, ids array<int>, loss_mask array<tinyint>")


def first_mark(ranks: str) -> int:
    """Id of the first mark: after the vocabulary and the end-of-text id that follows it."""
    return max(load_ranks(ranks).values()) + 2


class Reader:
    """Turns token ids back into text and turns."""

    def __init__(self, ranks: str):
        self.first = first_mark(ranks)
        self.tokens = {rank: token for token, rank in load_ranks(ranks).items()}
        self.tokens |= {self.first + k: mark.encode() for k, mark in enumerate(MARKS)}

    def render(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8")

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of every turn, unescaped."""
        start, says, end = (np.flatnonzero(ids == self.first + k) for k in range(3))
        return [(unescape(self.render(ids[a + 1:b])), unescape(self.render(ids[b + 1:c])))
                for a, b, c in zip(start, says, end)]


def read_back(formatted: DataFrame, ranks: str) -> DataFrame:
    """What the formatted conversations say: counts and digests of turns and trained text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(ranks)
        digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            rows = []
            for conv, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "loss_mask"))):
                ids, mask = np.asarray(ids.values), np.asarray(mask.values)
                turns, trained = reader.turns(ids), unescape(reader.render(ids[mask == 1]))
                rows.append((conv.as_py(), len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(trained), digest(trained), len(reader.render(ids))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_arrow(formatted, run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
