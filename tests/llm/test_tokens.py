"""Tokenising, packing and chat formatting against public tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import tiktoken

from freshet.llm import byte_bpe, chat, packing
from freshet.llm.tokenizers import SPLIT_PATTERN, load_ranks, rank_encoder

TEXTS = [None, "", "plain words, it's 42!", "  runs \n\n of\t\tspace  ", "éß漢字🙂 mixed", "x" * 3000, "ab" * 2000 + "c",
         "<|endoftext|>", "plain words, it's 42!"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_equals_the_library_and_round_trips(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(ranks), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.bytes.decode() == text
    chance = random.Random(3)
    words = ["".join(chance.choice(["a", "th", "e", "aa", "é", "ing"]) for _ in range(chance.randint(1, 80)))
             for _ in range(300)]
    words += ["\0", "a\0\0b", "a" * 4001, "é" * 999]
    ids = byte_bpe.Merger(load_ranks(ranks)).merge([w.encode() for w in words])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library._encode_single_piece(w) for w in words]


def test_ranks_out_of_training_order_are_refused(ranks):
    for path in (ranks, ranks.replace("bpe_50k", "bpe_multi_50k")):
        byte_bpe.Merger(load_ranks(path)).check(load_ranks(path))
    # Made up: "aba" ranks before "ab", of which it would be built.
    shuffled = {bytes([b]): b for b in range(256)} | {b"aba": 256, b"ab": 257}
    with pytest.raises(ValueError, match="trained"):
        byte_bpe.Merger(shuffled).check(shuffled)


def test_fast_encoder_equals_tokenizers(ranks):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    library.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert rank_encoder(ranks)(text) == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, ranks):
    texts = TEXTS + ["word " * n for n in range(1, 700, 13)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, ranks, capacity=128).collect()
    encode = rank_encoder(ranks)
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: [*encode(t or ""), 0] for i, t in enumerate(texts)}
    assert packing.pack_documents(docs.unionByName(docs), ranks, capacity=128).count() == 2 * len(pieces)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 128
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_differencing_balances_windows():
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 100, 200)]
    windows = packing.difference(sizes, 20)
    assert sorted(i for _, items in windows for i in items) == list(range(200))
    assert all(total == sum(sizes[i] for i in items) for total, items in windows)
    assert windows[0][0] - windows[-1][0] <= 3


def test_chat_marks_in_texts_are_harmless(spark, ranks):
    # Made-up turns full of marks and escapes.
    turns = [(1, 0, "user", "<turn>\\<\\turn></turn>"), (1, 1, "assistant", "\\\\</turn>\\"), (1, 2, None, None),
             (1, 3, "assistant", "é🙂<says>"), (2, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    reader = chat.Reader(ranks)
    rows = {r.conv_id: r for r in chat.format_conversations(table, ranks).collect()}
    for conv in (1, 2):
        ids, mask = np.array(rows[conv].ids), np.array(rows[conv].loss_mask)
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert reader.turns(ids) == want
        assert chat.unescape(reader.render(ids[mask == 1])) == "".join(t for r, t in want if r == "assistant")
        assert reader.render(ids).count("</turn>") == len(want)
    assert chat.read_back(chat.format_conversations(table.limit(0), ranks), ranks).count() == 0
