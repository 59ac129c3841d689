"""Language identification on small made-up documents."""

import zlib

import numpy as np

from freshet.llm import language_id
from freshet.llm.language_id import WINDOW, ByteReader, fit_languages, predict_languages
from freshet.session import stage

#: Two made-up languages.
SYLLABLES = {"one": ["ka", "to", "mi", "ru"], "two": ["schä", "ung", "öf", "be"]}


def prose(lang, seed, words):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_slopes_equal_differences_of_the_loss():
    random, model = np.random.default_rng(0), ByteReader(["a", "b", "c"])
    weights = ["inputs", "recurrent", "output", "bias"]
    for name in weights:
        setattr(model, name, getattr(model, name).astype(float))
    data, start = random.integers(0, 256, 150).astype(np.uint8), np.array([0, 64, 128])
    length, label = np.array([64, 64, 20]), np.array([0, 2, 1])

    def loss():
        byte, inside = model.read(data, start, length)
        state, votes = np.zeros((2, 3, language_id.STATE)), np.zeros((2, WINDOW, 3, 3))
        for t in range(WINDOW):
            state = model.step(state, byte[t], byte[-1 - t])[0]
            state[1] *= inside[-1 - t][:, None]
            votes[0, t], votes[1, -1 - t] = state @ model.output
        share = language_id.softmax(votes.sum(axis=0) + model.bias)[label, :, np.arange(3)].T
        return -(np.log(share) * inside).sum() / inside.sum()

    for name, slope in zip(weights, model.slopes(data, start, length, label)):
        values = getattr(model, name)
        for at in [np.unravel_index(np.abs(slope).argmax(), slope.shape), tuple(random.integers(0, values.shape))]:
            before = values[at]
            values[at] = before + 1e-5
            up = loss()
            values[at] = before - 1e-5
            change, values[at] = (up - loss()) / 2e-5, before
            assert abs(change - slope[at]) < 1e-7


def test_languages_of_held_out_documents(spark):
    rows = [(i, prose("one" if i % 4 else "two", i, 3 + i % 60), "one" if i % 4 else "two", 0.5) for i in range(400)]
    odd = [(1000, None, "one", 0.0), (1001, "", "two", 0.0), (1002, "12 34 !?", "one", 0.0), (1003, "ka", None, 0.0),
           (1004, prose("two", 5, 40_000), None, 0.0)]
    docs = stage(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double"), "test")
    model = fit_languages(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, model).collect()}
    held_out = [(got[i][0], lang) for i, _, lang, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(held_out) > 80 and sum(a != b for a, b in held_out) <= 2
    assert [got[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1004][0] == "two" and len(got) == len(rows + odd) and all(0 <= s <= 1 for _, s in got.values())
    untaught = fit_languages(docs.limit(0))
    assert predict_languages(docs, untaught).filter("lang_pred <> 'und'").isEmpty()
