"""Deduplication, quality rules, sharding and classifiers on small made-up documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import exact_dedup, quality_model, quality_rules, sharding, toxicity
from freshet.session import new_database, stage

SCHEMA = "doc_id long, text string, lang string, source string, digest string, slot int, label int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, first=0):
    """Documents with extra columns whose names also occur inside the operators."""
    rows = [(first + i, t, None if i % 5 == 0 else "en", "a" if i % 3 else "b", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_dedup_keeps_the_longest_text(spark):
    docs = documents(spark, ["a b", "a  b\n", "ab", None, "", " \t", "A b", "a b"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.dedup_decisions(docs).collect()}
    assert got == {0: (1, 3, False), 1: (1, 3, True), 2: (1, 3, False), 3: (5, 3, False), 4: (5, 3, False),
                   5: (5, 3, True), 6: (6, 1, True), 7: (7, 1, True)}
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 7]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_digest_index_remembers_earlier_batches(spark):
    index = exact_dedup.DigestIndex(spark, f"{new_database(spark, 'test')}.texts", buckets=4)
    first = exact_dedup.digests(documents(spark, ["one", "two"]))
    second = exact_dedup.digests(documents(spark, ["t w o", "three"], first=10))
    for batch in (first, second, second):
        index.add(batch)
    assert spark.table(index.table).count() == 3
    assert {r.doc_id: r.keep_id for r in index.decide(second).collect()} == {10: 1, 11: 11}


def test_copies_of_earlier_texts_are_dropped(spark):
    index = exact_dedup.DigestIndex(spark, f"{new_database(spark, 'test')}.texts", buckets=4)
    first, second = documents(spark, ["one", "two"]), documents(spark, ["t w o", "three", "two", "thr ee"], first=10)
    kept = [sorted(r.doc_id for r in exact_dedup.drop_copies(docs, index=index).collect())
            for docs in (first, second, second)]
    assert kept == [[0, 1], [13], [13]]


def brute_statistics(text):
    text = text or ""
    words = WORDS.findall(text)
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_statistics_match_brute_force(spark):
    texts = [None, "", "\n \n", "a a a a a a a", "p q r s t u p q r s t", "x\nx\ny#\n\nx", "é ü|<> ß w",
             "a b c d e f g " * 900, "one two three four five"]
    rows = quality_rules.quality_verdicts(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [brute_statistics(t) for t in texts]
    assert all(r.base_failed and not r.kept for r in rows)


def test_quality_rules_reject_outliers_only(spark):
    prose = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)) for i in range(80)]
    noisy = [" ".join(f"wo{k}***&&&" for k in range(60))] * 3
    docs = documents(spark, prose + noisy).withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("s"))
    kept = {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()}
    assert kept == set(range(80))
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("repeated", [False, True])
def test_shards_match_the_mixture(spark, tmp_path, repeated):
    docs = documents(spark, [f"text {i}" for i in range(90)])
    docs = docs.withColumn("doc_id", F.lit(None).cast("long")) if repeated else docs
    placed = sharding.write_shards(docs, str(tmp_path / "shards"), 7).collect()
    shards = Counter(r["shard"] for r in placed)
    assert len(placed) == 90 and max(shards.values()) - min(shards.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, i) for s, n in shards.items() for i in range(n)}
    per_source = Counter((r["shard"], r["source"]) for r in placed)
    assert all(3 <= per_source[s, "b"] <= 6 for s in shards)


def missed(scores, truth, limit, folds, fold):
    """Share of the held-out documents of either class on the wrong side of ``limit``, whichever is larger."""
    held_out = [i for i in range(len(truth)) if zlib.crc32(str(i).encode()) % folds == fold]
    wrong = {c: [(scores[i] >= limit) != bool(c) for i in held_out if truth[i] == c] for c in (0, 1)}
    assert min(map(len, wrong.values())) >= 15
    return max(sum(w) / len(w) for w in wrong.values())


def labelled(spark, good, bad, count=600):
    """Every fifth document is of the second kind."""
    filler = lambda i: " ".join(f"w{(i * 31 + k * k * 7) % 211}" for k in range(40))
    docs = documents(spark, [(bad if i % 5 == 0 else good)(filler(i)) for i in range(count)])
    return stage(docs, "test"), [int(i % 5 == 0) for i in range(count)]


def test_toxicity_on_held_out_documents(spark):
    # "grumble" and "snarl" stand for toxic words.
    docs, toxic = labelled(spark, lambda t: t, lambda t: t.replace("w1", "grumble w1").replace("w2", "Snarl, w2"))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert missed(got, toxic, 0.5, folds=5, fold=0) <= 0.05
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert 0 <= model.score(None) < 0.5 and model.score("unseen") == model.score("")
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert unlabelled.score("grumble") < 0.5


def test_quality_model_on_held_out_documents(spark):
    docs, bad = labelled(spark, lambda t: t, lambda t: t.upper().replace(" ", "!! "))
    labels = spark.createDataFrame([(i, 1 - b) for i, b in enumerate(bad)], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert missed(got, [1 - b for b in bad], 0.7, folds=4, fold=2) <= 0.05
    assert 0 <= model.score(None) <= 1


def test_factorisation_machine_equals_the_sum_over_pairs():
    chance, model = np.random.default_rng(1), quality_model.FactorisationMachine()
    model.bias, model.weights = chance.normal(size=1), chance.normal(size=quality_model.FEATURES)
    model.factors = chance.normal(size=model.factors.shape)
    for text in ("", "one two two three!", " ".join(f"w{i}" for i in range(60))):
        index, value = quality_model.features(text)
        pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j]
                    for i in range(len(index)) for j in range(i))
        margin = model.bias[0] + model.weights[index] @ value + pairs
        assert np.isclose(model.score(text), 1 / (1 + np.exp(-np.clip(margin, -30, 30))), atol=1e-9)


def test_quality_model_learns_from_the_recorded_length(spark):
    docs, long = labelled(spark, lambda t: t, lambda t: t)
    docs = docs.withColumn("chars", F.when(F.col("doc_id") % 5 == 0, 100_000).otherwise(10))
    labels = spark.createDataFrame(list(enumerate(long)), "doc_id long, quality int")
    text = docs.first().text
    gain = lambda model: model.score(text, 100_000) - model.score(text, 10)
    learnt, unlearnt = (gain(quality_model.fit_quality(docs, labels, chars_col=c)) for c in ("chars", None))
    assert learnt > 0.1 and learnt > 2 * unlearnt, (learnt, unlearnt)
