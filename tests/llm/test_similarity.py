"""The Jaccard join and the language model against brute-force versions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from freshet.llm import jaccard_join as join
from freshet.llm import language_model
from freshet.llm.elias_fano import EliasFano


def near_copies(count=120, seed=4):
    """Made-up texts in families that differ by some edited words, with odd ones between."""
    chance, texts = random.Random(seed), [None, "", " \n", "a", "A", "a b c d", "a b c d e", "one two"]
    while len(texts) < count:
        words = [f"w{chance.randrange(400)}" for _ in range(chance.choice([6, 12, 40, 150]))]
        for _ in range(chance.choice([1, 2, 5])):
            texts.append(" ".join(words))
            words = [w if chance.random() > 0.02 else f"w{chance.randrange(400)}" for w in words]
    return texts


def components(count, links):
    label = list(range(count))
    for _ in range(count):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_join_equals_brute_force(spark):
    texts = near_copies()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = join.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == components(len(texts), links)


def test_one_document_of_each_group_stays(spark):
    texts = near_copies(40)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    groups = {r.doc_id: r.component_id for r in join.near_duplicate_groups(docs.drop("component_id")).collect()}
    kept = join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    stay = [groups[r.doc_id] for r in kept.collect()]
    assert sorted(stay) == sorted(set(groups.values())) and len(stay) < len(texts)


def test_linked_sets_share_a_signature():
    chance = np.random.default_rng(2)
    for size in [*range(1, 60), 200, 1000]:
        for _ in range(5):
            a = np.unique(chance.integers(0, 2 ** 63, size).astype(np.uint64))
            b = np.unique(np.concatenate([a[len(a) // 10:], chance.integers(0, 2 ** 63, len(a) // 10).astype(np.uint64)]))
            if join.linked(a, b):
                assert np.intersect1d(join.signatures(a), join.signatures(b)).size


def test_cells_lose_no_close_pair():
    chance = np.random.default_rng(5)
    centres = chance.integers(0, 12, (30, join.DIMENSIONS))
    counts = np.maximum(0, np.repeat(centres, 25, axis=0) + chance.integers(-1, 2, (750, join.DIMENSIONS)))
    away = np.concatenate([join._distances(counts[i:i + 50], counts) for i in range(0, 750, 50)])
    want = {(i, j) for i, j in zip(*np.nonzero(away <= join.RADIUS)) if i < j}
    assert want and join.close_pairs(counts.astype(np.int32), np.arange(750)) == want


def test_count_vectors_never_exaggerate_a_distance():
    chance = np.random.default_rng(6)
    shingles = np.unique(np.concatenate([chance.integers(0, 1 << 63, 60_000), 512 * chance.integers(0, 1 << 50, 9_000)])
                         .astype(np.uint64))
    sets = [shingles, np.delete(shingles, slice(0, 20_000)), shingles[::3]]  # one cell holds over 9,000 shingles
    vectors = join._vectors(pa.array([join.count_vector(s) for s in sets]))
    assert vectors.sum(axis=1).tolist() == [len(s) for s in sets]
    for compared in (vectors, join.fold(vectors)):
        for i, j in ((0, 1), (0, 2), (1, 2)):
            both = len(np.intersect1d(sets[i], sets[j]))
            exact = 1 - both / (len(sets[i]) + len(sets[j]) - both)
            assert join._distances(compared[i:i + 1], compared[j:j + 1])[0, 0] <= exact + 1e-12


def test_large_regions_are_compared_in_bounded_blocks(spark):
    chance = np.random.default_rng(3)
    centres = chance.integers(0, 12, (3, join.DIMENSIONS))
    # Region 1: one large component and some others. Region 2: three families, each node on its own.
    # Region 3: nodes too close to split. Region 4: one component, nothing to compare.
    sizes, rows = {1: 400, 2: 300, 3: 150, 4: 200}, []
    for region, size in sizes.items():
        for i in range(size):
            node = 1000 * region + i
            centre = centres[i % 3 if region == 2 else 0]
            counts = np.maximum(0, centre + (chance.random(join.DIMENSIONS) < 0.05)).astype(np.uint8)
            component = {1: 1000 if i % 20 else node, 4: 4000}.get(region, node)
            rows.append((region, node, component, bytearray(counts.tobytes() + bytes(4))))
    table = spark.createDataFrame(rows, "region long, node long, component long, counts binary")
    nodes, regions = table.drop("region"), table.select("region", "node")
    groups = {}
    for r in join._blocks_to_compare(nodes, regions, 32).collect():
        groups.setdefault((r.region, r.left, r.right), set()).add(r.node)
    assert max(map(len, groups.values())) <= 4 * 32

    vectors = np.stack([np.frombuffer(r[3], np.uint8)[:join.DIMENSIONS] for r in rows]).astype(np.int32)
    for region in sizes:
        own = [i for i, r in enumerate(rows) if r[0] == region]
        want = {(rows[own[a]][1], rows[own[b]][1])
                for a, b in join.close_pairs(vectors[own], np.array([rows[i][2] for i in own]))}
        met = {(a, b) for g in groups.values() for a in g for b in g if a < b}
        assert want <= met and bool(want) == (region != 4)


def test_pairs_of_one_node_are_dealt_to_several_parts(spark):
    pairs = [(a, 5000) for a in range(2000)] + [(a, 6000 + a) for a in range(2000)]
    dealt = join._dealt(spark.createDataFrame(pairs, "a long, b long"), 100).collect()
    assert sorted((r.a, r.b) for r in dealt) == sorted(pairs)
    assert max(Counter(r.part for r in dealt).values()) <= 600
    needed = [(part, 1) for part in range(1000)] + [(part, 2) for part in range(3)]
    wanted = join._wanted_sets(spark.createDataFrame(needed, "part long, node long")).collect()
    assert sorted((p, r.node) for r in wanted for p in r.parts) == sorted(needed)
    assert max(len(r.parts) for r in wanted) <= 2 * join.SENT and sum(r.node == 2 for r in wanted) == 1


def test_elias_fano_access_and_search():
    chance = np.random.default_rng(0)
    for top in (1, 50, 5000, 2 ** 40):
        values = np.unique(chance.integers(0, top, 3000)).astype(np.uint64)
        coded = EliasFano(*EliasFano.encode(values))
        assert (coded.get(np.arange(len(values))) == values).all()
        wanted = np.concatenate([values, chance.integers(0, 2 * top, 200).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert coded.find(wanted).tolist() == [place.get(int(v), -1) for v in wanted]


def test_language_model_equals_counting(spark):
    texts = near_copies(80)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    train = tokens[:60]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["^", *t], t))
    total, seen = sum(words.values()), words | {"^": len(train)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit_language_model(docs.filter("doc_id < 60"))
    share, weight = lambda w: (words[w] + 1) / (total + len(words) + 1), language_model.PAIR_WEIGHT
    for row in language_model.score_texts(docs, model).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(words[w] > 0 for w in own)
        assert math.isclose(row.base_score, sum(math.log10(share(w)) for w in own), abs_tol=1e-6)
        exact = sum(math.log10(weight * pairs[p] / seen[p[0]] + (1 - weight) * share(p[1]) if p[0] in seen else share(p[1]))
                    for p in zip(["^", *own], own))
        assert abs(row.score - exact) <= 0.1 * len(own)  # quantised to 256 levels
    empty = language_model.fit_language_model(docs.limit(0))
    assert all(r.base_score == 0 for r in language_model.score_texts(docs, empty).collect())
