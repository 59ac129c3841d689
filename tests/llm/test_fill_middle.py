"""Fill-in-the-middle on small made-up documents, compared with a plain pattern match."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from freshet.llm.fill_middle import ChunkCache, TokenCuts, fill_in_middle, original_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PASSAGE = "Ein Satz, der öfter steht.\n\t Und noch einer — mit Strich. " * 30
TEXTS = [None, "", " ", "a", " a\n", "has <S> inside", PASSAGE, "x" * 30_000, PASSAGE + "ü" * 5000 + "  ",
         "é " * 4000, "   wide"] + [f"{i} {PASSAGE[i:]}" for i in range(40)]


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", text, None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text


def test_documents_equal_a_plain_pattern_match(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form")))
    got = {r.doc_id: tuple(r)[1:] for r in done.collect()}
    assert got == {i: expected(i, t) for i, t, _ in rows}
    assert {g[1] for g in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_boundary_is_found_across_chunks():
    pick, cache = random.Random(4), ChunkCache(size=50)
    for _ in range(30):
        text = "".join(pick.choice([" ", "\n", "a", "é", "word", PASSAGE[:200]]) for _ in range(pick.randrange(1, 60)))
        cuts, ends = TokenCuts(text.encode(), cache), [0, *(m.end() for m in TOKEN.finditer(text))]
        assert cuts.tokens == len(ends) - 1
        for tokens, end in enumerate(ends):
            assert cuts.boundary(tokens) == (len(text[:end].encode()), end)
