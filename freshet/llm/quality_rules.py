"""Rule-based quality filter: text statistics and robust multivariate outliers.

Every document gets exact counts (words, symbols, repeated lines, words inside repeated
passages). Two fixed limits reject very short and very repetitive texts. The rest is
judged against its own kind: for each language and source, the minimum covariance
determinant (MCD) estimates centre and covariance from the most concentrated part of
the documents, so junk cannot widen the limits that should reject it. Documents whose
transformed statistics lie too far from the centre (Mahalanobis distance) are rejected.

Everything is built from DataFrame expressions. Null text has no words; null languages
and sources form groups of their own; a group's only document is never an outlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import WHITESPACE, small_side, strip_whitespace
from freshet.session import stage
from freshet.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

#: Share of a group's documents that the MCD estimate rests on, and its concentration steps.
CORE_SHARE = 0.75
STEPS = 3
#: Squared distance beyond which a document is an outlier: the 1 - 1e-6 quantile of
#: chi-square with 4 degrees of freedom, the median of the same distribution beside it.
MAX_DISTANCE = 33.4
CHI_SQUARE_MEDIAN = 3.36
#: Words of typical prose mixed into each ratio, so that short texts do not swing widely.
PRIOR_WORDS = 50.0
#: Standard deviation that each statistic is always granted, in :func:`_vector` order.
TOLERANCE = (0.06, 0.04, 0.08, 0.08)
DIMENSIONS = range(len(TOLERANCE))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(starts: Column) -> Column:
    """Number of positions inside windows that begin at the ascending ``starts``."""
    step = lambda a, s: F.struct((s + WINDOW).alias("end"),
                                 (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, zero, step, lambda a: a["n"])


def _repeated_starts(windows: Column) -> Column:
    """Ascending positions of the window hashes that occur more than once."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda p, k, step: F.coalesce(F.get(p, k + step)["h"] == F.get(p, k)["h"], F.lit(False))
    return _let(pairs, lambda p: F.array_sort(F.transform(
        F.filter(p, lambda x, k: same(p, k, -1) | same(p, k, 1)), lambda x: x["i"])))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found at least twice in ``words``."""
    window = lambda h, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda _, i: window(h, i)))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                .otherwise(_covered(_repeated_starts(w))))


def text_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of every document with the exact counts of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"[{WHITESPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: strip_whitespace(line) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("repeated")))
    doubled = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
    # The counts pass through one struct per document, so each is worked out once.
    row = F.explode(F.array(F.struct(
        counts.alias("c"), F.char_length(strip_whitespace(text)).alias("chars"), symbols.alias("symbols"),
        doubled.alias("lines"))))
    return docs.select(*keep, row.alias("__s")).select(
        *keep, *[F.col(f"__s.{path}").cast("long").alias(name) for name, path in (
            ("n_words", "c.words"), ("word_chars", "chars"), ("n_symbols", "symbols"), ("n_dup_lines", "lines"),
            ("n_repeat_words", "c.repeated"))])


def fails_limits() -> Column:
    """Too few words, or too large a share of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _vector() -> list[Column]:
    """Transformed statistics: log word length, then roots of three shares."""
    words = F.col("n_words") + PRIOR_WORDS
    return [F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / words),
            F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 5 * PRIOR_WORDS)),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``d``: squared Mahalanobis distance to their group's estimate.

    Solves L z = x - m for the Cholesky factor L of the covariance, row by row of L.
    """
    joined, z = rows.join(small_side(estimates), "stratum"), []
    for i in DIMENSIONS:
        rest = sum((F.col(f"l{i}{k}") * z[k] for k in range(i)), F.lit(0.0))
        z.append((F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return joined.withColumn("d", sum((v * v for v in z), F.lit(0.0)))


def _estimate(core: DataFrame) -> DataFrame:
    """Per group: mean ``m``, and Cholesky factor ``l`` of the covariance plus the tolerance."""
    pairs = [(i, j) for i in DIMENSIONS for j in range(i + 1)]
    found = core.groupBy("stratum").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in DIMENSIONS],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs])
    for i, j in pairs:
        known = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        left = F.col(f"c{i}{j}") - known
        found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(left, F.lit(0.0)) + TOLERANCE[i] ** 2) if i == j
                                 else left / F.col(f"l{j}{j}"))
    return found.drop(*[f"c{i}{j}" for i, j in pairs])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """MCD centre and covariance per ``stratum`` from vectors ``x0 ..``, with distance ``scale``.

    Starts from the documents nearest the coordinate-wise medians. Each concentration
    step keeps the ``CORE_SHARE`` of a group that is nearest to the last estimate and
    estimates again, which can only lower the covariance determinant. Groups are never
    gathered: sums and quantile sketches combine before they are shuffled.
    """
    medians = stage(rows.groupBy("stratum").agg(
        *[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in DIMENSIONS]), "mcd")
    for i in DIMENSIONS:
        for j in range(i + 1):
            medians = medians.withColumn(f"l{i}{j}", F.lit(TOLERANCE[i] if i == j else 0.0))
    estimates = medians
    for _ in range(STEPS):
        near = _distance(rows, estimates).select("stratum", "d", *[f"x{i}" for i in DIMENSIONS])
        limits = stage(near.groupBy("stratum").agg(F.percentile_approx("d", CORE_SHARE).alias("limit")), "mcd")
        estimates = stage(_estimate(near.join(small_side(limits), "stratum").filter("d <= limit")), "mcd")
    median = _distance(rows, estimates).groupBy("stratum").agg(F.percentile_approx("d", 0.5).alias("median"))
    scale = F.greatest(F.lit(1.0), F.col("median") / CHI_SQUARE_MEDIAN)
    return stage(estimates.join(median.select("stratum", scale.alias("scale")), "stratum"), "mcd")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` of every document, one row each."""
    stratum = F.to_json(F.struct(F.col(lang_col).alias("l"), F.col(source_col).alias("s")))
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), stratum.alias("stratum"))
    rows = text_statistics(named, keep=("doc_id", "stratum")).withColumn("base_failed", fails_limits())
    rows = stage(rows.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "text-statistics")
    judged = _distance(rows.filter("not base_failed"), robust_estimates(rows.filter("not base_failed")))
    judged = judged.withColumn("distance", F.col("d") / F.col("scale"))
    failed = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "distance"]
    return (judged.select(*columns).unionByName(failed.select(*columns))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Rows sharing an id stay only if every one of them passes.
    """
    verdicts = stage(quality_verdicts(docs, id_col, **columns).select("doc_id", "kept"), "quality-verdicts")
    rejected = verdicts.filter("not kept").select("doc_id")
    return docs.join(rejected, docs[id_col].eqNullSafe(rejected["doc_id"]), "left_anti")


def quality_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by its counts and its distance from its language and source."""
    return quality_verdicts(read_table(spark, source_dir, "documents"))
