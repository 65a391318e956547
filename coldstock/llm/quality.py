"""Quality rules: robust multivariate outliers among text statistics.

Simple rules come first: a text with fewer than ``MIN_WORDS`` words fails, and so does one
of which more than half the words lie in three-word windows that the text repeats.

For the others, a minimum-covariance-determinant estimate per language and source gives
the centre and spread of the ordinary texts. Each group has several starts. A step takes the
``CORE`` share of the group's texts that lie closest to the centre and estimates again from
those, which makes the determinant of the covariance fall; once it falls no more anywhere,
each group keeps the start with the least determinant. Texts whose Mahalanobis distance from
the centre is beyond ``CUTOFF`` are rejected.

Groups of all sizes are treated alike: a source counts the texts of its language as ``PRIOR``
more texts of its own, and a language those of the whole corpus. That decides where a group has
few texts and vanishes where it has many.

Everything is a DataFrame expression. Sums are combined before any shuffle and joins are
salted, so one source may hold most of the rows. Null and empty texts have no words and fail.
Null languages and sources are groups of their own. Repeated rows get the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED = 0.5
CORE = 0.75
# Spread of a normal sample of four statistics over that of its closest CORE share.
CORE_SCALE = 1.486
# Steps end when no logarithm of a determinant falls by more than this, or after MAX_STEPS.
LEAST_FALL = 0.01
MAX_STEPS = 20
STARTS = (0.25, 0.5, 0.75)
PRIOR = 20
CUTOFF = 25.0
SALTS = 16
SPACES = r"[ \t-\r]+"
# The statistics and the least standard deviation assumed for each, so that a group of
# very uniform texts does not reject small differences.
FLOORS = {"word_length": 0.05, "symbols": 0.05, "repeated": 0.1, "capitals": 0.05}
# The standard deviations assumed for a corpus of which nothing is known yet.
WIDE = (0.5, 0.5, 0.3, 0.5)
VALUES = range(len(FLOORS))
PAIRS = list(combinations_with_replacement(VALUES, 2))
ESTIMATE = [*(f"m{i}" for i in VALUES), *(f"l{j}{i}" for i, j in PAIRS)]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda reads it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, the first included.

    Windows are sorted by their hash, so equal ones are neighbours. Their places, sorted again,
    give the words they cover: three each, or less where the next one begins earlier.
    """
    none = F.lit(0).cast("long")

    def places_of_repeats(windows: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(windows, i)["hash"]
        repeated = F.filter(windows, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(repeated, lambda x: x["place"]))

    def covered(places: Column) -> Column:
        each = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(each, none, lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
        repeats = let(let(F.sort_array(placed), places_of_repeats), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(repeats)

    def hashes(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2)

    return let(words, lambda w: F.when(F.size(w) < 4, none).otherwise(let(hashes(w), count)))


def text_statistics(text: Column) -> Column:
    """A struct of counts over one text; words are what white space separates."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        )

    return let(words, counts)


def _distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance from the centre ``m``, by forward substitution in the Cholesky factor ``l``."""
    z: list[Column] = []
    for i, x in enumerate(values):
        rest = x - F.col(f"m{i}")
        for j, done in enumerate(z):
            rest = rest - F.col(f"l{i}{j}") * done
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _beside(points: DataFrame, groups: DataFrame) -> DataFrame:
    """``points`` with what ``groups`` says of their language and source, spread over salts."""
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return points.join(salted, ["lang", "source", "salt"])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, Cholesky factor of the covariance and ``det``, half its log determinant, per group and start."""
    names = [*(f"m{i}" for i in VALUES), *(f"c{i}{j}" for i, j in PAIRS)]
    terms = [*(F.col(f"x{i}") for i in VALUES), *(F.col(f"x{i}") * F.col(f"x{j}") for i, j in PAIRS)]
    sums = lambda table, *by: table.groupBy(*by, "start").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names))
    group = core.groupBy("lang", "source", "start").agg(F.count("*").alias("n"), *(F.sum(t).alias(c) for t, c in zip(terms, names, strict=True)))
    group = group.checkpoint()
    lang = sums(group, "lang")
    unknown = {f"c{i}{i}": F.lit(WIDE[i] ** 2) * PRIOR / (F.col("n") + PRIOR) for i in VALUES}
    above = sums(lang).select("start", *((F.col(c) / F.col("n") + unknown.get(c, 0)).alias(f"above_{c}") for c in names))
    shrunk = lambda c: (F.col(c) + PRIOR * F.col(f"above_{c}")) / (F.col("n") + PRIOR)
    above = lang.join(above, "start").select("lang", "start", *(shrunk(c).alias(f"above_{c}") for c in names))
    out = group.join(above, ["lang", "start"]).select("lang", "source", "start", *(shrunk(c).alias(c) for c in names))
    floors = list(FLOORS.values())
    for i, j in PAIRS:
        rest = (F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")) * CORE_SCALE + (floors[i] ** 2 if i == j else 0)
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{j}{i}", F.sqrt(rest) if i == j else rest / F.col(f"l{i}{i}"))
    det = sum((F.log(f"l{i}{i}") for i in VALUES), F.lit(0.0))
    return out.select("lang", "source", "start", det.alias("det"), *ESTIMATE)


def robust_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of every ``lang`` and ``source``, over the columns x0, x1, ...

    ``points`` also has a ``salt`` below ``SALTS``. It is read several times; give it from a
    table or a checkpoint.
    """
    group = ["lang", "source", "start"]
    centres = points.groupBy("lang", "source").agg(*(F.percentile_approx(f"x{i}", list(STARTS)).alias(f"m{i}") for i in VALUES))
    starts = F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("start")
    estimate = centres.select("*", starts).select(
        *group,
        F.lit(float("inf")).alias("det"),
        *(F.get(f"m{i}", F.col("start")).alias(f"m{i}") for i in VALUES),
        *(F.lit(list(FLOORS.values())[i] if i == j else 0.0).alias(f"l{j}{i}") for i, j in PAIRS),
    )
    estimate = estimate.checkpoint()
    distance = _distance([F.col(f"x{i}") for i in VALUES])
    for _ in range(MAX_STEPS):
        edge = _beside(points, estimate).groupBy(group).agg(F.percentile_approx(distance, CORE).alias("edge"))
        core = _beside(points, estimate.join(edge, group)).where(distance <= F.col("edge"))
        before, estimate = estimate.select(*group, F.col("det").alias("before")), _estimate(core).checkpoint()
        if estimate.join(before, group).where(F.col("before") - F.col("det") > LEAST_FALL).isEmpty():
            break
    best = F.min_by(F.struct(*ESTIMATE), F.struct("det", "start")).alias("best")
    return estimate.groupBy("lang", "source").agg(best).select("lang", "source", "best.*")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for the texts of ``docs`` (id, text, language, source).

    Returns the id, the counts of ``text_statistics``, ``base_failed``, ``distance`` (null
    for texts that fail the simple rules) and ``kept``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = docs.columns[0]
    named = lambda x: F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit(""))
    stats = docs.toDF("id", "text", "lang", "source").select(
        "id", named(F.col("lang")).alias("lang"), named(F.col("source")).alias("source"), text_statistics(F.col("text")).alias("s")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    stats = stats.select("id", "lang", "source", "s.*").select(
        "*",
        failed.alias("base_failed"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"),
        F.log1p(F.col("word_chars") / words).alias("x0"),
        F.log1p(F.col("n_symbols") / words).alias("x1"),
        (F.col("n_repeat_words") / words).alias("x2"),
        F.log1p(F.col("n_capitals") / words).alias("x3"),
    )
    stats = stats.checkpoint()
    counts = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = stats.where("not base_failed")
    distance = _distance([F.col(f"x{i}") for i in VALUES])
    judged = _beside(passed, robust_estimates(passed)).select(*counts, distance.alias("distance"))
    judged = judged.unionByName(stats.where("base_failed").select(*counts), allowMissingColumns=True)
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return judged.select(F.col("id").alias(key), *counts[1:], "distance", kept.alias("kept"))


def keep_good_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text passes; ``key`` must tell rows apart."""
    kept = judge_texts(docs.select(key, text, lang, source)).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept.

    One row per document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``distance``, ``kept``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_texts(docs.select("doc_id", "text", "lang", "source"))
