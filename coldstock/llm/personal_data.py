"""Personal data: fixed patterns, and contexts learned from what they find.

E-mail and IP addresses, card numbers and phone numbers are found by patterns; those finds
are the seeds. Every word that looks like an identifier (it holds a digit or an at sign) is
an instance, and the words around it are its contexts. Contexts and instances form a graph:
a context is as good as the share of its instances that are trusted, and an instance that
no pattern knows is trusted as far as its contexts are. After ``ROUNDS`` rounds, contexts of
at least ``LEAST_SEEDS`` different seeds and a score of ``TRUST`` or more mark their other
instances as personal data too.

Everything is a DataFrame expression. The graph holds identifiers only, and its sums are
combined before each shuffle, so a context may occur in any number of texts. Work grows in
proportion to a text's length, however many identifiers it holds. Null and empty texts have no
personal data. Rows that repeat an id get the context spans of all its texts, so texts that
differ need ids of their own. Spans are code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstock.llm.quality import let
from coldstock.session import ensure_checkpoint_dir

# Leftmost matches. A match begins where a run of its characters does or where the last match
# ended, which spares trying every place inside a run. Parts that repeat are written as runs of
# single characters that go on while another part follows, as Java's repeated groups need stack
# space for every repetition.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])[A-Za-z0-9.-]*?(?!\.?[A-Za-z0-9-])",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
LEARNED = "context"
WORD = r"[^ \t-\r]"
IDENTIFIER = rf"(?<!{WORD})[^ \t-\r0-9@]*+[0-9@]{WORD}*+"
ROUNDS, LEAST_SEEDS, TRUST = 3, 3, 0.7
BLOCK = 256
FIRST_WORD = r"^[^\p{L}]*+(\p{L}++)"
SECOND_WORD = r"^[^\p{L}]*+\p{L}++[^\p{L}]++(\p{L}++)"


def running_totals(values: Column) -> Column:
    """The sum of each value and all before it, in blocks, so that no long array is copied for each value."""

    def plain(part: Column) -> Column:
        step = lambda done, total: F.struct(total.alias("total"), F.concat(done["all"], F.array(total)).alias("all"))
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, start, lambda done, x: step(done, done["total"] + x))["all"]

    def joined(blocks: Column) -> Column:
        shift = lambda totals, i: F.coalesce(F.get(totals, i - 1), F.lit(0))
        add = lambda totals: F.transform(blocks, lambda b, i: let(shift(totals, i), lambda s: F.transform(b, lambda x: x + s)))
        return F.flatten(let(plain(F.transform(blocks, lambda b: F.element_at(b, -1))), add))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
    return let(F.transform(starts, lambda at: plain(F.slice(values, at, F.lit(BLOCK)))), joined)


def located(text: Column, pattern: str, beside: Callable[[Column, Column], Column] | None = None) -> Column:
    """All matches with their places: an array of (start, end, match), null if there are none.

    ``beside`` makes a fourth field, ``beside``, of the texts between a match and its neighbours.
    """

    def places(found: Column, between: Column) -> Column:
        def one(ends: Column, x: Column, i: Column) -> Column:
            fields = [(ends[i] - F.length(x)).alias("start"), ends[i].alias("end"), x.alias("match")]
            if beside:
                fields.append(beside(between[i], F.get(between, i + 1)).alias("beside"))
            return F.struct(*fields)

        steps = F.transform(found, lambda x, i: F.length(between[i]) + F.length(x))
        return let(let(steps, running_totals), lambda ends: F.transform(found, lambda x, i: one(ends, x, i)))

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern)
    return F.when(
        F.regexp_like(text, F.lit(pattern)), let(whole, lambda found: let(pieces, lambda between: places(found, between)))
    )


def valid(kind: str, match: Column) -> Column:
    """Whether a match passes the rules of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
        number = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
        total = F.aggregate(F.transform(number, doubled), F.lit(0), lambda a, b: a + b)
        return F.length(digits).between(12, 19) & (total % 10 == 0)
    return F.lit(True)


def _spans(text: Column) -> Column:
    """Valid finds of all patterns as (start, order of the kind, end), in that order."""

    def of(order: int, kind: str) -> Column:
        found = located(text, PATTERNS[kind])
        if kind in NEEDED:
            found = F.when(F.contains(text, F.lit(NEEDED[kind])), found)
        found = F.filter(found, lambda x: valid(kind, x["match"]))
        span = lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("kind"), x["end"].alias("end"))
        return F.coalesce(F.transform(found, span), F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    return F.sort_array(F.concat(*(of(order, kind) for order, kind in enumerate(PATTERNS))))


def written(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in [*PATTERNS, LEARNED]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _contexts(before: Column, after: Column) -> Column:
    """The two words before an identifier, and the words on either side of it."""
    word = lambda text, which: F.nullif(F.regexp_extract(text, which, 1), F.lit(""))
    back = lambda which: F.reverse(word(F.reverse(F.lower(before)), which))
    pair = F.concat(F.lit("< "), back(SECOND_WORD), F.lit(" "), back(FIRST_WORD))
    around = F.concat(back(FIRST_WORD), F.lit(" _ "), word(F.lower(after), FIRST_WORD))
    return F.array_compact(F.array(pair, around))


def _identifiers(found: DataFrame) -> DataFrame:
    """One row per identifier of ``found`` (id, base, words); ``seed`` tells whether a span of ``base`` overlaps it.

    In the order of where spans begin and identifiers end, an identifier is overlapped if a span
    before it reaches beyond its start.
    """
    kind = "struct<at:int,span:int,reach:int,word:struct<start:int,end:int,match:string,beside:array<string>>>"
    spans = F.transform("base", lambda s: F.struct(s["start"], F.lit(1), s["end"], F.lit(None)).cast(kind))
    words = F.transform("words", lambda w: F.struct(w["end"], F.lit(0), F.lit(None), w).cast(kind))
    rows = found.where("words is not null").select("id", F.explode(F.concat(spans, words)).alias("x")).select("id", "x.*")
    so_far = Window.partitionBy("id").orderBy("at", "span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("reach", F.max("reach").over(so_far)).where("span = 0")
    seed = F.coalesce(F.col("reach") > F.col("word.start"), F.lit(False))
    return rows.select("id", "word.start", "word.end", F.lower("word.match").alias("instance"), seed.alias("seed"), "word.beside")


def trusted_contexts(graph: DataFrame) -> DataFrame:
    """Contexts that mark personal data, from a graph of (context, instance, seed)."""
    edges = graph.groupBy("context", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    seeds = F.when(F.col("seed"), 1.0).otherwise(0.0)
    trust = edges.withColumn("trust", seeds)
    for _ in range(ROUNDS):
        scores = trust.groupBy("context").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("score"), F.count_if("seed").alias("seeds")
        )
        learned = edges.join(scores, "context").groupBy("instance").agg(F.avg("score").alias("learned"))
        trust = edges.join(learned, "instance").withColumn("trust", F.greatest(seeds, "learned")).checkpoint()
    return scores.where((F.col("score") >= TRUST) & (F.col("seeds") >= LEAST_SEEDS)).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the texts of ``docs`` (id, text); ids must tell rows apart.

    Returns the id, a count per pattern, ``base`` (what the patterns find) and ``spans`` (all),
    both as ``kind:start:end``, comma-joined.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = docs.columns[0]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = located(text, IDENTIFIER, _contexts)
    found = docs.toDF("id", "text").select("id", _spans(text).alias("base"), words.alias("words")).checkpoint()
    words = _identifiers(found).withColumn("context", F.explode("beside")).drop("beside").checkpoint()
    more = words.where("not seed").join(trusted_contexts(words), "context", "left_semi")
    span = F.struct("start", F.lit(len(PATTERNS)).alias("kind"), "end")
    more = more.groupBy("id").agg(F.collect_set(span).alias("more"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.join(more, "id", "left").select(
        F.col("id").alias(key),
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)),
        written(F.col("base")).alias("base"),
        written(F.sort_array(F.concat("base", F.coalesce("more", F.slice("base", 1, 0))))).alias("spans"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document.

    One row per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (digest of the patterns' spans) and ``spans`` (those and the ones found by context).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    return found.select("doc_id", *(f"n_{k}" for k in PATTERNS), F.sha2("base", 256).alias("base_sha256"), "spans")
