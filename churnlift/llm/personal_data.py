"""Personal data in texts: fixed patterns, and identifiers learnt from context.

Fixed patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers. They are the seeds of a bootstrap over the graph of words and the identifiers
that follow them. In each round, a word becomes a pattern of a kind ("phone:", "fax") if
most of the distinct identifiers behind it are known to be of that kind, from seeds or
from other patterns; never from its own finds. Whatever else follows a pattern and could
be of its kind is then known as well, in whatever way it is written, and may make further
words patterns in the next round.

Everything is DataFrame functions. The graph has one edge per distinct word, kind
and number, counted before any join, so a frequent word is no hot key.

Odd input: null and empty texts have no spans; repeated rows are reported each; an
empty table works; other columns are ignored. Offsets count code points, ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, stored, table, text_or_empty

ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5

# Possessive quantifiers and the look-behinds keep very long runs of letters or
# digits linear; the matches are those of the plain greedy patterns.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A number in any writing: at least six digits with usual separators.
NUMBER = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+(?![A-Za-z0-9])"
# An address in words, such as "ann at example dot org".
SPELLED = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20|\x20?[(\[])at(?:\x20|[)\]]\x20?)[A-Za-z0-9-]++"
           r"(?:(?:\x20|\x20?[(\[])dot(?:\x20|[)\]]\x20?)[A-Za-z0-9-]++)++")
# What an identifier found by its context must look like.
SHAPES = {
    "email": r"^[^@]*[a-z][^@]*$",
    "ip": r"^[0-9]{1,3}(?:[^0-9a-z]+[0-9]{1,3}){3}$",
    "card": r"^(?:[^0-9a-z]*[0-9]){14,19}$",
    "phone": r"^(?:[^0-9a-z]*[0-9]){7,15}$",
}
CONTEXT = r"([^\x20\x09-\x0D0-9]{2,30})[\x20\x09-\x0D]*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weighted(digit: Column, place: Column) -> Column:
        n = digit.cast("int") * (1 + place % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        # Parts of any length; leading zeros do not count.
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    return lambda match: _valid(kind, match["value"])


def _named(kind: str | None) -> Callable[[Column], Column]:
    """A match with its kind in front."""
    return lambda match: F.struct(F.lit(kind).cast("string").alias("kind"), match["start"].alias("start"),
                                  match["end"].alias("end"), match["value"].alias("value"),
                                  match["before"].alias("before"))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) for each match, in order."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        span = F.struct(first.alias("start"), last.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.struct(last.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, start, step, lambda acc: acc["spans"])


_NO_SPANS = "cast(array() as array<struct<start:int,end:int,value:string,before:string>>)"


def base_spans(docs: DataFrame) -> DataFrame:
    """doc_id, an array of spans for each kind, and ``others`` that may be identifiers."""
    text = text_or_empty()
    rows = docs.select("doc_id", text.alias("text"), text.contains("@").alias("has_at"),
                       text.rlike("[0-9]").alias("has_digit"))
    found = {kind: F.when(F.col("has_at" if kind == "email" else "has_digit"), _matches(F.col("text"), pattern))
             .otherwise(F.expr(_NO_SPANS)) for kind, pattern in {**KINDS, "numbers": NUMBER}.items()}
    spelled = F.when(F.col("text").rlike(r"[\x20(\[]dot[\x20)\]]"), _matches(F.col("text"), SPELLED)).otherwise(F.expr(_NO_SPANS))
    found = rows.select("doc_id", spelled.alias("spelled"), *[spans.alias(kind) for kind, spans in found.items()])
    return found.select("doc_id", F.concat("numbers", "spelled").alias("others"), *[F.filter(kind, _is_valid(kind)).alias(kind) for kind in KINDS])


def _context(before: Column) -> Column:
    return F.lower(F.regexp_extract(before, CONTEXT, 1))


def _instances(spans: DataFrame) -> DataFrame:
    """Seeds with their kind, and other possible identifiers with a null kind, each with
    the word before it."""
    seeds = F.flatten(F.array(*[F.transform(kind, _named(kind)) for kind in KINDS]))
    known = spans.withColumn("seeds", seeds)
    free = F.filter("others", lambda m: ~F.exists("seeds", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    rows = known.select("doc_id", F.inline(F.concat("seeds", F.transform(free, _named(None)))))
    return rows.select("doc_id", "kind", "start", "end", F.lower("value").alias("value"),
                       _context(F.col("before")).alias("context")).where("context != ''")


def _fits(value: str, kind: str) -> Column:
    """Whether an identifier could be of a kind."""
    fits = F.lit(False)
    for name, shape in SHAPES.items():
        fits = F.when(F.col(kind) == name, F.col(value).rlike(shape)).otherwise(fits)
    return fits


def confident_contexts(instances: DataFrame) -> DataFrame:
    """Context words with the kind they announce, after the last round."""
    edges = stored(instances.groupBy("context", "value").agg(F.max("kind").alias("seed_kind")), "context-edges")
    seeds = edges.where("seed_kind is not null").select("value", F.col("seed_kind").alias("kind")).distinct()
    sizes = edges.groupBy("context").agg(F.count("*").alias("size"))
    known = seeds
    for _ in range(ROUNDS):
        # A word that is no pattern yet has given nothing to what is known.
        support = edges.join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("support"))
        best = support.groupBy("context").agg(F.max(F.struct("support", "kind")).alias("best"))
        patterns = stored(best.join(sizes, "context").where(
            (F.col("best.support") >= MIN_SEEDS) & (F.col("best.support") >= MIN_CONFIDENCE * F.col("size"))).select("context", "best.kind"),
            "context-patterns")
        finds = edges.where("seed_kind is null").join(if_few(patterns), "context").where(_fits("value", "kind")).select("value", "kind")
        known = stored(seeds.unionByName(finds).distinct(), "known-identifiers")
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: the spans of each kind in ``base``, and in ``learnt``
    those found by context (kind, start, end)."""
    numbered = stored(base_spans(docs).withColumn("row_no", F.monotonically_increasing_id()), "personal-spans")
    instances = stored(_instances(numbered.drop("doc_id").withColumnRenamed("row_no", "doc_id"))
                       .withColumnRenamed("doc_id", "row_no"), "number-contexts")
    learnt = (instances.where("kind is null").drop("kind").join(if_few(confident_contexts(instances)), "context").where(_fits("value", "kind"))
              .groupBy("row_no").agg(F.collect_list(F.struct("start", "end", "kind")).alias("learnt")))
    joined = numbered.join(learnt, "row_no", "left")
    return joined.select("doc_id", *KINDS, F.coalesce("learnt", F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")).alias("learnt"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a data set, as counts and span lists."""
    found = find_personal_data(table(spark, folder, "documents"))
    order = {kind: n for n, kind in enumerate(KINDS)}

    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])

    def ordered(kind: str | None) -> Callable[[Column], Column]:
        def span(s: Column) -> Column:
            name = F.lit(kind) if kind else s["kind"]
            return F.struct(s["start"].alias("start"), place[name].alias("place"), s["end"].alias("end"), name.alias("kind"))
        return span

    base = F.flatten(F.array(*[F.transform(kind, ordered(kind)) for kind in KINDS]))
    learnt = F.transform("learnt", ordered(None))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, learnt)).alias("spans"))
