"""How text filters interact: what each removes, alone and behind the others.

Five filters judge every document:

A. it has fewer than 200 words;
B. under half of its words are distinct;
C. over 3% of its characters are A to Z;
D. it holds one of ``#$%&*|``;
E. an equal text exists under a smaller ``doc_id``.

Row sums and cell counts of the corpus's document-term matrix decide A and B. All
documents are then counted by language, failed filters and labels, at most 128 rows
per language, from which every order of the filters is worked out.

Odd input: null texts are empty, fail A and pass B; a missing language is an empty one;
rows with the same ``doc_id`` are judged each by its own text; a document is good or
toxic if any of its labels says so; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, stored, table, text_or_empty
from churnlift.llm.term_matrix import document_term_matrix, row_totals

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = r"[#$%&*|]"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and which filters each document fails, as
    columns ``A`` to ``E``."""
    text = text_or_empty()
    facts = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("version"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITAL_PERCENT * F.char_length(text).cast("long")).alias("C"),
        text.rlike(SYMBOLS).alias("D")), "text-facts")
    copies = facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    totals = row_totals(document_term_matrix(docs)[0]).dropDuplicates(["doc_id", "version"]).withColumnsRenamed(
        {"doc_id": "of", "version": "of_version"})
    # The digests of repeated texts are sent to all tasks where they are few; a text in
    # very many documents then needs no shuffle at all.
    judged = facts.join(if_few(stored(copies, "repeated-texts")), "digest", "left").join(
        totals, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")))
    return judged.select(
        "doc_id", "part", (F.col("n_words") < MIN_WORDS).alias("A"),
        (100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")).alias("B"), "C", "D",
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))


def _every_order(key: tuple[str], groups: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one language, from its counted groups."""
    fails = {f: groups[f].to_numpy(bool) for f in FILTERS}
    n, good, toxic = (groups[c].to_numpy("int64") for c in ("n", "good", "toxic"))
    n_failed = sum(fails[f].astype(int) for f in FILTERS)
    rows = []
    for order in permutations(FILTERS):
        left = n >= 0
        for step, name in enumerate(order, 1):
            gone = left & fails[name]
            redundant = ~left & fails[name]
            left = left & ~fails[name]
            rows.append((key[0], "".join(order), step, n[left].sum(), n[gone].sum(), n[redundant].sum(),
                         n[fails[name] & (n_failed == 1)].sum(), good[gone].sum(), toxic[gone].sum()))
    steps = pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])
    by_filter = steps["removed"].groupby([row[1][row[2] - 1] for row in rows])
    return steps.assign(shapley=by_filter.transform("sum"))


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step: documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but gone before), ``unique_fails``
    (failing nothing else), good and toxic ones lost here, and ``shapley``, what its
    filter removes over all orders."""
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    groups = failed.join(marks, "doc_id", "left").groupBy("part", *FILTERS).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    counts = ", ".join(f"{name} long" for name in (*COUNTS, "shapley"))
    return groups.groupBy("part").applyInPandas(_every_order, f"part string, filter_order string, step int, {counts}")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a data set against its labels."""
    return audit_filters(failed_filters(table(spark, folder, "documents")), table(spark, folder, "labels"))
