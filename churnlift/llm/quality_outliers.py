"""Quality rules with a robust multivariate outlier test.

Every document becomes a short vector of transformed text statistics. Per
language and source, a minimum-covariance-determinant estimate describes what
ordinary documents look like. Concentration steps take the mean and covariance of the
closest half of the documents, again and again, so that poor texts do not pass for
ordinary ones while they are the minority of a group. They begin from three different
starts; the one whose covariance has the least determinant after ``FIRST_STEPS`` is
followed until its determinant no longer falls. A document is rejected when its Mahalanobis distance from its
own group's centre is beyond ``MAX_DISTANCE``, or when a base rule fails.

All documents take part in every step, as grouped Spark aggregates of a few
sums per language and source; texts are read once. Groups of fewer than
``MIN_GROUP`` documents are judged by their language, small languages by the
whole table.

Odd input: a null or blank text has no words and fails the base rules; null
languages and sources form groups of their own; repeated rows are judged alike;
an empty table gives an empty result; columns beyond the named ones are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, map_texts, stored, table
from churnlift.llm.text_statistics import COUNTS_SCHEMA, count_texts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_GROUP = 200
CORE_SHARE = 0.5
FIRST_STEPS = 2
# A fall of the log determinant by less than this, or that many steps, ends the search.
SETTLED, MOST_STEPS = 0.01, 20
MAX_DISTANCE = 8.0

# Estimates of some 300 bytes each that may be sent to every executor.
BROADCAST_FITS = 20_000

# Squared distance that half of normally distributed vectors of five entries stay below.
NORMAL_MEDIAN = 4.351

# Transformed statistics, each with the least spread that counts as one standard
# deviation: without it, a statistic that is nearly constant would reject any change.
VECTOR = {
    "word_length": (f"ln((word_chars + 100) / (n_words + {MIN_WORDS}))", 0.05),
    "symbols": (f"sqrt(n_symbols / (n_words + {MIN_WORDS}))", 0.06),
    "punctuation": (f"sqrt(n_punct / (n_words + {MIN_WORDS}))", 0.06),
    "repetition": (f"sqrt(n_repeat_words / (n_words + {MIN_WORDS}))", 0.10),
    "echoes": (f"sqrt(n_echo_words / (n_words + {MIN_WORDS}))", 0.06),
}
DIMS = len(VECTOR)
FLOORS = [floor for _, floor in VECTOR.values()]
PAIRS = [(i, j) for i in range(DIMS) for j in range(i, DIMS)]


def text_vectors(docs: DataFrame) -> DataFrame:
    """doc_id, group columns, counts, ``base_failed`` and vector ``x`` of every document."""
    counted = map_texts(docs.select("doc_id", "lang", "source", "text"), count_texts,
                        f"doc_id long, lang string, source string, {COUNTS_SCHEMA}")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns({"base_failed": base_failed,
                                "x": F.array(*[F.expr(value) for value, _ in VECTOR.values()])})


def _named(col: str) -> Column:
    """The column's value with null as a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(col)), F.lit(""))


def _with_group(vectors: DataFrame) -> DataFrame:
    """Add ``grp``: language and source, or less where documents are few."""
    named = vectors.withColumns({"lang_key": _named("lang"), "source_key": _named("source")})
    per_source = named.where("not base_failed").groupBy("lang_key", "source_key").agg(F.count("*").alias("n_source"))
    per_lang = per_source.groupBy("lang_key").agg(F.sum("n_source").alias("n_lang"))
    grp = (F.when(F.col("n_source") >= MIN_GROUP, F.to_json(F.array("lang_key", "source_key")))
           .when(F.col("n_lang") >= MIN_GROUP, F.to_json(F.array("lang_key"))).otherwise("[]"))
    groups = per_source.join(per_lang, "lang_key").select("lang_key", "source_key", grp.alias("grp"))
    return named.join(if_few(stored(groups, "quality-groups")), ["lang_key", "source_key"], "left").drop("lang_key", "source_key")


def _squared_distance(centre: str = "centre", precision: str = "precision") -> Column:
    diff = [F.col("x")[i] - F.col(centre)[i] for i in range(DIMS)]
    return sum((1.0 if i == j else 2.0) * F.col(precision)[i * DIMS + j] * diff[i] * diff[j] for i, j in PAIRS)


def _invert(covariances: pd.Series) -> pd.DataFrame:
    """Inverse and log determinant of each covariance matrix (upper triangle, row by
    row), its diagonal raised by the least spreads."""
    out = []
    for flat in covariances:
        matrix = np.diag(np.square(FLOORS))
        for (i, j), value in zip(PAIRS, flat, strict=True):
            matrix[i, j] += value
            if i != j:
                matrix[j, i] += value
        out.append((np.linalg.inv(matrix).ravel(), np.linalg.slogdet(matrix)[1]))
    return pd.DataFrame(out, columns=["precision", "log_det"])


def _with_inverse(fits: DataFrame) -> DataFrame:
    """``fits`` with ``covariance`` replaced by ``precision`` and ``log_det``."""
    inverse = F.pandas_udf(_invert, "precision array<double>, log_det double")
    return fits.withColumn("inverse", inverse("covariance")).select("grp", "start", "centre", "inverse.*")


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the rows of every group and start."""
    sums = rows.groupBy("grp", "start").agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(DIMS)],
                                            *[F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i, j in PAIRS])
    return _with_inverse(sums.select("grp", "start", F.array(*[f"m{i}" for i in range(DIMS)]).alias("centre"),
                                     F.array(*[f"c{i}{j}" for i, j in PAIRS]).alias("covariance")))


def _medians(passing: DataFrame) -> DataFrame:
    """Per group, medians and a diagonal covariance from quartiles."""
    quartiles = passing.groupBy("grp").agg(
        *[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(DIMS)])
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) for i in range(DIMS)]
    flat = F.array(*[spread[i] * spread[i] if i == j else F.lit(0.0) for i, j in PAIRS])
    return _with_inverse(quartiles.select("grp", F.lit("medians").alias("start"), flat.alias("covariance"),
                                          F.array(*[F.col(f"q{i}")[1] for i in range(DIMS)]).alias("centre")))


def _concentrate(passing: DataFrame, fits: DataFrame, share: float = CORE_SHARE) -> DataFrame:
    """One step: mean and covariance of the documents closest to each estimate."""
    few = fits.count() <= BROADCAST_FITS
    measured = passing.join(F.broadcast(fits) if few else fits, "grp").select("grp", "start", "x", _squared_distance().alias("d2"))
    limits = measured.groupBy("grp", "start").agg(F.percentile_approx("d2", share, 1000).alias("limit"))
    return _estimate(measured.join(F.broadcast(limits) if few else limits, ["grp", "start"]).where("d2 <= limit"))


def least_determinant_fits(passing: DataFrame) -> DataFrame:
    """Per group ``grp`` of vectors ``x``, the ``centre`` and ``precision`` of the half with
    the least covariance determinant found from three starts: the medians, the quarter
    closest to them, and all documents."""
    medians = stored(_medians(passing), "robust-start")
    inner = _concentrate(passing, medians, CORE_SHARE / 2).withColumn("start", F.lit("inner"))
    fits = stored(medians.unionByName(inner).unionByName(_estimate(passing.withColumn("start", F.lit("all")))), "robust-start")
    for _ in range(FIRST_STEPS):
        fits = stored(_concentrate(passing, fits), "robust-fit")
    best = F.min_by(F.struct("start", "centre", "precision", "log_det"), F.struct("log_det", "start"))
    fits = stored(fits.groupBy("grp").agg(best.alias("best")).select("grp", "best.*"), "robust-fit")
    for _ in range(MOST_STEPS):
        following = stored(_concentrate(passing, fits), "robust-fit")
        fallen = following.join(fits.select("grp", F.col("log_det").alias("before")), "grp").where(F.col("log_det") < F.col("before") - SETTLED)
        fits = following
        if fallen.isEmpty():
            break
    return fits.select("grp", "centre", "precision")


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, squared distance ``d2``
    from its group's ordinary documents, and ``kept``.

    ``d2`` is null where the base rules fail, since such texts take no part in
    the estimates.
    """
    vectors = stored(_with_group(stored(text_vectors(docs), "text-vectors")), "grouped-vectors")
    passing = vectors.where("not base_failed").select("grp", "x")
    fit = least_determinant_fits(passing)
    few = fit.count() <= BROADCAST_FITS
    medians = (passing.join(F.broadcast(fit) if few else fit, "grp").withColumn("d2", _squared_distance())
               .groupBy("grp").agg(F.percentile_approx("d2", 0.5, 1000).alias("middle")))
    # The closest documents vary less than all of them; half of all must lie within the normal median.
    scale = F.greatest(F.lit(1.0), F.col("middle") / NORMAL_MEDIAN)
    scaled = stored(fit.join(medians, "grp").withColumn("scale", scale).drop("middle"), "robust-fit")
    d2 = F.when(~F.col("base_failed"), _squared_distance() / F.col("scale"))
    judged = vectors.join(F.broadcast(scaled) if few else scaled, "grp", "left").withColumn("d2", d2)
    kept = ~F.col("base_failed") & (F.col("d2") <= MAX_DISTANCE**2)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "d2")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document of a data set."""
    return judge_quality(table(spark, folder, "documents"))
