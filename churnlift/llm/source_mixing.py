"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over
its present share of the text. Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a uniform
number hashed from the seed and ``doc_id``, so that a rerun or a recomputed task
draws the same. The copies are then shuffled globally by another hash.

Odd input: null sources form a source of their own; empty and null texts weigh
one byte; rows with one ``doc_id`` draw alike; an empty table stays empty. A
column of the input named ``copy_no`` is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import stored, table, text_or_empty

TEMPERATURE = 0.7
SEED = 20

_KEY, _RATE, _CUMULATIVE, _ORDER = "_mix_source", "_mix_rate", "_mix_cumulative", "_mix_order"


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                 budget: float = 1.0) -> DataFrame:
    """Mean copies of a document, per source.

    ``weights`` gives target shares by source name (others get none). Without
    it, a source's target share follows its size to the power ``temperature``,
    which lifts small sources. ``budget`` is the mixture's size over the input's.
    """
    sizes = docs.groupBy(_source_key().alias(_KEY)).agg(
        F.sum(F.greatest(F.octet_length(text_or_empty()), F.lit(1))).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([("=" + k, float(v)) for k, v in weights.items()],
                                                  f"{_KEY} string, weight double")
        sizes = sizes.join(given, _KEY, "left").fillna(0.0, ["weight"])
    sizes = stored(sizes, "source-sizes")
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(budget)) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return sizes.crossJoin(F.broadcast(totals)).select(_KEY, F.coalesce(rate, F.lit(0.0)).alias(_RATE))


def cumulative_poisson(rate: Column) -> Column:
    """P(copies <= k) for k = 0, 1, ... until the rest is far below the
    resolution of the uniform numbers."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + F.exp(log_p))).alias("sums"))

    sums = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])
    return F.when(rate > 0, sums).otherwise(F.array(F.lit(1.0)))


def uniform(*cols: Column | str) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) * F.lit(math.ldexp(1, -53))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                budget: float = 1.0, seed: int = SEED) -> DataFrame:
    """The mixture: the input's columns and ``copy_no`` from 1, in random order."""
    rates = stored(source_rates(docs, weights, temperature, budget).select(
        _KEY, cumulative_poisson(F.col(_RATE)).alias(_CUMULATIVE)), "source-rates")
    draw = uniform(F.lit(seed), "doc_id")
    copies = F.size(F.filter(_CUMULATIVE, lambda below: below <= draw))
    names = [c for c in docs.columns if c != "copy_no"]
    drawn = (docs.withColumn(_KEY, _source_key()).join(rates, _KEY).withColumn(_CUMULATIVE, copies)
             .where(F.col(_CUMULATIVE) > 0)
             .select(*names, F.explode(F.sequence(F.lit(1), F.col(_CUMULATIVE))).alias("copy_no")))
    shuffled = drawn.withColumn(_ORDER, F.xxhash64(F.lit(seed + 1), "doc_id", "copy_no"))
    return shuffled.repartition(_ORDER).sortWithinPartitions(_ORDER).drop(_ORDER)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set, mixed so that small sources weigh more."""
    return mix_sources(table(spark, folder, "documents"))
