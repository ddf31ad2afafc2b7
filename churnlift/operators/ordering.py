"""Global order without a single-partition window.

A window ordered over a whole table (``Window.orderBy(...)`` with no
partition) moves every row into one task. The operators here give the same
answers -- running totals in a global order and unique ranks -- while every
step stays distributed:

1. Order keys are cut into ranges at approximate quantiles (one small
   sketch aggregate; the cut points are a bounded list of doubles). The cut
   points only balance the work: the answer never depends on them.
2. Each range is totalled, the totals (one row per range) are prefix-summed
   and broadcast back as offsets; their size is bounded by the range count.
3. A window partitioned by range finishes the job and adds the offset.

Every step is a deterministic function of the data, so a lost executor
recomputes exactly the same ranges and offsets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# Range cut points only balance work, so a coarse sketch is enough.
RANGE_ERROR = 0.01
QUANTILE_ERROR = 0.001


def _range_error(n: int) -> float:
    """Sketch error fine enough that ``n`` ranges stay within a few times
    their target size."""
    return min(RANGE_ERROR, 0.5 / max(n, 1))


def quantile_cuts(df: DataFrame, col: str, n: int, rel_err: float | None = None) -> list[float]:
    """Distinct approximate ``1/n .. (n-1)/n`` quantiles of a numeric column."""
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    qs = df.approxQuantile(col, probs, rel_err if rel_err is not None else _range_error(n))
    return sorted({float(q) for q in qs if q is not None and not math.isnan(q)})


def quantile_cuts_many(df: DataFrame, cols: list[str], n: int,
                       rel_err: float | None = None) -> list[list[float]]:
    """:func:`quantile_cuts` of several columns in a single pass."""
    if n <= 1:
        return [[] for _ in cols]
    probs = [i / n for i in range(1, n)]
    per_col = df.approxQuantile(cols, probs, rel_err if rel_err is not None else _range_error(n))
    return [sorted({float(q) for q in qs if q is not None and not math.isnan(q)}) for qs in per_col]


def bucketize(df: DataFrame, value: Column, out_col: str, cuts: list[float]) -> DataFrame:
    """Add ``out_col``: the index of the range of ``value`` between ``cuts``
    (monotone in ``value``)."""
    if not cuts:
        return df.withColumn(out_col, F.lit(0))
    tmp = f"{out_col}__v"
    splits = [-math.inf] + cuts + [math.inf]
    with_v = df.withColumn(tmp, value.cast("double"))
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col, handleInvalid="error")
    return b.transform(with_v).withColumn(out_col, F.col(out_col).cast("int")).drop(tmp)


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc() if descending else F.col(col).asc()


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    partition_cols: tuple[str, ...] | list[str] = (),
    tie_cols: tuple[str, ...] | list[str] = (),
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
    cuts: list[float] | None = None,
) -> DataFrame:
    """Add ``cum_<v>`` for every ``v`` in ``value_cols``: the sum of ``v`` over
    all rows of the same partition up to and including this row, in the order
    ``order_col`` (then ``tie_cols`` ascending).

    Rows must be unique in ``(partition_cols, order_col, tie_cols)`` and
    ``order_col`` must be numeric and never null or NaN. ``partition_cols``
    must have few values (a split, an arm): the offsets table has one row
    per partition value and range and is broadcast. ``cuts`` may supply the
    range boundaries (any increasing list); by default they are quantiles.
    """
    part = list(partition_cols)
    if cuts is None:
        cuts = quantile_cuts(df, order_col, n_buckets)
    b = bucketize(df, F.col(order_col), "_rng", cuts)
    totals = b.groupBy(*part, "_rng").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*part).orderBy(_order("_rng", descending)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part, "_rng",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    joined = b.join(F.broadcast(offsets), [*part, "_rng"], "inner")
    upto = Window.partitionBy(*part, "_rng").orderBy(
        _order(order_col, descending), *[F.col(c).asc() for c in tie_cols]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns(
        {f"{prefix}{v}": F.sum(v).over(upto) + F.col(f"_off_{v}") for v in value_cols}
    )
    return out.drop("_rng", *[f"_off_{v}" for v in value_cols])


def max_before(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    partition_cols: tuple[str, ...] | list[str] = (),
    cuts: list[float] | tuple[float, ...] = (),
    prefix: str = "before_",
) -> DataFrame:
    """Add ``before_<v>`` for every ``v`` in ``value_cols``: the greatest ``v`` among the
    rows of the same partition that come before this one by ``order_col``, null if none.

    Values may be structs; one that begins with ``order_col`` thus brings along the last row
    that has a value. Rows must be unique in ``(partition_cols, order_col)``. ``cuts`` are the
    boundaries of the ranges that tasks work on; partition values must be few.
    """
    part = list(partition_cols)
    b = bucketize(df, F.col(order_col), "_rng", list(cuts))
    tops = b.groupBy(*part, "_rng").agg(*[F.max(v).alias(f"_top_{v}") for v in value_cols])
    earlier = Window.partitionBy(*part).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*part, "_rng", *[F.max(f"_top_{v}").over(earlier).alias(f"_top_{v}") for v in value_cols])
    within = Window.partitionBy(*part, "_rng").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = b.join(F.broadcast(carried), [*part, "_rng"])
    return joined.withColumns({f"{prefix}{v}": F.greatest(F.max(v).over(within), F.col(f"_top_{v}")) for v in value_cols}).drop(
        "_rng", *[f"_top_{v}" for v in value_cols])


def rank_rows(
    df: DataFrame,
    order_col: str,
    tie_col: str,
    descending: bool = True,
    tie_value: Column | None = None,
    extra_ties: tuple[str, ...] | list[str] = (),
    partition_cols: tuple[str, ...] | list[str] = (),
    rank_col: str = "rank",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Number rows ``1..N`` (per partition) by ``order_col`` (descending by
    default), ties broken by ``tie_col`` then ``extra_ties`` ascending; rows
    equal in all of these take their positions in any order.

    A heavily tied ``order_col`` value (say a third of all rows) is split into
    ranges of ``tie_col`` (``tie_value`` gives its numeric form for range
    cutting, by default the column cast to double), so no group of rows ever
    lands whole on one task. ``order_col`` must never be null or NaN.
    """
    part = list(partition_cols)
    tv = tie_value if tie_value is not None else F.col(tie_col).cast("double")
    with_tv = df.withColumn("_tie_v", tv).withColumn("_ord_v", F.col(order_col).cast("double"))
    # One sketch pass gives the range boundaries of both the tie and the order key.
    tie_cuts, order_cuts = quantile_cuts_many(with_tv, ["_tie_v", "_ord_v"], n_buckets)
    b = bucketize(with_tv, F.col("_tie_v"), "_tie_rng", tie_cuts).drop("_tie_v", "_ord_v")
    groups = b.groupBy(*part, order_col, "_tie_rng").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(groups, order_col, ["_n"], descending, part, ["_tie_rng"], n_buckets, cuts=order_cuts)
    starts = cum.select(*part, order_col, "_tie_rng", (F.col("cum__n") - F.col("_n")).alias("_start"))
    joined = b.join(starts, [*part, order_col, "_tie_rng"], "inner")
    w = Window.partitionBy(*part, order_col, "_tie_rng").orderBy(
        F.col(tie_col).asc(), *[F.col(c).asc() for c in extra_ties]
    )
    ranked = joined.withColumn(rank_col, F.col("_start") + F.row_number().over(w))
    return ranked.drop("_start", "_tie_rng")


def first_rows(df: DataFrame, order_col: str, tie_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the highest ``order_col``, ties by ``tie_col`` ascending,
    ranked from 1. Every task keeps its own best ``n`` rows; only those are ranked."""
    order = (F.col(order_col).desc(), F.col(tie_col).asc())
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_by_key(
    df: DataFrame,
    key: Column,
    order: list[Column],
    rank_col: str = "rank",
    n_buckets: int = DEFAULT_BUCKETS,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Number rows ``1..N`` by ``order`` when a numeric ``key`` never
    decreases along that order (ties in ``key`` are allowed).

    Rows are cut into ranges of ``key`` at approximate quantiles, each range
    is counted, the counts become broadcast offsets, and one window per range
    numbers its rows: a single shuffle of the rows. A composite order such as
    (member, time) packs into such a key, which splits a member holding a
    large share of all rows across many ranges. ``cuts`` may supply the range
    boundaries where the keys' distribution is known.
    """
    keyed = df.withColumn("_key", key.cast("double"))
    if cuts is None:
        cuts = quantile_cuts(keyed, "_key", n_buckets)
    b = bucketize(keyed, F.col("_key"), "_rng", cuts).drop("_key")
    totals = b.groupBy("_rng").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rng", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = b.join(F.broadcast(offsets), "_rng")
    w = Window.partitionBy("_rng").orderBy(*order)
    return joined.withColumn(rank_col, F.col("_off") + F.row_number().over(w)).drop("_rng", "_off")


def require_finite(df: DataFrame, col: str) -> DataFrame:
    """Fail the job (lazily, on the executors) if ``col`` is null or NaN."""
    c = F.col(col)
    return df.withColumn(
        col,
        F.when(c.isNull() | F.isnan(c), F.raise_error(F.lit(f"{col} must not be null or NaN"))).otherwise(c),
    )


def percentile_buckets(df: DataFrame, score_col: str, n: int = 100, rel_err: float = QUANTILE_ERROR,
                       out_col: str = "bucket") -> DataFrame:
    """Approximate descending percentile bucket ``1..n`` of every row, without
    a global sort: one quantile sketch, then a map-only lookup.

    A row's bucket is ``1 + #{j : q_j <= -score}`` where ``q_j`` is the
    approximate ``j/n`` quantile of ``-score``; repeated cut points keep their
    multiplicity, so a heavily tied score still lands in the right bucket.
    Buckets never decrease as the score decreases.
    """
    neg = df.withColumn("_neg", -F.col(score_col).cast("double"))
    probs = [j / n for j in range(1, n)]
    qs = [float(q) for q in neg.approxQuantile("_neg", probs, rel_err)] if n > 1 else []
    cuts = sorted(set(qs))
    # cum[i] = how many cut points are <= cuts[i]
    cum = [sum(1 for q in qs if q <= c) for c in cuts]
    if not cuts:
        return neg.withColumn(out_col, F.lit(1)).drop("_neg")
    b = bucketize(neg, F.col("_neg"), "_rng", cuts)
    lookup = F.array(*[F.lit(0)] + [F.lit(c) for c in cum])
    return b.withColumn(out_col, (F.lit(1) + F.element_at(lookup, F.col("_rng") + 1)).cast("int")).drop(
        "_neg", "_rng"
    )
