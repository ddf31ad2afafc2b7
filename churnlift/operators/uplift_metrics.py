"""Uplift evaluation: Qini curves and coefficients, uplift at k, outreach size.

Input is a scored frame with a score column, ``churn`` and ``outreach``.
Retained is ``y = 1 - churn``; treated means ``outreach = 1``. Members are
taken by descending score and tied members enter together, so the curve has
one point per distinct score:

    Q(n)      = yt - yc * nt / nc        (second term 0 while nc = 0)
    random(n) = n * Q(N) / N
    perfect   = Q for the score y * (2T - 1)
    qini_auc  = (area(Q) - area(random)) / (area(perfect) - area(random))

with areas by the trapezoid rule from the origin. Each point's previous
point is its running total minus its own counts, so areas need no ``lag``
across ranges and every running total comes from
:func:`churnlift.operators.ordering.running_totals`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.functions.scores import perfect_uplift_score
from churnlift.operators.ordering import (
    DEFAULT_BUCKETS,
    bucketize,
    quantile_cuts,
    rank_rows,
    require_finite,
    running_totals,
)

COUNTS = ("n", "nt", "nc", "yt", "yc")


def _q(yt: Column, yc: Column, nt: Column, nc: Column) -> Column:
    return F.when(nc == 0, yt.cast("double")).otherwise(yt - yc * (nt / nc)).cast("double")


def arm_points(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct score (per partition): rows, treated, controls, and the
    retained of each arm."""
    y = F.lit(1) - F.col("churn")
    t = F.col("outreach")
    checked = require_finite(scored, score_col)
    return checked.groupBy(*partition_cols, score_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).cast("bigint").alias("nt"),
        F.sum(F.lit(1) - t).cast("bigint").alias("nc"),
        F.sum(y * t).cast("bigint").alias("yt"),
        F.sum(y * (F.lit(1) - t)).cast("bigint").alias("yc"),
    )


# The ideal score y * (2T - 1) takes only the values -1, 0 and 1, so its
# ranges are known without a sketch.
PERFECT_CUTS = [-0.5, 0.5]


def cumulative_arm_counts(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
                          n_buckets: int = DEFAULT_BUCKETS, keep_own: bool = False,
                          cuts: list[float] | None = None) -> DataFrame:
    """At each distinct score, highest first: running counts of rows, treated,
    controls and retained of each arm with score >= it."""
    pts = arm_points(scored, score_col, partition_cols)
    cum = running_totals(pts, score_col, list(COUNTS), True, partition_cols, (), n_buckets, cuts=cuts)
    cols = [*partition_cols, F.col(score_col).alias("score")]
    cols += [F.col(f"cum_{c}").cast("bigint").alias(c) for c in COUNTS]
    if keep_own:
        cols += [F.col(c).alias(f"own_{c}") for c in COUNTS]
    return cum.select(*cols)


def _origin(scored: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    return scored.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_rows")).select(
        *partition_cols, F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("score"),
        F.lit(0.0).alias("qini"),
    )


def qini_curve(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
               n_buckets: int = DEFAULT_BUCKETS, cuts: list[float] | None = None) -> DataFrame:
    """Qini curve points ``(n, score, qini)``, the origin included (score null)."""
    cum = cumulative_arm_counts(scored, score_col, partition_cols, n_buckets, cuts=cuts)
    pts = cum.select(*partition_cols, "n", "score",
                     _q(F.col("yt"), F.col("yc"), F.col("nt"), F.col("nc")).alias("qini"))
    return _origin(scored, partition_cols).unionByName(pts)


def _areas(scored: DataFrame, score_col: str, partition_cols: tuple[str, ...], n_buckets: int,
           label: str, cuts: list[float] | None = None) -> DataFrame:
    cum = cumulative_arm_counts(scored, score_col, partition_cols, n_buckets, keep_own=True, cuts=cuts)
    q_here = _q(F.col("yt"), F.col("yc"), F.col("nt"), F.col("nc"))
    prev = {c: F.col(c) - F.col(f"own_{c}") for c in COUNTS}
    q_prev = _q(prev["yt"], prev["yc"], prev["nt"], prev["nc"])
    step = F.col("own_n").cast("double") * (q_here + q_prev) / 2.0
    return cum.groupBy(*partition_cols).agg(
        F.sum(step).alias(f"area_{label}"),
        F.sum("own_n").cast("bigint").alias(f"_N_{label}"),
        F.sum("own_nt").alias("_nt"), F.sum("own_nc").alias("_nc"),
        F.sum("own_yt").alias("_yt"), F.sum("own_yc").alias("_yc"),
    )


def qini_auc(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
             n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Normalised Qini coefficient per partition, with the three areas and
    the row count ``members``; null when perfect and random areas coincide."""
    part = list(partition_cols)
    model = _areas(scored, score_col, partition_cols, n_buckets, "model")
    ideal = scored.withColumn("_perfect", perfect_uplift_score())
    perfect = _areas(ideal, "_perfect", partition_cols, n_buckets, "perfect", PERFECT_CUTS).select(
        *part, "area_perfect")
    q_total = _q(F.col("_yt"), F.col("_yc"), F.col("_nt"), F.col("_nc"))
    model = model.withColumn("area_random", F.col("_N_model").cast("double") * q_total / 2.0)
    if part:
        joined = model.join(perfect, part, "inner")
    else:
        joined = model.withColumn("_k", F.lit(0)).join(perfect.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return joined.select(
        *part,
        F.col("_N_model").alias("members"),
        F.try_divide(F.col("area_model") - F.col("area_random"),
                     F.col("area_perfect") - F.col("area_random")).alias("qini_auc"),
        "area_model", "area_random", "area_perfect",
    )


def _range_areas(batches: Iterator[pd.DataFrame], before: dict[tuple[int, int], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Areas under parts of Qini curves. Rows come by ranking, range and falling score; ``before``
    holds the counts ahead of each range."""
    counts = dict(before)

    def area(points: np.ndarray) -> pd.DataFrame:
        found = []
        ends = np.flatnonzero(np.any(np.diff(points[:, :2], axis=0) != 0, axis=1)) + 1
        for part in np.split(points, ends) if len(points) else []:
            key = (int(part[0, 0]), int(part[0, 1]))
            nt, nc, yt, yc = np.vstack([counts[key], counts[key] + np.cumsum(part[:, 3:], axis=0)]).T
            q = yt - yc * np.divide(nt, nc, out=np.zeros_like(nt), where=nc > 0)
            found.append((key[0], float(np.sum(np.diff(nt + nc) * (q[1:] + q[:-1]) / 2))))
            counts[key] = np.array([nt[-1], nc[-1], yt[-1], yc[-1]])
        return pd.DataFrame(found, columns=["ranking", "area"])

    # The last score of a batch stays open, as more rows may share it.
    last = np.empty((0, 7))
    for batch in batches:
        if batch.empty:
            continue
        t, y = batch["outreach"].to_numpy(np.float64), 1 - batch["churn"].to_numpy(np.float64)
        rows = np.vstack([last, np.column_stack([batch["ranking"], -batch["_rng"], batch["score"], t, 1 - t, y * t, y * (1 - t)])])
        first = np.flatnonzero(np.r_[True, np.any(rows[1:, :3] != rows[:-1, :3], axis=1)])
        points = np.hstack([rows[first, :3], np.add.reduceat(rows[:, 3:], first, axis=0)])
        last = points[-1:]
        yield area(points[:-1])
    yield area(last)


def areas_of_rankings(scored: DataFrame, cuts: list[float]) -> DataFrame:
    """``ranking`` and ``area``, the area under the Qini curve, for each of many rankings of the
    same members.

    ``scored`` has ``ranking`` (a number), ``score``, ``outreach`` and ``churn``, and is read
    twice. Its rows are moved once, to the range of scores between ``cuts`` that they belong to,
    and counted there as they stream by. Only the counts of each range come to the driver.
    """
    ranged = bucketize(require_finite(scored, "score"), F.col("score"), "_rng", cuts)
    t, y = F.col("outreach"), 1 - F.col("churn")
    totals = ranged.groupBy("ranking", "_rng").agg(F.sum(t), F.sum(1 - t), F.sum(y * t), F.sum(y * (1 - t))).toPandas()
    totals = totals.sort_values(["ranking", "_rng"], ascending=[True, False])
    own = totals.iloc[:, 2:].astype("float64")
    ahead = (own.groupby(totals["ranking"]).cumsum() - own).to_numpy()
    before = {(int(r), -int(b)): c for r, b, c in zip(totals["ranking"], totals["_rng"], ahead, strict=True)}
    ordered = ranged.repartition("ranking", "_rng").sortWithinPartitions("ranking", "_rng", F.desc("score"))
    return ordered.mapInPandas(partial(_range_areas, before=before), "ranking int, area double").groupBy("ranking").agg(
        F.sum("area").alias("area"))


def qini_reference_curves(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
                          n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The random line (at n = 0 and n = N) and the perfect-ranking curve
    (every point of the Qini curve of ``y * (2T - 1)``), as ``(curve, n, value)``."""
    part = list(partition_cols)
    t = F.col("outreach")
    y = F.lit(1) - F.col("churn")
    tot = scored.groupBy(*part).agg(
        F.count(F.lit(1)).alias("N"), F.sum(t).alias("nt"), F.sum(F.lit(1) - t).alias("nc"),
        F.sum(y * t).alias("yt"), F.sum(y * (F.lit(1) - t)).alias("yc"),
    )
    qn = _q(F.col("yt"), F.col("yc"), F.col("nt"), F.col("nc"))
    rnd = tot.select(*part, F.lit("random").alias("curve"), F.lit(0).cast("bigint").alias("n"),
                     F.lit(0.0).alias("value")).unionByName(
        tot.select(*part, F.lit("random").alias("curve"), F.col("N").cast("bigint").alias("n"),
                   qn.alias("value")))
    ideal = scored.withColumn("_perfect", perfect_uplift_score())
    perf = qini_curve(ideal, "_perfect", partition_cols, n_buckets, PERFECT_CUTS).select(
        *part, F.lit("perfect").alias("curve"), "n", F.col("qini").alias("value"))
    return rnd.unionByName(perf)


def outreach_size(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The smallest curve ``n`` maximising ``Q(n) - random(n)``: how many
    members to contact. Returns ``outreach_size``, ``gain`` and ``share = n/N``.

    Gains are compared after rounding to 9 decimals, so two points equal up
    to floating-point noise count as a tie and the smaller one wins.
    """
    part = list(partition_cols)
    curve = qini_curve(scored, score_col, partition_cols, n_buckets)
    w_tot = curve.groupBy(*part).agg(F.max("n").alias("_total"), F.max_by("qini", "n").alias("_q_total"))
    if part:
        c = curve.join(w_tot, part)
    else:
        c = curve.withColumn("_k", F.lit(0)).join(w_tot.withColumn("_k", F.lit(0)), "_k").drop("_k")
    c = c.withColumn(
        "gain",
        F.when(F.col("_total") > 0, F.col("qini") - F.col("n") * F.col("_q_total") / F.col("_total"))
        .otherwise(F.lit(0.0)),
    )
    best = c.groupBy(*part).agg(
        F.max_by(F.struct("n", "gain", "_total"), F.struct(F.round("gain", 9), -F.col("n"))).alias("b")
    )
    return best.select(
        *part,
        F.col("b.n").alias("outreach_size"),
        F.col("b.gain").alias("gain"),
        F.try_divide(F.col("b.n").cast("double"), F.col("b._total").cast("double")).alias("share"),
    )


def first_elbow(scored: DataFrame, score_col: str = "score", bins: int = 100, lookahead: int = 5,
                n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Outreach size at the first elbow of the Qini curve: the first place
    where targeting more members stops paying off.

    The gain over random targeting, ``Q(n) - random(n)``, is summarised as its
    highest point in each of ``bins`` equal slices of the population (a
    bounded table). The elbow is the first slice whose best point is positive
    and is not exceeded within the next ``lookahead`` slices; the answer is
    that point's ``n``. With no such slice it is the global best point.
    """
    curve = qini_curve(scored, score_col, (), n_buckets)
    tot = curve.agg(F.max("n").alias("_total"), F.max_by("qini", "n").alias("_q_total"))
    c = curve.withColumn("_k", F.lit(0)).join(tot.withColumn("_k", F.lit(0)), "_k").drop("_k")
    c = c.withColumn("gain", F.when(F.col("_total") > 0,
                                    F.col("qini") - F.col("n") * F.col("_q_total") / F.col("_total"))
                     .otherwise(F.lit(0.0)))
    c = c.withColumn("bin", F.when(F.col("_total") > 0, F.ceil(F.col("n") * bins / F.col("_total"))).otherwise(0))
    per_bin = c.groupBy("bin").agg(
        F.max_by(F.struct("n", "gain", "_total"), F.struct(F.round("gain", 9), -F.col("n"))).alias("b"))
    from pyspark.sql import Window

    ahead = Window.orderBy("bin").rowsBetween(1, lookahead)
    flagged = per_bin.select("bin", "b", F.max(F.round("b.gain", 9)).over(ahead).alias("ahead"))
    elbow = flagged.where((F.col("b.gain") > 0) & (F.coalesce(F.col("ahead"), F.lit(-math.inf)) <= F.round("b.gain", 9)))
    first = elbow.agg(F.min_by("b", "bin").alias("e"))
    best = per_bin.agg(F.max_by("b", F.struct(F.round("b.gain", 9), -F.col("b.n"))).alias("g"))
    pick = first.withColumn("_k", F.lit(0)).join(best.withColumn("_k", F.lit(0)), "_k")
    chosen = F.coalesce(F.col("e"), F.col("g"))
    return pick.select(
        chosen["n"].alias("outreach_size"), chosen["gain"].alias("gain"),
        F.try_divide(chosen["n"].cast("double"), chosen["_total"].cast("double")).alias("share"),
    )


def uplift_at_k(scored: DataFrame, k: float = 0.3, by_group: bool = False, score_col: str = "score",
                n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Treated minus control retention rate among the top ``k`` share.

    Overall: the first ``floor(k*N)`` rows ordered by score descending, then
    ``member_id``, ``outreach``, ``churn`` ascending. By group: the first
    ``floor(k*NT)`` treated and ``floor(k*NC)`` control rows, each arm ranked
    within itself. ``uplift`` is null when an arm has no row in the top.
    """
    checked = require_finite(scored, score_col)
    part = ["outreach"] if by_group else []
    sizes = checked.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    ranked = rank_rows(checked, score_col, "member_id", True, extra_ties=("outreach", "churn"),
                       partition_cols=part, n_buckets=n_buckets)
    limit = F.floor(F.lit(float(k)) * F.col("_size"))
    if part:
        joined = ranked.join(F.broadcast(sizes), part)
    else:
        joined = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(sizes.withColumn("_k", F.lit(0))), "_k")
    top = joined.where(F.col("rank") <= limit)
    y = F.lit(1) - F.col("churn")
    t = F.col("outreach")
    agg = top.agg(
        F.count_if(t == 1).alias("nt"), F.count_if(t == 0).alias("nc"),
        F.sum(F.when(t == 1, y).otherwise(0)).alias("yt"), F.sum(F.when(t == 0, y).otherwise(0)).alias("yc"),
    )
    uplift = F.when((F.col("nt") > 0) & (F.col("nc") > 0),
                    F.col("yt") / F.col("nt") - F.col("yc") / F.col("nc"))
    return agg.select(
        F.lit(float(k)).alias("k"), (F.col("nt") + F.col("nc")).cast("bigint").alias("n"),
        F.col("nt").cast("bigint").alias("nt"), F.col("nc").cast("bigint").alias("nc"),
        uplift.cast("double").alias("uplift"),
    )


def approx_qini_auc(scored: DataFrame, score_col: str = "score", bins: int = 1000,
                    rel_err: float = 0.0005) -> DataFrame:
    """Qini coefficient with scores coarsened to at most ``bins`` quantile
    ranges: every row still counts, but the curve has at most ``bins``
    points, so the running totals run on a table of bounded size."""
    checked = require_finite(scored, score_col)
    cuts = quantile_cuts(checked, score_col, bins, rel_err)
    coarse = bucketize(checked, F.col(score_col), "_bin", cuts).withColumn("_bin", F.col("_bin").cast("double"))
    res = qini_auc(coarse, "_bin", (), n_buckets=8)
    return res.select(F.col("qini_auc").alias("approx_qini_auc"), F.col("members").alias("n"))


def uplift_by_decile(scored: DataFrame, score_col: str = "te", n_buckets: int = 64) -> DataFrame:
    """Per split and tenth of its ranked members (1 holds the highest scores): the
    mean predicted effect beside the observed retention difference between arms,
    which is null where an arm is empty."""
    ranked = rank_rows(scored, score_col, "member_id", partition_cols=("split",), n_buckets=n_buckets)
    sizes = scored.groupBy("split").agg(F.count("*").alias("split_size"))
    kept = F.when(F.col("churn") == 0, 1.0).otherwise(0.0)
    treated, control = F.col("outreach") == 1, F.col("outreach") == 0
    # A few rows per split and rank range remain after partial aggregation, so few splits are no bottleneck.
    return (ranked.join(sizes, "split").withColumn("decile", F.expr("cast((10 * rank + split_size - 1) div split_size as int)"))
            .groupBy("split", "decile").agg(
                F.count("*").alias("members"), F.count_if(treated).alias("treated"), F.count_if(control).alias("controls"),
                F.avg(score_col).alias("predicted_effect"),
                (F.avg(F.when(treated, kept)) - F.avg(F.when(control, kept))).alias("observed_effect")))
