"""What outreach plans would achieve, and for whom outreach does harm."""

from __future__ import annotations

from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.operators.ordering import DEFAULT_BUCKETS, rank_rows, running_totals

# The list holds this percentage of all members, as 1,600 in 10,000.
LIST_PERCENT = 16
# Chance of naming any harmless group harmful.
ERROR_RATE = 0.05


def policy_values(scored: DataFrame, list_percent: int = LIST_PERCENT, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per outreach plan, the rows ``contacted``, the share of members it would retain,
    and its ``gain`` over no outreach with a 95% interval.

    ``scored`` has a doubly robust ``target`` and what it was made of, and the effect
    score ``te``. The plans contact nobody, everybody, all with a positive score, and
    the given percentage with the highest scores. Without rows there are no plans.
    """
    ranked = rank_rows(scored, "te", "member_id", extra_ties=("outreach", "churn", "target"), n_buckets=n_buckets)
    size = scored.agg(F.count("*").alias("size"))  # one row
    chosen = {"none": F.lit(False), "all": F.lit(True), "positive": F.col("te") > 0,
              "list": F.col("rank") <= F.expr(f"{list_percent} * size div 100")}
    plans = F.array(*[F.struct(F.lit(name).alias("plan"), rule.alias("contact")) for name, rule in chosen.items()])
    y = 1 - F.col("churn")
    untouched = F.col("mu0") + (1 - F.col("outreach")) * (y - F.col("mu0")) / (1 - F.col("g"))
    rows = ranked.join(F.broadcast(size)).select("target", untouched.alias("untouched"), F.inline(plans))
    gained = F.when(F.col("contact"), F.col("target")).otherwise(0.0)
    totals = rows.groupBy("plan").agg(
        F.count_if("contact").alias("contacted"), F.avg(gained).alias("gain"), F.avg("untouched").alias("untouched"),
        (1.96 * F.coalesce(F.stddev_samp(gained), F.lit(0.0)) / F.sqrt(F.count("*"))).alias("margin"))
    return totals.select("plan", "contacted", (F.col("gain") + F.col("untouched")).alias("retention"), "gain",
                         (F.col("gain") - F.col("margin")).alias("low"), (F.col("gain") + F.col("margin")).alias("high"))


def even_cuts(rows: DataFrame, features: tuple[str, ...], n_buckets: int = DEFAULT_BUCKETS) -> dict[str, float]:
    """The value of each feature that splits ``rows`` most evenly into those up to it and
    those above it, the smallest such value; features with one value are left out."""
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    values = rows.select(F.inline(each)).groupBy("feature", "value").agg(F.count("*").alias("n"))
    upto = running_totals(values, "value", ["n"], partition_cols=("feature",), n_buckets=n_buckets)
    size = rows.count()
    best = upto.where(F.col("cum_n") < size).groupBy("feature").agg(
        F.min(F.struct(F.abs(2 * F.col("cum_n") - size), "value")).alias("best"))
    return {r["feature"]: r["best"]["value"] for r in best.collect()}  # one row for each feature


def _effect(prefix: str) -> Column:
    return F.try_divide(f"{prefix}_yt", f"{prefix}_nt") - F.try_divide(f"{prefix}_yc", f"{prefix}_nc")


def harmful_groups(matrix: DataFrame, features: tuple[str, ...], most_conditions: int = 3, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The outreach effect in every group of members that one to ``most_conditions``
    features describe as low or high, and whether outreach does harm there.

    A group counts as harmful only if its effect on train rows is too low to be chance
    among as many groups as were looked at. Rows are counted once by the pattern of their
    features; the groups are made from those few counts, not from rows.
    """
    cuts = even_cuts(matrix.where(F.col("split") == "train"), features, n_buckets)
    used = [f for f in features if f in cuts]
    levels = [F.when(F.col(f) <= cuts[f], f"{f} low").otherwise(f"{f} high").alias(f) for f in used]
    y, treated, train = 1 - F.col("churn"), F.col("outreach") == 1, F.col("split") == "train"
    sides = {"train": train, "test": F.col("split") == "test"}
    counts = {f"{side}_{name}": (rule & arm, weight) for side, rule in sides.items() for name, arm, weight in (
        ("nt", treated, F.lit(1)), ("nc", ~treated, F.lit(1)), ("yt", treated, y), ("yc", ~treated, y))}
    patterns = matrix.select(*levels, *[F.when(rule, weight).otherwise(0).alias(name) for name, (rule, weight) in counts.items()]).groupBy(
        *used).agg(*[F.sum(name).alias(name) for name in counts])
    described = [F.array_join(F.array_sort(F.array(*some)), " & ") for n in range(1, most_conditions + 1) for some in combinations(used, n)]
    groups = patterns.select(F.explode(F.array(*described) if described else F.array().cast("array<string>")).alias("conditions"), *counts)
    groups = groups.groupBy("conditions").agg(*[F.sum(name).alias(name) for name in counts])
    nt, nc = F.col("train_nt"), F.col("train_nc")
    p = F.try_divide(F.col("train_yt") + F.col("train_yc"), nt + nc)
    error = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), nt) + F.try_divide(F.lit(1), nc)))
    judged = groups.where(nt + nc > 0).select(
        "conditions", (nt + nc).alias("train_rows"), _effect("train").alias("train_effect"), F.try_divide(_effect("train"), error).alias("z"),
        (F.col("test_nt") + F.col("test_nc")).alias("test_rows"), _effect("test").alias("test_effect")).checkpoint(eager=True)
    tested = judged.where("z is not null").count()
    limit = NormalDist().inv_cdf(ERROR_RATE / max(tested, 1))
    return judged.select("conditions", "train_rows", "train_effect", "z", F.coalesce(F.col("z") < limit, F.lit(False)).alias("harmful"),
                         "test_rows", "test_effect")
