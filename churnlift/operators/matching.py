"""Comparing members with those of the other arm who were equally likely to be contacted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.operators.ordering import DEFAULT_BUCKETS, max_before, quantile_cuts

# Propensities further apart than this aren't comparable.
MAX_DISTANCE = 0.01
# Propensities are compared in steps of 1e-12, so that rounding decides no match.
STEPS = 10**12

ARMS = (0, 1)


def _propensity_table(rows: DataFrame) -> DataFrame:
    """One row per split and propensity, with each arm's rows there as ``arm0`` and ``arm1``:
    their number, how many stayed, and their member if they all belong to one."""
    arms = []
    for arm in ARMS:
        member = F.when(F.col("outreach") == arm, F.col("member_id"))
        n = F.count(member)
        summary = F.struct(
            F.col("step").alias("at"), F.min(F.when(F.col("outreach") == arm, F.col("g"))).alias("g"), n.alias("n"),
            F.sum(F.when(F.col("outreach") == arm, 1 - F.col("churn"))).alias("stayed"),
            F.when(F.min(member) == F.max(member), F.min(member)).alias("owner"))
        arms.append(F.when(n > 0, summary).alias(f"arm{arm}"))
    return rows.groupBy("split", "step").agg(F.count("*").alias("size"), *arms)


def _add_neighbours(table: DataFrame, side: str, cuts: list[float]) -> DataFrame:
    """Add the nearest propensity on one side at which each arm has rows, and the nearest
    one beyond it that has rows of another member.

    The second one serves the member to whom all rows at the first belong. It lies before
    the whole run of propensities that belong to that member alone.
    """
    sign = 1 if side == "below" else -1
    points = {f"{side}{arm}": F.when(F.col(f"arm{arm}").isNotNull(), F.struct((sign * F.col("step")).alias("order"), f"arm{arm}.*"))
              for arm in ARMS}
    ordered = table.withColumn("order", sign * F.col("step")).withColumns(points)
    cuts = sorted(sign * c for c in cuts)
    near = max_before(ordered, "order", list(points), ("split",), cuts, prefix="near_").checkpoint()
    turns = {f"turn_{p}": F.when(F.col(p).isNotNull() & ~F.coalesce(F.col(f"{p}.owner") == F.col(f"near_{p}.owner"), F.lit(False)),
                                 F.col(f"near_{p}")) for p in points}
    far = max_before(near.withColumns(turns), "order", list(turns), ("split",), cuts, prefix="far_")
    return far.withColumnsRenamed({f"far_turn_{p}": f"far_{p}" for p in points}).drop("order", *points, *turns).checkpoint()


def _join_propensities(rows: DataFrame, table: DataFrame, n_buckets: int) -> DataFrame:
    """Join rows with their propensity's summary. Propensities with so many rows that one
    would fill a task are broadcast; there are at most ``n_buckets`` of them."""
    many = F.col("size") > rows.count() / n_buckets
    frequent, others = F.broadcast(table.where(many)), table.where(~many)
    keys = ["split", "step"]
    return rows.join(frequent, keys).unionByName(rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti").join(others, keys))


def _total(items: Column, field: str) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, item: total + item[field])


def matched_effects(scored: DataFrame, max_distance: float = MAX_DISTANCE, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Compare each row with the rows of other members in the same split and the other arm
    whose propensity ``g`` is nearest.

    Adds ``matches`` (all rows at the smallest distance), that ``distance``, the
    ``matched_retention`` (their share that stayed) and ``effect`` (retention with outreach less
    retention without). Rows without anyone within ``max_distance`` have 0 matches and nulls.

    Rows are counted per propensity first, and neighbours are sought among these counts, so
    many members with one propensity cost no more than one. ``scored`` holds ``split``,
    ``member_id``, ``outreach``, ``churn`` and ``g``, none of them null. It is read several times
    and must give the same rows each time. A member's own rows in the other arm are gathered in
    one list, one entry per propensity.
    """
    rows = scored.withColumn("step", F.round(F.col("g") * STEPS).cast("bigint"))
    table = _propensity_table(rows).checkpoint()
    cuts = quantile_cuts(table, "step", n_buckets)
    for side in ("below", "above"):
        table = _add_neighbours(table, side, cuts)

    # Members with rows in both arms must not be matched with themselves.
    own = rows.groupBy("split", "member_id", "outreach", "step").agg(F.count("*").alias("n"), F.sum(1 - F.col("churn")).alias("stayed"))
    own = own.groupBy("split", "member_id").agg(
        F.collect_list(F.struct("outreach", "step", "n", "stayed")).alias("own"), F.count_distinct("outreach").alias("arms"))
    joined = _join_propensities(rows, table, n_buckets).join(own.where("arms = 2").drop("arms"), ["split", "member_id"], "left")

    def other_arm(prefix: str) -> Column:
        return F.when(F.col("outreach") == 1, F.col(f"{prefix}0")).otherwise(F.col(f"{prefix}1"))

    def point(prefix: str, beyond: str | None = None) -> Column:
        """What the other arm has there, or beyond if it is all this member's own."""
        found = other_arm(prefix)
        usable = F.when(~F.coalesce(found["owner"] == F.col("member_id"), F.lit(False)), found)
        if beyond:
            usable = F.coalesce(usable, other_arm(beyond))
        return F.when(usable.isNotNull(), F.struct(
            F.abs(usable["at"] - F.col("step")).alias("steps"), F.abs(usable["g"] - F.col("g")).alias("distance"),
            usable["at"].alias("at"), usable["n"].alias("n"), usable["stayed"].alias("stayed")))

    points = F.array_compact(F.array(point("arm"), point("near_below", "far_below"), point("near_above", "far_above")))
    nearest = joined.withColumn("points", points).withColumn("steps", F.array_min("points")["steps"])
    limit = round(max_distance * STEPS)
    nearest = nearest.withColumn("points", F.when(F.col("steps") <= limit, F.filter(
        "points", lambda p: p["steps"] <= F.col("steps") + 1)))
    own_there = F.filter(F.coalesce("own", F.array()), lambda o: (o["outreach"] != F.col("outreach")) & F.exists(
        "points", lambda p: p["at"] == o["step"]))
    counted = nearest.withColumn("own", own_there).select(
        *scored.columns, F.coalesce(_total(F.col("points"), "n") - _total(F.col("own"), "n"), F.lit(0)).alias("matches"),
        F.array_min("points")["distance"].alias("distance"), (_total(F.col("points"), "stayed") - _total(F.col("own"), "stayed")).alias("stayed"))
    sign = 2 * F.col("outreach") - 1
    return counted.withColumn("matched_retention", F.try_divide("stayed", "matches")).drop("stayed").withColumn(
        "effect", sign * (1 - F.col("churn") - F.col("matched_retention")))


def mean_matched_effects(matched: DataFrame) -> DataFrame:
    """Per split and arm, the mean effect with its matched and unmatched rows."""
    return matched.groupBy("split", "outreach").agg(
        F.avg("effect").alias("effect"), F.count_if(F.col("matches") > 0).alias("matched"),
        F.count_if(F.col("matches") == 0).alias("unmatched"))
