"""Outreach lists that keep within what each team and all teams together can spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.operators.ordering import DEFAULT_BUCKETS, rank_rows, running_totals


def within_budgets(scored: DataFrame, budgets: DataFrame, total: int | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``scored`` with ``position`` and whether each member is ``contacted``.

    ``scored`` has one row per member: ``member_id``, ``team``, the effect score ``te`` and the
    whole ``cost`` of a contact, above 0. ``budgets`` has one ``budget`` per team, and ``total``
    limits all teams together. Members come by effect per cost, ties by key, and each team's
    list ends before the first one that it cannot pay; the joint limit then ends the joined
    lists in the same way. No budget is ever exceeded. Where all contacts cost the same, no
    other choice has a greater summed effect; otherwise the first contact left out bounds what
    each limit loses. Members without a positive effect, and teams without a budget, are not
    contacted. Teams must be few; members of a team may be any number.
    """
    worth = scored.where((F.col("te") > 0) & (F.col("cost") > 0)).withColumn("_worth", F.col("te") / F.col("cost"))
    ordered = rank_rows(worth, "_worth", "member_id", rank_col="position", n_buckets=n_buckets).select(
        "member_id", "team", "cost", "position").checkpoint()
    spent = running_totals(ordered.where("team is not null"), "position", ["cost"], partition_cols=("team",), n_buckets=n_buckets)
    chosen = spent.join(F.broadcast(budgets.select("team", "budget")), "team").where("cum_cost <= budget")
    if total is not None:
        chosen = running_totals(chosen.select("position", "member_id", "cost").checkpoint(), "position", ["cost"],
                                n_buckets=n_buckets).where(F.col("cum_cost") <= total)
    contacts = chosen.select("member_id", F.lit(True).alias("_chosen"))
    return scored.join(ordered.select("member_id", "position"), "member_id", "left").join(contacts, "member_id", "left").select(
        *[F.col(f"`{c}`") for c in scored.columns], "position", F.coalesce("_chosen", F.lit(False)).alias("contacted"))
