"""Feature importance by exchanging one feature's values among all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlift.models.xlearner import XLearnerModel
from churnlift.operators import ordering, uplift_metrics
from churnlift.session import fresh_path

SHUFFLES = 5


def random_partners(rows: DataFrame, features: list[str], seed: int, n_buckets: int) -> DataFrame:
    """Each row with the features of another one, ``drawn``, so that every row gives its
    features once.

    Two random orders of the same rows are numbered range by range and joined by number,
    which needs no task that holds all rows.
    """
    # Hashes are spread evenly over all 64-bit numbers.
    cuts = [2.0**64 * i / n_buckets - 2.0**63 for i in range(1, n_buckets)]

    def numbered(salt: str, *columns) -> DataFrame:
        key = F.xxhash64("row", F.lit(seed), F.lit(salt))
        return ordering.rank_by_key(rows.select("row", *columns), key, [key, F.col("row")], "number", cuts=cuts).drop("row")

    kept = [c for c in rows.columns if c != "row"]
    return numbered("takes", *kept).join(numbered("gives", F.struct(*features).alias("drawn")), "number").drop("number")


def shuffled_importance(model: XLearnerModel, rows: DataFrame, shuffles: int = SHUFFLES, n_buckets: int = 64) -> DataFrame:
    """Per feature of the model: its Qini coefficient over ``rows``, the mean coefficient
    with the feature's values exchanged at random, their difference and its rank."""
    features = model.features
    rows = rows.select("outreach", "churn", *features).withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    unchanged = model.transform(rows, ("te",)).select("outreach", "churn", "te").checkpoint(eager=True)
    exact = uplift_metrics.qini_auc(unchanged, "te", n_buckets=n_buckets).first()
    qini, random, perfect = (exact[c] if exact else None for c in ("qini_auc", "area_random", "area_perfect"))
    drawn = random_partners(rows, features, 0, n_buckets).withColumn("shuffle", F.lit(0))
    for i in range(1, shuffles):
        drawn = drawn.unionByName(random_partners(rows, features, i, n_buckets).withColumn("shuffle", F.lit(i)))
    # Every shuffle of every feature ranks all rows anew.
    changed = drawn.select("*", F.posexplode(F.array(*map(F.lit, features))).alias("at", "feature")).withColumns(
        {f: F.when(F.col("at") == i, F.col(f"drawn.{f}")).otherwise(F.col(f)) for i, f in enumerate(features)})
    ranking = F.col("shuffle") * len(features) + F.col("at")
    path = fresh_path(rows.sparkSession, "shuffled_scores")
    model.transform(changed, ("te",)).select(ranking.alias("ranking"), F.col("te").alias("score"), "outreach", "churn").write.parquet(path)
    areas = uplift_metrics.areas_of_rankings(rows.sparkSession.read.parquet(path), ordering.quantile_cuts(unchanged, "te", n_buckets))
    # The same rows in another order: the random and the perfect ranking stay as they are.
    coefficient = F.try_divide(F.col("area") - F.lit(random), F.lit(perfect) - F.lit(random))
    name = F.element_at(F.array(*map(F.lit, features)), F.col("ranking") % len(features) + 1)
    found = areas.groupBy(name.alias("feature")).agg(F.avg(coefficient).alias("shuffled_qini"))
    # Rounded, so that a feature that changes nothing has importance 0 and ties go by name.
    importance = F.round(F.lit(qini).cast("double") - F.col("shuffled_qini"), 12)
    listed = found.select("feature", F.lit(qini).cast("double").alias("qini_auc"), "shuffled_qini", importance.alias("importance"))
    # One row for each feature.
    return listed.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
