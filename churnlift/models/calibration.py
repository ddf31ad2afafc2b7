"""Effect scores brought to the size of the effects observed on left-out members."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.operators.ordering import bucketize, quantile_cuts

# Scores are judged in this many groups of about equal size, which bounds the monotone fit.
GROUPS = 100


def calibrated(scored: DataFrame, judged: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``scored`` with ``calibrated``, the effect that members with such a score ``te`` showed.

    ``judged`` holds members that the scoring model never saw, with ``te`` and ``target``, an
    unbiased estimate of each one's effect. The mean target may only rise with the score, so
    the order of members stays, but for ties. Between groups it is interpolated. Without
    judged members the result is null.
    """
    known = judged.where("te is not null and target is not null")
    grouped = bucketize(known, F.col("te"), "_group", quantile_cuts(known, "te", groups)).groupBy("_group").agg(
        F.avg("te").alias("_score"), F.avg("target").alias("_effect"), F.count("*").cast("double").alias("_rows")).checkpoint()
    if grouped.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_score", labelCol="_effect", weightCol="_rows", predictionCol="calibrated").fit(grouped)
    return model.transform(scored.withColumn("_score", F.col("te").cast("double"))).drop("_score")
