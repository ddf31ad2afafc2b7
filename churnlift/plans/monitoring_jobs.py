"""Jobs that watch the outreach list and the uplift model from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF, DEFAULT_TOP_N
from churnlift.functions.scores import tenure_baseline_score
from churnlift.functions.timeparse import ntz_literal
from churnlift.models.xlearner import XLearnerModel
from churnlift.operators import cleaning, features, ordering, resampling, uplift_metrics
from churnlift.plans.datasets import load_dataset
from churnlift.plans.model_jobs import fit_on_train
from churnlift.plans.ranking_jobs import baseline_scored
from churnlift.session import default_buckets, fresh_path, shared_dir
from churnlift.sources.tables import read_table

# A quarter before the current cutoff.
PREVIOUS_CUTOFF = "2025-04-16 00:00:00"

# Observation window and feature cutoff of two successive half-year deliveries.
FIRST_HALF = (cleaning.Window("2024-07-16 00:00:00", "2025-01-15 23:59:59"), "2025-01-16 00:00:00")
SECOND_HALF = (cleaning.Window("2025-01-16 00:00:00", "2025-07-15 23:59:59"), DEFAULT_CUTOFF)


def outreach_list(labels: DataFrame, cutoff: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """``member_id`` and ``rank`` of the ``n`` members to contact first as of
    ``cutoff``. Later signups do not count; repeated rows are one member."""
    scores = labels.where(F.col("signup_date") < ntz_literal(cutoff)).groupBy("member_id").agg(
        F.max(tenure_baseline_score("signup_date", cutoff)).alias("score"))
    return ordering.first_rows(scores, "score", "member_id", n).select("member_id", "rank")


def list_changes(labels: DataFrame, old_cutoff: str, new_cutoff: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Members on the outreach list of either cutoff, with both ranks and the change."""
    old = outreach_list(labels, old_cutoff, n).withColumnRenamed("rank", "old_rank")
    new = outreach_list(labels, new_cutoff, n).withColumnRenamed("rank", "new_rank")
    change = F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "dropped").otherwise("kept")
    return old.join(new, "member_id", "full").select("member_id", "old_rank", "new_rank", change.alias("change"))


def outreach_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Who joined, stayed on and left the outreach list since the previous quarter."""
    labels = cleaning.clean_labels(read_table(spark, folder, "churn_labels"))
    return list_changes(labels, PREVIOUS_CUTOFF, DEFAULT_CUTOFF)


def qini_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each split's Qini coefficient with a 95% interval, and whether even its low
    end beats random targeting."""
    scored = baseline_scored(spark, folder, with_split=True)
    exact = uplift_metrics.qini_auc(scored, "score", ("split",), n_buckets=default_buckets(spark)).select("split", "qini_auc")
    members = scored.select("split", "member_id").distinct().groupBy("split").agg(F.count("*").alias("members"))
    return members.join(exact, "split").join(resampling.qini_intervals(scored), "split", "left").select(
        "split", "members", "qini_auc", "low", "high", (F.col("low") > 0).alias("beats_random"))


def distribution_distances(first: DataFrame, second: DataFrame, measures: list[str], n_buckets: int) -> DataFrame:
    """Per measure: rows and mean in both frames, and the largest difference
    between their shares of rows up to any value (0 for equal frames)."""
    def values(frame: DataFrame, in_first: int) -> DataFrame:
        each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return frame.select(F.inline(each)).groupBy("measure", "value").agg(
            (F.count("*") * in_first).alias("first"), (F.count("*") * (1 - in_first)).alias("second"))

    points = values(first, 1).unionByName(values(second, 0)).groupBy("measure", "value").agg(
        F.sum("first").alias("first"), F.sum("second").alias("second")).checkpoint()
    sides = ("first", "second")
    totals = points.groupBy("measure").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides])
    upto = ordering.running_totals(points, "value", list(sides), partition_cols=("measure",), n_buckets=n_buckets)
    # One row for each measure.
    gap = F.abs(F.try_divide("cum_first", "first_rows") - F.try_divide("cum_second", "second_rows"))
    largest = upto.join(F.broadcast(totals), "measure").groupBy("measure").agg(F.max(gap).alias("distance"))
    return totals.join(largest, "measure").select(
        "measure", "first_rows", "second_rows", "first_mean", "second_mean", "distance")


def delivery_features(spark: SparkSession, folder: str, window: cleaning.Window, cutoff: str) -> DataFrame:
    """The feature matrix as a delivery at ``cutoff`` would give it: members signed
    up before it and events inside ``window``; ``split`` is null for members without one."""
    data = load_dataset(spark, folder, with_split=True, window=window)
    labels = data.labels.where(F.col("signup_date") < ntz_literal(cutoff))
    matrix = features.feature_matrix(labels, data.claims, data.web, data.app, cutoff)
    return matrix.join(data.split.select("member_id", "split"), "member_id", "left").checkpoint()


def model_drift_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How far effect scores and features moved between two deliveries, under a
    model that is fitted on the first one, stored, and not refitted."""
    shared_dir(spark)
    first, second = (delivery_features(spark, folder, *half) for half in (FIRST_HALF, SECOND_HALF))
    path = model_path or fresh_path(spark, "xlearner")
    fit_on_train(first).save(path)
    model = XLearnerModel.load(spark, path)
    measures = ["te", *features.FEATURE_COLUMNS]
    scored = [model.transform(frame, ("te",)).select(*measures) for frame in (first, second)]
    return distribution_distances(*scored, measures, default_buckets(spark))
