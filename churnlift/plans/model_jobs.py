"""Uplift-model jobs: fit the X-learner on the train split and score members.

Every job builds the per-split feature matrix from the raw tables, fits one
model on the train rows (repeated rows counted each time) and scores rows of
both splits. Scores are attached to their own rows by the model's
transform; nothing is matched up by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF
from churnlift.models.learners import GBTParams
from churnlift.models.xlearner import XLearner, XLearnerModel, boosted_xlearner, stratum_xlearner
from churnlift.operators import features, uplift_metrics
from churnlift.plans.datasets import load_dataset
from churnlift.session import default_buckets, fresh_path, shared_dir

FEATURE_LIST = list(features.FEATURE_COLUMNS)

# Boosting settings of the scheduled jobs: shallow, few rounds, which
# generalise better on held-out members than deep long runs.
JOB_GBT = GBTParams(max_iter=10, max_depth=3, step_size=0.1, min_instances=20, seed=42)

# Strata of the exactly checkable X-learner: any claim at all for the first
# stage; tenure in half-year steps, capped at five, for the second.
OUTCOME_STRATA = "CASE WHEN dx_count > 0 THEN 1 ELSE 0 END"
EFFECT_STRATA = "least(floor(greatest(signup_date_dt, 0) / 180), 5)"


def split_feature_frame(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Feature matrix rows with their split; members without a split are left out."""
    ds = load_dataset(spark, folder, with_split=True)
    matrix = features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app, cutoff)
    return features.with_split(matrix, ds.split)


def checkpointed_features(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The split feature frame, written once to the shared checkpoint folder.

    Fitting reads it many times and scoring once more; the checkpoint cuts
    the lineage back to the event tables, so neither recomputes the event
    aggregates and a lost executor re-reads the written rows.
    """
    shared_dir(spark)
    return split_feature_frame(spark, folder, cutoff).checkpoint(eager=True)


def train_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("split") == "train")


ALL_STAGES = ("outcome", "effect", "propensity")


def fit_on_train(frame: DataFrame, learner: XLearner | None = None,
                 stages: tuple[str, ...] = ALL_STAGES) -> XLearnerModel:
    """Fit an X-learner (boosted by default) on the train rows of ``frame``."""
    learner = learner or boosted_xlearner(FEATURE_LIST, JOB_GBT)
    return learner.fit(train_rows(frame), stages)


def _fit_and_score(spark: SparkSession, folder: str, outputs: tuple[str, ...],
                   learner: XLearner | None = None, stages: tuple[str, ...] = ALL_STAGES) -> DataFrame:
    frame = checkpointed_features(spark, folder)
    model = fit_on_train(frame, learner, stages)
    return model.transform(frame, outputs)


def arm_outcome_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one: each arm's predicted retention probability for every member."""
    scored = _fit_and_score(spark, folder, ("mu0", "mu1"), stages=("outcome",))
    return scored.select("split", "member_id", "outreach", "churn", "mu0", "mu1")


def imputed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with their imputed individual effect ``d``."""
    frame = checkpointed_features(spark, folder)
    learner = boosted_xlearner(FEATURE_LIST, JOB_GBT)
    model = learner.fit(train_rows(frame), ("outcome",))
    scored = model.transform(train_rows(frame), ("mu0", "mu1"))
    y = F.lit(1) - F.col("churn")
    d = F.when(F.col("outreach") == 1, y - F.col("mu0")).otherwise(F.col("mu1") - y)
    return scored.select("member_id", "outreach", "churn", d.cast("double").alias("d"))


def arm_effect_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two: both effect models applied to every member."""
    scored = _fit_and_score(spark, folder, ("tau0", "tau1"), stages=("outcome", "effect"))
    return scored.select("split", "member_id", "tau0", "tau1")


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being contacted, from the ridge logistic propensity model."""
    return _fit_and_score(spark, folder, ("g",), stages=("propensity",)).select("split", "member_id", "outreach", "g")


def cate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The blended treatment-effect score with its three ingredients."""
    return _fit_and_score(spark, folder, ("te",)).select("split", "member_id", "g", "tau0", "tau1", "te")


def evaluation_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of both splits scored by the train-fitted model, with
    treatment and outcome attached."""
    return _fit_and_score(spark, folder, ("te",)).select("split", "member_id", "outreach", "churn", "te")


def xlearner_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the five sub-models on train, store the model with its feature
    list, and report the rows each sub-model was fitted on."""
    frame = checkpointed_features(spark, folder)
    model = fit_on_train(frame)
    model.save(out or fresh_path(spark, "xlearner"))
    return model.fit_report(spark)


def xlearner_hard_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from the X-learner whose first stage predicts classes."""
    learner = boosted_xlearner(FEATURE_LIST, JOB_GBT, hard_labels=True)
    return _fit_and_score(spark, folder, ("te",), learner).select("split", "member_id", "te")


def xlearner_stratum_means(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from the X-learner whose base learners are stratum means."""
    learner = stratum_xlearner(FEATURE_LIST, OUTCOME_STRATA, EFFECT_STRATA)
    scored = _fit_and_score(spark, folder, ("te",), learner)
    return scored.select("split", "member_id", "outreach", "churn", "te")


def batch_scoring(spark: SparkSession, folder: str, model_path: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Score the test split's members with a stored model, reading only the
    model's own feature columns (labels may be absent), and write the scores.

    Without ``model_path`` a model is first fitted on train and stored.
    """
    frame = checkpointed_features(spark, folder)
    if model_path is None:
        model_path = fresh_path(spark, "xlearner")
        fit_on_train(frame).save(model_path)
    model = XLearnerModel.load(spark, model_path)
    unlabelled = frame.where(F.col("split") == "test").select("member_id", *model.features)
    scores = model.transform(unlabelled, ("te",)).select("member_id", "te")
    path = out or fresh_path(spark, "scores")
    scores.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature columns in order: every feature-matrix column
    except key, outcome and treatment."""
    ds = load_dataset(spark, folder)
    matrix = features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app)
    cols = [c for c in matrix.columns if c not in ("member_id", "churn", "outreach")]
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, feature string")


def model_qini_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per split, the Qini curve of the train-fitted model's effect score:
    the points behind the Qini chart of each split (origin included)."""
    scored = _fit_and_score(spark, folder, ("te",)).select("split", "member_id", "outreach", "churn", "te")
    return uplift_metrics.qini_curve(scored, "te", ("split",), n_buckets=default_buckets(spark)).select(
        "split", "n", F.col("score").alias("te"), "qini")


def model_outreach_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per split, how many members to contact by the model's effect score: the
    Qini point furthest above random targeting, with its gain and share."""
    scored = _fit_and_score(spark, folder, ("te",)).select("split", "member_id", "outreach", "churn", "te")
    return uplift_metrics.outreach_size(scored, "te", ("split",), n_buckets=default_buckets(spark))


def uplift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted beside observed effect per tenth of each split's ranked members:
    whether the model's scores hold on members it has not seen."""
    scored = evaluation_frame(spark, folder).checkpoint(eager=True)
    return uplift_metrics.uplift_by_decile(scored, "te", default_buckets(spark))
