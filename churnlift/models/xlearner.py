"""X-learner for the conditional average treatment effect of outreach.

With ``y = 1 - churn`` (retained) and ``T = outreach`` (Kuenzel et al., 2019):

1. ``mu0``, ``mu1``: outcome models of ``y`` on X, fitted on controls and
   treated rows;
2. imputed effects ``D = y - mu0(X)`` for treated rows and
   ``D = mu1(X) - y`` for controls;
3. ``tau0``, ``tau1``: effect models of ``D`` on X, fitted on controls and
   treated rows;
4. ``g(X) = P(T = 1 | X)``: the propensity model, on all rows;
5. ``te = g * tau0(X) + (1 - g) * tau1(X)``.

The learners are pluggable (:mod:`churnlift.models.learners`). Training
rows are cached once and reused by the five fits; scoring is a map-only
projection that reads only the stored feature columns, so unlabelled rows
can be scored.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from churnlift.models.learners import (
    FEATURES,
    GBTClassifierLearner,
    GBTParams,
    GBTRegressorLearner,
    RidgeLogisticLearner,
    StratumMeanLearner,
    load_fitted,
)

SUB_MODELS = ("mu0", "mu1", "tau0", "tau1", "propensity")


class ModelInputError(ValueError):
    """Training rows that cannot fit an X-learner: an empty arm, a label
    outside {0, 1}, or a missing feature value."""


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector column from the named feature columns."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error").transform(df)


def validate_training_rows(df: DataFrame, features: list[str], label: str = "churn",
                           treatment: str = "outreach") -> dict:
    """One aggregate over the training rows; raises :class:`ModelInputError`
    on an empty arm, a label outside {0, 1} or a null feature. Returns the
    row counts per arm."""
    bad_label = ~F.col(label).isin(0, 1) | F.col(label).isNull() | ~F.col(treatment).isin(0, 1) | F.col(
        treatment).isNull()
    # One flat expression: a chain of conditions over many hundred features nests too deep to be analysed.
    null_feature = F.array_contains(F.array(F.lit(False), *[F.col(c).isNull() for c in features]), True)
    r = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(treatment) == 0).alias("controls"),
        F.count_if(F.col(treatment) == 1).alias("treated"),
        F.count_if(bad_label).alias("bad_labels"),
        F.count_if(null_feature).alias("null_features"),
    ).first()
    if r["bad_labels"]:
        raise ModelInputError(f"{r['bad_labels']} training rows have {label} or {treatment} outside 0/1")
    if r["null_features"]:
        raise ModelInputError(f"{r['null_features']} training rows have a missing feature; fill gaps first")
    if not r["controls"] or not r["treated"]:
        raise ModelInputError(
            f"an arm of the training rows is empty (controls={r['controls']}, treated={r['treated']})")
    return {"rows": r["rows"], "controls": r["controls"], "treated": r["treated"]}


class XLearnerModel:
    """A fitted X-learner: five fitted sub-models and the feature list."""

    def __init__(self, features: list[str], fitted: dict, summary: dict):
        self.features = list(features)
        self.fitted = fitted
        self.summary = summary

    def transform(self, df: DataFrame, outputs: tuple[str, ...] = ("te",)) -> DataFrame:
        """Append the requested predictions among ``mu0, mu1, tau0, tau1, g,
        te`` (``te`` brings ``g``, ``tau0``, ``tau1`` along). Reads only the
        stored feature columns in their stored order."""
        want = set(outputs)
        if "te" in want:
            want |= {"g", "tau0", "tau1"}
        out = assemble(df, self.features)
        for name in ("mu0", "mu1", "tau0", "tau1"):
            if name in want:
                out = self.fitted[name].predict(out, name)
        if "g" in want:
            out = self.fitted["propensity"].predict(out, "g")
        if "te" in want:
            out = out.withColumn("te", F.col("g") * F.col("tau0") + (F.lit(1.0) - F.col("g")) * F.col("tau1"))
        return out.drop(FEATURES)

    def fit_report(self, spark: SparkSession) -> DataFrame:
        """One row per sub-model: the training rows it was fitted on and the
        number of features."""
        s = self.summary
        rows = [("mu0", s["controls"]), ("mu1", s["treated"]), ("tau0", s["controls"]),
                ("tau1", s["treated"]), ("propensity", s["rows"])]
        return spark.createDataFrame(
            [(m, int(n), len(self.features)) for m, n in rows], "model string, rows bigint, features int")

    def save(self, path: str, overwrite: bool = False) -> None:
        """Store the sub-models and the feature list under ``path``; an
        existing model there is replaced only with ``overwrite``."""
        spark = SparkSession.getActiveSession()
        meta = {"features": self.features, "summary": self.summary, "models": {}}
        for name, fitted in self.fitted.items():
            meta["models"][name] = fitted.save(os.path.join(path, name), overwrite)
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1).write.mode(
            "overwrite" if overwrite else "errorifexists").text(os.path.join(path, "metadata"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> XLearnerModel:
        """Load a model stored by :meth:`save`."""
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
        fitted = {name: load_fitted(os.path.join(path, name), m) for name, m in meta["models"].items()}
        return cls(meta["features"], fitted, meta["summary"])


def _fit_all(tasks: dict, parallelism: int) -> dict:
    """Fit ``{name: (learner, rows, label)}``, up to ``parallelism`` at a time."""
    if parallelism <= 1 or len(tasks) <= 1:
        return {name: learner.fit(df, label) for name, (learner, df, label) in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(df.sparkSession)(learner.fit), df, label)
                   for name, (learner, df, label) in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class XLearner:
    """Estimator for :class:`XLearnerModel`.

    ``outcome_learner`` fits ``mu0``/``mu1`` (a classifier predicting
    ``P(y = 1)``, or hard classes), ``effect_learner`` fits ``tau0``/``tau1``
    and ``propensity_learner`` fits ``g``.
    """

    def __init__(self, features: list[str], outcome_learner=None, effect_learner=None,
                 propensity_learner=None, label: str = "churn", treatment: str = "outreach",
                 parallelism: int = 3):
        self.features = list(features)
        self.parallelism = parallelism
        self.outcome_learner = outcome_learner or GBTClassifierLearner()
        self.effect_learner = effect_learner or GBTRegressorLearner()
        self.propensity_learner = propensity_learner or RidgeLogisticLearner()
        self.label = label
        self.treatment = treatment

    def imputed_effects(self, train: DataFrame, mu0, mu1) -> DataFrame:
        """Training rows with ``_y``, ``mu0``, ``mu1`` and the imputed effect ``d``."""
        t = F.col(self.treatment)
        scored = mu1.predict(mu0.predict(train, "mu0"), "mu1")
        d = F.when(t == 1, F.col("_y") - F.col("mu0")).otherwise(F.col("mu1") - F.col("_y"))
        return scored.withColumn("d", d.cast("double"))

    def fit(self, df: DataFrame, stages: tuple[str, ...] = ("outcome", "effect", "propensity")) -> XLearnerModel:
        """Fit the sub-models of the requested stages on ``df``'s rows.

        ``effect`` needs ``outcome``; a job that only reports propensities can
        fit ``("propensity",)`` alone. The model can predict only what was fitted.
        """
        if "effect" in stages and "outcome" not in stages:
            raise ValueError("the effect stage needs the outcome stage")
        summary = validate_training_rows(df, self.features, self.label, self.treatment)
        t = F.col(self.treatment)
        # Plain columns are cached packed; vectors, which are not, are put together on each pass.
        rows = df.withColumns({"_y": (F.lit(1) - F.col(self.label)).cast("double"), "_t": t.cast("double")}).persist(
            StorageLevel.MEMORY_AND_DISK)
        train = assemble(rows, self.features)
        fitted = {}
        try:
            # Independent fits run as concurrent Spark jobs (as cross-validation
            # does); each is small enough to leave most cores idle on its own.
            first = {}
            if "outcome" in stages:
                first["mu0"] = (self.outcome_learner, train.where(t == 0), "_y")
                first["mu1"] = (self.outcome_learner, train.where(t == 1), "_y")
            if "propensity" in stages:
                first["propensity"] = (self.propensity_learner, train, "_t")
            fitted.update(_fit_all(first, self.parallelism))
            if "effect" in stages:
                effects = self.imputed_effects(train, fitted["mu0"], fitted["mu1"]).drop(FEATURES).persist(
                    StorageLevel.MEMORY_AND_DISK)
                with_d = assemble(effects, self.features)
                try:
                    fitted.update(_fit_all({
                        "tau0": (self.effect_learner, with_d.where(t == 0), "d"),
                        "tau1": (self.effect_learner, with_d.where(t == 1), "d"),
                    }, self.parallelism))
                finally:
                    effects.unpersist()
        finally:
            rows.unpersist()
        return XLearnerModel(self.features, fitted, summary)


def boosted_xlearner(features: list[str], params: GBTParams | None = None, hard_labels: bool = False) -> XLearner:
    """The default X-learner: boosted trees in both stages, ridge logistic
    propensity. With ``hard_labels`` the first stage predicts classes, so the
    imputed effects are -1, 0 or 1."""
    p = params or GBTParams()
    return XLearner(features, GBTClassifierLearner(p, hard=hard_labels), GBTRegressorLearner(p),
                    RidgeLogisticLearner())


def stratum_xlearner(features: list[str], outcome_strata: str, effect_strata: str) -> XLearner:
    """An exactly checkable X-learner: every base learner is a mean per
    stratum (SQL expressions over the feature columns), the propensity the
    treated share."""
    return XLearner(features, StratumMeanLearner(outcome_strata), StratumMeanLearner(effect_strata),
                    StratumMeanLearner("0"))
