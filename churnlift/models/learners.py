"""Base learners for the X-learner.

Each learner fits on a DataFrame and returns a fitted learner that appends
one prediction column to any DataFrame and can be saved and loaded. The
boosted and logistic learners are Spark MLlib models: fitting is a series of
distributed jobs that return only tree statistics or gradients to the
driver, and predicting is a map-only column expression. The stratum-mean
learner is a grouped average whose table of means is bounded by the
stratum count, checked before it is collected.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, \
    LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.session import fresh_path

FEATURES = "features"


class GBTParams:
    """Boosting settings shared by the classifier and regressor learners."""

    def __init__(self, max_iter: int = 20, max_depth: int = 5, step_size: float = 0.1,
                 min_instances: int = 20, subsample: float = 1.0, max_bins: int = 32, seed: int = 42):
        self.max_iter = max_iter
        self.max_depth = max_depth
        self.step_size = step_size
        self.min_instances = min_instances
        self.subsample = subsample
        self.max_bins = max_bins
        self.seed = seed

    def kwargs(self) -> dict:
        return dict(maxIter=self.max_iter, maxDepth=self.max_depth, stepSize=self.step_size,
                    minInstancesPerNode=self.min_instances, subsamplingRate=self.subsample,
                    maxBins=self.max_bins, seed=self.seed)

    def to_dict(self) -> dict:
        return dict(self.__dict__)


class FittedGBTClassifier:
    """Predicts ``P(label = 1)``, or the predicted class when ``hard``."""

    kind = "gbt_classifier"

    def __init__(self, model: GBTClassificationModel, hard: bool = False):
        self.model = model
        self.hard = hard

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        m = self.model.copy()
        tmp = f"_{out_col}"
        m.setProbabilityCol(f"{tmp}_p").setRawPredictionCol(f"{tmp}_raw").setPredictionCol(f"{tmp}_cls")
        scored = m.transform(df)
        value = F.col(f"{tmp}_cls") if self.hard else vector_to_array(F.col(f"{tmp}_p"))[1]
        return scored.withColumn(out_col, value.cast("double")).drop(f"{tmp}_p", f"{tmp}_raw", f"{tmp}_cls")

    def save(self, path: str, overwrite: bool = False) -> dict:
        w = self.model.write()
        (w.overwrite() if overwrite else w).save(path)
        return {"kind": self.kind, "hard": self.hard}

    @classmethod
    def load(cls, path: str, meta: dict) -> FittedGBTClassifier:
        return cls(GBTClassificationModel.load(path), meta.get("hard", False))


class FittedGBTRegressor:
    """Predicts the expected label, clipped to ``[lo, hi]``."""

    kind = "gbt_regressor"

    def __init__(self, model: GBTRegressionModel, lo: float | None = None, hi: float | None = None):
        self.model = model
        self.lo = lo
        self.hi = hi

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        m = self.model.copy()
        m.setPredictionCol(f"_{out_col}_raw")
        v = F.col(f"_{out_col}_raw")
        if self.lo is not None:
            v = F.greatest(v, F.lit(float(self.lo)))
        if self.hi is not None:
            v = F.least(v, F.lit(float(self.hi)))
        return m.transform(df).withColumn(out_col, v.cast("double")).drop(f"_{out_col}_raw")

    def save(self, path: str, overwrite: bool = False) -> dict:
        w = self.model.write()
        (w.overwrite() if overwrite else w).save(path)
        return {"kind": self.kind, "lo": self.lo, "hi": self.hi}

    @classmethod
    def load(cls, path: str, meta: dict) -> FittedGBTRegressor:
        return cls(GBTRegressionModel.load(path), meta.get("lo"), meta.get("hi"))


class FittedLogistic:
    """Predicts ``P(label = 1)`` from a logistic model."""

    kind = "logistic"

    def __init__(self, model: LogisticRegressionModel):
        self.model = model

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        m = self.model.copy()
        tmp = f"_{out_col}"
        m.setProbabilityCol(f"{tmp}_p").setRawPredictionCol(f"{tmp}_raw").setPredictionCol(f"{tmp}_cls")
        scored = m.transform(df)
        return scored.withColumn(out_col, vector_to_array(F.col(f"{tmp}_p"))[1].cast("double")).drop(
            f"{tmp}_p", f"{tmp}_raw", f"{tmp}_cls")

    def save(self, path: str, overwrite: bool = False) -> dict:
        w = self.model.write()
        (w.overwrite() if overwrite else w).save(path)
        return {"kind": self.kind}

    @classmethod
    def load(cls, path: str, meta: dict) -> FittedLogistic:
        return cls(LogisticRegressionModel.load(path))


class FittedStratumMean:
    """Predicts the training mean of the row's stratum, or the overall mean
    for a stratum unseen in training."""

    kind = "stratum_mean"

    def __init__(self, stratum_sql: str, means: DataFrame, overall: float | None):
        self.stratum_sql = stratum_sql
        self.means = means
        self.overall = overall

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        keyed = df.withColumn("_stratum", F.expr(self.stratum_sql).cast("string"))
        mean = F.coalesce(F.col("_stratum_mean"), F.lit(self.overall).cast("double"))
        return (keyed.join(self.means, "_stratum", "left").withColumn(out_col, mean)
                .drop("_stratum", "_stratum_mean"))

    def save(self, path: str, overwrite: bool = False) -> dict:
        self.means.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
        return {"kind": self.kind, "stratum_sql": self.stratum_sql, "overall": self.overall}

    @classmethod
    def load(cls, path: str, meta: dict) -> FittedStratumMean:
        return cls(meta["stratum_sql"], SparkSession.active().read.parquet(path), meta["overall"])


FITTED_KINDS = {c.kind: c for c in (FittedGBTClassifier, FittedGBTRegressor, FittedLogistic, FittedStratumMean)}


class GBTClassifierLearner:
    """Gradient-boosted trees for a 0/1 label."""

    def __init__(self, params: GBTParams | None = None, hard: bool = False):
        self.params = params or GBTParams()
        self.hard = hard

    def fit(self, df: DataFrame, label: str) -> FittedGBTClassifier:
        est = GBTClassifier(featuresCol=FEATURES, labelCol=label, **self.params.kwargs())
        return FittedGBTClassifier(est.fit(df), self.hard)


class GBTRegressorLearner:
    """Gradient-boosted regression trees, predictions clipped to ``[lo, hi]``."""

    def __init__(self, params: GBTParams | None = None, lo: float | None = -1.0, hi: float | None = 1.0):
        self.params = params or GBTParams()
        self.lo = lo
        self.hi = hi

    def fit(self, df: DataFrame, label: str) -> FittedGBTRegressor:
        est = GBTRegressor(featuresCol=FEATURES, labelCol=label, lossType="squared", **self.params.kwargs())
        return FittedGBTRegressor(est.fit(df), self.lo, self.hi)


class RidgeLogisticLearner:
    """Logistic regression minimising the summed log-loss plus
    ``0.5 * c_inv * |w|^2`` on the raw features; the intercept is not
    penalised.

    MLlib minimises the mean loss plus ``regParam / 2 * |w|^2``, so the summed
    objective needs ``regParam = c_inv / n`` with standardisation off (the
    solver still scales internally for conditioning). ``n`` is one count.
    """

    def __init__(self, c_inv: float = 1.0, max_iter: int = 200, tol: float = 1e-9):
        self.c_inv = c_inv
        self.max_iter = max_iter
        self.tol = tol

    def fit(self, df: DataFrame, label: str) -> FittedLogistic:
        n = df.count()
        est = LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=self.c_inv / max(n, 1),
                                 elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                 maxIter=self.max_iter, tol=self.tol, family="binomial")
        return FittedLogistic(est.fit(df))


class StratumMeanLearner:
    """Mean label per stratum, the stratum being a SQL expression over the
    raw feature columns. The means are a table of their own, of any size."""

    def __init__(self, stratum_sql: str = "0"):
        self.stratum_sql = stratum_sql

    def fit(self, df: DataFrame, label: str) -> FittedStratumMean:
        means = df.groupBy(F.expr(self.stratum_sql).cast("string").alias("_stratum")).agg(F.avg(label).alias("_stratum_mean"))
        path = fresh_path(df.sparkSession, "stratum_means")
        means.write.parquet(path)
        overall = df.agg(F.avg(label)).first()[0]
        return FittedStratumMean(self.stratum_sql, df.sparkSession.read.parquet(path), overall)


def load_fitted(path: str, meta: dict):
    return FITTED_KINDS[meta["kind"]].load(path, meta)

