"""Folds, cross-fitted effects, policies, harmful groups and feature importance. All
members here are made up for the tests."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnlift.models.importance import random_partners, shuffled_importance
from churnlift.models.learners import GBTParams
from churnlift.models.xlearner import boosted_xlearner
from churnlift.operators import policies, uplift_metrics


class _Watched:
    """Stands in for an X-learner and fails if it scores a member that it was fitted on."""

    def fit(self, rows, stages=()):
        fitted = {r["member_id"] for r in rows.select("member_id").distinct().collect()}
        model = _Watched()
        model.fitted = fitted
        return model

    def transform(self, rows, outputs):
        scored = {r["member_id"] for r in rows.select("member_id").collect()}
        assert scored and not scored & self.fitted
        return rows.withColumns({name: F.lit(0.5) for name in outputs})


@pytest.fixture(scope="module")
def confounded(spark):
    """Members likelier to be contacted the likelier they stay; outreach helps where a > 0."""
    rng = np.random.default_rng(4)
    n = 8000
    a, b = rng.normal(size=(2, n))
    outreach = (rng.random(n) < 1 / (1 + np.exp(-1.5 * b))).astype(int)
    effect = np.where(a > 0, 0.4, 0.0)
    stay = rng.random(n) < 0.1 + 0.4 / (1 + np.exp(-2 * b)) + effect * outreach
    return pd.DataFrame({"split": np.where(np.arange(n) % 3 == 0, "test", "train"), "member_id": np.arange(n), "churn": 1 - stay.astype(int),
                         "outreach": outreach, "a": a, "b": b, "same": 1.0, "effect": effect})


def test_planted_feature_matters_most_and_constant_one_not_at_all(spark, confounded):
    frame = spark.createDataFrame(confounded)
    model = boosted_xlearner(["a", "b", "same"], GBTParams(max_iter=5, max_depth=3, seed=1)).fit(frame.where("split = 'train'"))
    found = {r["feature"]: r for r in shuffled_importance(model, frame.where("split = 'test'"), 3, 8).collect()}
    assert found["a"]["rank"] == 1 and found["a"]["importance"] > 0.05 and found["same"]["importance"] == 0
    assert len({r["qini_auc"] for r in found.values()}) == 1


def test_areas_of_many_rankings_equal_single_curves(spark):
    rng = np.random.default_rng(5)
    n = 3000
    rows = pd.DataFrame({"ranking": np.repeat([0, 3, 4], n), "score": rng.integers(-40, 40, 3 * n) / 8, "outreach": rng.integers(0, 2, 3 * n),
                         "churn": rng.integers(0, 2, 3 * n)})
    # Most members share one score, and the first of another ranking are all contacted.
    rows.loc[(rows["ranking"] == 3) & (rng.random(3 * n) < 0.7), "score"] = 1.0
    rows.loc[(rows["ranking"] == 4) & (rows["score"] > 2), "outreach"] = 1
    df = spark.createDataFrame(rows).withColumn("ranking", F.col("ranking").cast("int")).repartition(3)
    want = {r["ranking"]: r["area_model"] for r in uplift_metrics.qini_auc(df, "score", ("ranking",), 4).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        for cuts in ([], [-1.0, 1.0, 3.0]):
            found = uplift_metrics.areas_of_rankings(df, cuts)
            assert {r["ranking"]: r["area"] for r in found.collect()} == pytest.approx(want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shuffled_scores_are_moved_once(spark, monkeypatch):
    scored = []
    monkeypatch.setattr(uplift_metrics, "arm_points", lambda df, *rest, old=uplift_metrics.arm_points: scored.append(df.count()) or old(df, *rest))
    rows = spark.range(400).selectExpr("cast(id % 2 as int) as outreach", "cast(id % 3 = 0 as int) as churn", "id as a", "id % 7 as b")

    class Sum:
        features = ["a", "b"]

        def transform(self, df, outputs):
            return df.withColumn("te", (F.col("a") + F.col("b")).cast("double"))

    assert shuffled_importance(Sum(), rows, 3, 4).count() == 2
    assert scored and max(scored) == 400


def test_every_row_gives_its_features_to_one_other(spark):
    rows = spark.range(1000).selectExpr("id as row", "id * 2 as a", "id % 7 as b").repartition(5)
    got = random_partners(rows, ["a", "b"], 3, 8).toPandas()
    drawn = [(r["a"], r["b"]) for r in got["drawn"]]
    assert sorted(drawn) == [(2 * i, i % 7) for i in range(1000)] and sorted(got["a"]) == list(range(0, 2000, 2))
    assert sum(d[0] == a for d, a in zip(drawn, got["a"], strict=True)) < 10


def test_policy_values_match_their_formulas(spark):
    rng = np.random.default_rng(2)
    n = 130
    df = pd.DataFrame({"member_id": np.arange(n) // 2, "outreach": rng.integers(0, 2, n), "churn": rng.integers(0, 2, n), "mu0": rng.random(n),
                       "g": rng.uniform(0.1, 0.9, n), "target": rng.normal(size=n), "te": np.repeat(np.round(rng.normal(size=n // 2), 1), 2)})
    got = {r["plan"]: r for r in policies.policy_values(spark.createDataFrame(df), n_buckets=4).collect()}
    first = df.sort_values(["te", "member_id", "outreach", "churn", "target"], ascending=[False, True, True, True, True]).index[:n * 16 // 100]
    base = (df["mu0"] + (1 - df["outreach"]) * (1 - df["churn"] - df["mu0"]) / (1 - df["g"])).mean()
    for plan, contact in {"none": df.index < 0, "all": df.index >= 0, "positive": df["te"] > 0, "list": df.index.isin(first)}.items():
        gained = df["target"].where(contact, 0.0)
        margin = 1.96 * gained.std() / math.sqrt(n)
        want = (sum(contact), base + gained.mean(), gained.mean(), gained.mean() - margin, gained.mean() + margin)
        assert tuple(got[plan])[1:] == pytest.approx(want)


def _by_hand(df, features):
    train, test = df[df["split"] == "train"], df[df["split"] == "test"]
    cuts = {}
    for f in features:
        values = sorted(set(train[f]))[:-1]
        if values:
            cuts[f] = min(values, key=lambda v: (abs(2 * (train[f] <= v).sum() - len(train)), v))
    out = {}
    for k in (1, 2, 3):
        for some in itertools.combinations(cuts, k):
            for sides in itertools.product(("low", "high"), repeat=k):
                def rows(part, some=some, sides=sides):
                    for f, side in zip(some, sides, strict=True):
                        part = part[(part[f] <= cuts[f]) == (side == "low")]
                    return part

                def effect(part):
                    y = 1 - part["churn"]
                    return y[part["outreach"] == 1].mean() - y[part["outreach"] == 0].mean()

                a, b = rows(train), rows(test)
                n1, n0 = (a["outreach"] == 1).sum(), (a["outreach"] == 0).sum()
                p = (1 - a["churn"]).mean()
                error = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0)) if n1 and n0 else 0
                if len(a):
                    out[" & ".join(sorted(f"{f} {s}" for f, s in zip(some, sides, strict=True)))] = (
                        len(a), effect(a), effect(a) / error if error else None, len(b), effect(b))
    return out


def test_harmful_groups_match_counting_by_hand(spark):
    rng = np.random.default_rng(9)
    n = 3000
    df = pd.DataFrame({"split": rng.choice(["train", "test"], n, p=[0.7, 0.3]), "outreach": rng.integers(0, 2, n), "x": rng.integers(0, 5, n),
                       "y": rng.integers(0, 100, n), "rare": (rng.random(n) < 0.002).astype(int), "same": 1})
    harmed = (df["x"] <= 1) & (df["y"] > 50) & (df["outreach"] == 1)
    df["churn"] = (rng.random(n) < np.where(harmed, 0.8, 0.4)).astype(int)
    features = ("x", "y", "rare", "same")
    want = _by_hand(df, features)
    got = {r["conditions"]: r for r in policies.harmful_groups(spark.createDataFrame(df), features, n_buckets=4).collect()}
    assert got.keys() == want.keys()
    limit = NormalDist().inv_cdf(0.05 / sum(w[2] is not None for w in want.values()))
    for name, (rows, effect, z, test_rows, test_effect) in want.items():
        r = got[name]
        assert (r["train_rows"], r["test_rows"], r["harmful"]) == (rows, test_rows, z is not None and z < limit)
        for found, expected in ((r["train_effect"], effect), (r["z"], z), (r["test_effect"], test_effect)):
            assert found is None if expected is None or math.isnan(expected) else found == pytest.approx(expected)
    assert got["x low & y high"]["harmful"]
    shuffled = df.assign(churn=rng.permutation(df["churn"]))
    assert policies.harmful_groups(spark.createDataFrame(shuffled), features, n_buckets=4).where("harmful").count() == 0
