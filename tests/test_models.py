"""The X-learner jobs on a generated data set: laws every output must obey,
the propensity against an exact Newton solution, the stratum-mean model
against a brute-force pandas computation, and save/load scoring."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlift.models.learners import GBTParams
from churnlift.models.xlearner import XLearnerModel, boosted_xlearner, stratum_xlearner
from churnlift.plans import model_jobs

from conftest import data_root

SMALL_GBT = GBTParams(max_iter=5, max_depth=3, seed=7)


@pytest.fixture(scope="module")
def frame(spark):
    f = model_jobs.split_feature_frame(spark, os.path.join(data_root(), "sf0.01")).cache()
    yield f
    f.unpersist()


@pytest.fixture(scope="module")
def fitted(frame):
    return boosted_xlearner(model_jobs.FEATURE_LIST, SMALL_GBT).fit(frame.where(F.col("split") == "train"))


def test_scores_obey_their_laws(frame, fitted):
    out = fitted.transform(frame, ("mu0", "mu1", "te")).toPandas()
    assert len(out) == frame.count()
    for c in ("mu0", "mu1", "g"):
        assert out[c].between(0, 1).all()
    for c in ("tau0", "tau1", "te"):
        assert out[c].between(-1, 1).all()
    blend = out["g"] * out["tau0"] + (1 - out["g"]) * out["tau1"]
    assert np.abs(blend - out["te"]).max() < 1e-9


def test_imputed_effect_signs(frame, fitted):
    train = frame.where(F.col("split") == "train")
    scored = fitted.transform(train, ("mu0", "mu1")).toPandas()
    y, t = 1 - scored["churn"], scored["outreach"]
    d = np.where(t == 1, y - scored["mu0"], scored["mu1"] - y)
    assert ((d >= -1) & (d <= 1)).all()
    assert (d[(t == 1) & (y == 1)] >= 0).all() and (d[(t == 1) & (y == 0)] <= 0).all()
    assert (d[(t == 0) & (y == 1)] <= 0).all() and (d[(t == 0) & (y == 0)] >= 0).all()


def test_propensity_is_the_ridge_minimiser(frame, fitted):
    train = frame.where(F.col("split") == "train").toPandas()
    x = train[model_jobs.FEATURE_LIST].to_numpy(float)
    t = train["outreach"].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    pen = np.diag(np.r_[0.0, 1.0 / sd ** 2])
    v = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ v))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + pen, z.T @ (p - t) + pen @ v)
        v -= step
        if np.abs(step).max() < 1e-12:
            break
    exact = 1 / (1 + np.exp(-z @ v))
    got = fitted.transform(frame.where(F.col("split") == "train"), ("g",)).toPandas()["g"].to_numpy()
    assert np.max(np.abs(got - exact) / exact) < 0.01


def test_saved_model_scores_unlabelled_rows_the_same(spark, frame, fitted, tmp_path):
    path = str(tmp_path / "model")
    fitted.save(path)
    loaded = XLearnerModel.load(spark, path)
    assert loaded.features == model_jobs.FEATURE_LIST
    test = frame.where(F.col("split") == "test")
    a = fitted.transform(test, ("te",)).select("member_id", "te").toPandas().sort_values("member_id")
    unlabelled = test.select("member_id", *reversed(model_jobs.FEATURE_LIST))
    b = loaded.transform(unlabelled, ("te",)).select("member_id", "te").toPandas().sort_values("member_id")
    assert np.abs(a["te"].to_numpy() - b["te"].to_numpy()).max() < 1e-9


def test_stratum_model_matches_pandas(frame):
    learner = stratum_xlearner(model_jobs.FEATURE_LIST, model_jobs.OUTCOME_STRATA, model_jobs.EFFECT_STRATA)
    got = learner.fit(frame.where(F.col("split") == "train")).transform(frame, ("te",)).toPandas()
    df = frame.toPandas()
    df["a"] = (df["dx_count"] > 0).astype(int)
    df["b"] = np.minimum(np.floor(np.maximum(df["signup_date_dt"], 0) / 180), 5)
    df["y"] = 1 - df["churn"]
    tr = df[df["split"] == "train"]
    mu = {t: tr[tr.outreach == t].groupby("a")["y"].mean() for t in (0, 1)}
    tr = tr.assign(d=np.where(tr.outreach == 1, tr.y - tr.a.map(mu[0]), tr.a.map(mu[1]) - tr.y))
    tau = {t: tr[tr.outreach == t].groupby("b")["d"].mean() for t in (0, 1)}
    arm_d = {t: tr[tr.outreach == t]["d"].mean() for t in (0, 1)}
    g = tr["outreach"].mean()
    t0 = df["b"].map(tau[0]).fillna(arm_d[0])
    t1 = df["b"].map(tau[1]).fillna(arm_d[1])
    want = (g * t0 + (1 - g) * t1).to_numpy()
    merged = df.assign(want=want)[["split", "member_id", "want"]].merge(got[["split", "member_id", "te"]],
                                                                          on=["split", "member_id"])
    assert len(merged) >= len(df)
    assert np.abs(merged["want"] - merged["te"]).max() < 1e-9
