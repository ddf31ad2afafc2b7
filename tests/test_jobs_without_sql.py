"""Jobs whose output no single SQL statement states, checked against
brute-force pandas computations, written files and their own laws."""

import glob
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlift.operators import cleaning, uplift_metrics
from churnlift.plans import feature_jobs, model_jobs, ranking_jobs
from churnlift.sources.tables import read_table

from conftest import data_root

CUTOFF = pd.Timestamp("2025-07-16 00:00:00")


def _days(ts):
    return ((CUTOFF - ts) / pd.Timedelta(days=1)).astype(float).apply(np.trunc).astype("int64")


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_per_code_pivot_matches_pandas(spark, sf001):
    got = feature_jobs.claims_features_by_code(spark, sf001).toPandas().set_index("member_id")
    claims = cleaning.clean_claims(read_table(spark, sf001, "claims")).toPandas()
    split = read_table(spark, sf001, "member_split").toPandas()
    train_codes = sorted(claims[claims.member_id.isin(split[split.split == "train"].member_id)].icd_code.unique())
    kept = claims[claims.icd_code.isin(train_codes)]
    assert set(got.index) == set(kept.member_id)
    assert len(got.columns) == 3 * len(train_codes)
    g = kept.groupby(["member_id", "icd_code"]).diagnosis_date.agg(["count", "min", "max"]).reset_index()
    g["first"], g["last"] = _days(g["min"]), _days(g["max"])
    counts = got[[c for c in got.columns if c.startswith("dx_count_")]]
    assert int(np.nansum(counts.to_numpy(dtype=float))) == len(kept)
    e119 = [c for c in got.columns if c == "dx_count_E11_9"]
    if e119:
        sub = g[g.icd_code == "E11.9"].set_index("member_id")
        assert (got.loc[sub.index, "dx_count_E11_9"].astype(int) == sub["count"]).all()
        assert (got.loc[sub.index, "first_dx_dt_E11_9"].astype(int) == sub["first"]).all()
        assert (got.loc[sub.index, "last_dx_dt_E11_9"].astype(int) == sub["last"]).all()


def test_per_code_matrix_keeps_every_label_row(spark, sf001):
    per_code = feature_jobs.feature_matrix_per_code(spark, sf001)
    pooled = feature_jobs.feature_matrix_unfilled(spark, sf001)
    assert per_code.count() == pooled.count()
    assert per_code.where(F.col("dx_count_E11_9").isNull()).count() == 0
    assert per_code.columns[:4] == ["member_id", "churn", "outreach", "signup_date_dt"]


def test_fit_report_counts_training_rows(spark, small):
    got = {r["model"]: (r["rows"], r["features"]) for r in model_jobs.xlearner_fit(spark, small).collect()}
    train = model_jobs.split_feature_frame(spark, small).where("split = 'train'").toPandas()
    controls, treated = int((train.outreach == 0).sum()), int((train.outreach == 1).sum())
    assert got == {"mu0": (controls, 10), "mu1": (treated, 10), "tau0": (controls, 10), "tau1": (treated, 10),
                   "propensity": (len(train), 10)}


def test_hard_label_scores_stay_in_range(spark, small):
    te = model_jobs.xlearner_hard_labels(spark, small).toPandas()["te"]
    assert te.between(-1, 1).all() and len(te) > 0


def test_first_elbow_is_a_curve_point_below_the_best_gain(spark, sf001):
    elbow = ranking_jobs.first_elbow_outreach_size(spark, sf001).first()
    best = ranking_jobs.outreach_size(spark, sf001).first()
    points = {r["n"] for r in ranking_jobs.qini_curve(spark, sf001).collect()}
    assert elbow["outreach_size"] in points
    assert 0 <= elbow["gain"] <= best["gain"] + 1e-9


def test_model_outreach_size_agrees_with_its_curve(spark, small):
    size = {r["split"]: r for r in model_jobs.model_outreach_size(spark, small).collect()}
    curve = model_jobs.model_qini_curve(spark, small).toPandas()
    for split, r in size.items():
        c = curve[curve.split == split]
        n_total = c.n.max()
        q_total = c.loc[c.n.idxmax(), "qini"]
        gains = c.qini - c.n * q_total / n_total
        assert r["gain"] == pytest.approx(gains.max(), abs=1e-9)
        assert r["outreach_size"] in set(c.n)
    assert uplift_metrics.COUNTS == ("n", "nt", "nc", "yt", "yc")
