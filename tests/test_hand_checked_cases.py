"""Small hand-built tables whose expected results are worked out by hand.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from churnlift.models.xlearner import stratum_xlearner
from churnlift.operators import cleaning, features, ordering, uplift_metrics
from churnlift.operators.cleaning import Window

LABELS = [(1, "2025-01-01", 0, 1), (2, "2025-07-15", 1, 0), (3, "2024-07-16", 0, 0), (4, "2025-03-01", None, 1)]
CLAIMS = [(1, "E11.9", "2025-07-01"), (1, "E11.9", "2025-07-10"), (1, "J00", "2025-07-05"),
          (2, "I10", "2025-07-15"), (2, None, "2025-07-02"), (9, "I10", "2025-07-03")]
WEB = [(1, "https://example.org/a", "Sleep hygiene", None, "2025-07-14 00:00:01"),
       (1, "https://example.org/b", "Match highlights", "x", "2025-07-02 10:00:00"),
       (2, "https://example.org/c", "sleep hygiene", "x", "2025-07-03 10:00:00"),
       (3, "https://example.org/d", "HbA1c targets", "x", "2025-07-17 12:00:00")]
APP = [(1, "session", "2025-07-15 23:59:59"), (1, "session", "2025-07-15 23:59:59"),
       (1, "session", "2025-07-01 08:00:00"), (2, "session", None)]

LABEL_DDL = "member_id bigint, signup_date string, churn int, outreach int"
CLAIMS_DDL = "member_id bigint, icd_code string, diagnosis_date string"
WEB_DDL = "member_id bigint, url string, title string, description string, timestamp string"
APP_DDL = "member_id bigint, event_type string, timestamp string"


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "churn_labels": spark.createDataFrame(LABELS, LABEL_DDL),
        "claims": spark.createDataFrame(CLAIMS, CLAIMS_DDL),
        "web_visits": spark.createDataFrame(WEB, WEB_DDL),
        "app_usage": spark.createDataFrame(APP, APP_DDL),
    }


def test_feature_matrix_by_hand(raw):
    m = features.feature_matrix(
        cleaning.clean_labels(raw["churn_labels"]), cleaning.clean_claims(raw["claims"]),
        cleaning.clean_web_visits(raw["web_visits"]), cleaning.clean_app_usage(raw["app_usage"]))
    got = sorted(tuple(r) for r in m.collect())
    assert got == [
        (1, 0, 1, 196, 3, 15.0, 6.0, 1, 1.0, 1.0, 3, 14.0, 0.0),
        (2, 1, 0, 1, 1, 1.0, 1.0, 0, 1e5, 1e5, 0, 1e5, 1e5),
        (3, 0, 0, 365, 0, 1e5, 1e5, 1, -1.0, -1.0, 0, 1e5, 1e5),
    ]


def test_claims_window_audit(raw):
    w = Window("2025-07-05 00:00:00", "2025-07-10 00:00:00")
    r = cleaning.drop_counts(raw["claims"], cleaning.CLAIMS_RULES, w).first()
    assert (r["dropped_null"], r["dropped_early"], r["dropped_late"], r["rows_kept"]) == (1, 2, 1, 2)
    kept = cleaning.clean_claims(raw["claims"], w).select("diagnosis_date").collect()
    assert sorted(str(k[0]) for k in kept) == ["2025-07-05 00:00:00", "2025-07-10 00:00:00"]


SCORED = [(1, 0.9, 1, 0), (2, 0.8, 0, 1), (3, 0.8, 1, 0), (4, 0.5, 0, 0), (5, 0.3, 1, 1),
          (6, 0.3, 0, 1), (7, -0.1, 1, 1), (8, -0.4, 0, 0), (9, -0.4, 1, 0), (10, -0.6, 0, 1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, "member_id bigint, score double, outreach int, churn int")


@pytest.mark.parametrize("buckets", [1, 2, 3, 64])
def test_ranks_follow_member_id(scored, buckets):
    ranked = ordering.rank_rows(scored, "score", "member_id", n_buckets=buckets)
    assert all(r["rank"] == r["member_id"] for r in ranked.collect())


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_qini_curve_and_coefficient(scored, buckets):
    curve = uplift_metrics.qini_curve(scored, n_buckets=buckets).collect()
    pts = sorted((r["n"], round(r["qini"], 9)) for r in curve)
    assert pts == [(0, 0.0), (1, 1.0), (3, 2.0), (4, 1.0), (6, 1.0), (7, round(2 / 3, 9)), (9, 0.5), (10, 1.0)]
    auc = uplift_metrics.qini_auc(scored, n_buckets=buckets).first()
    assert auc["area_model"] == pytest.approx(9.75)
    assert auc["area_perfect"] == pytest.approx(23.5)
    assert auc["area_random"] == pytest.approx(5.0)
    assert auc["qini_auc"] == pytest.approx(19 / 74)


def test_perfect_curve(scored):
    ref = uplift_metrics.qini_reference_curves(scored).where(F.col("curve") == "perfect").collect()
    assert sorted((r["n"], round(r["value"], 9)) for r in ref) == [(0, 0.0), (3, 3.0), (8, 3.0), (10, 1.0)]


def test_outreach_size_and_uplift_at_k(scored):
    size = uplift_metrics.outreach_size(scored).first()
    assert size["outreach_size"] == 3 and size["gain"] == pytest.approx(1.7)
    overall = uplift_metrics.uplift_at_k(scored, 0.7).first()
    by_group = uplift_metrics.uplift_at_k(scored, 0.7, by_group=True).first()
    assert overall["uplift"] == pytest.approx(1 / 6)
    assert by_group["uplift"] == pytest.approx(1 / 3)


def test_constant_and_ideal_scores(scored):
    const = scored.withColumn("score", F.lit(0.5))
    assert uplift_metrics.qini_auc(const).first()["qini_auc"] == pytest.approx(0.0, abs=1e-12)
    ideal = scored.withColumn("score", ((1 - F.col("churn")) * (2 * F.col("outreach") - 1)).cast("double"))
    assert uplift_metrics.qini_auc(ideal).first()["qini_auc"] == pytest.approx(1.0)


def test_xlearner_stratum_arithmetic(spark):
    rows = [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 0), (4, 1, 0, 0), (5, 0, 1, 0), (6, 1, 1, 0), (7, 1, 1, 1)]
    df = spark.createDataFrame(rows, "member_id bigint, a int, outreach int, churn int")
    model = stratum_xlearner(["a"], "a", "0").fit(df)
    out = model.transform(df, ("mu0", "mu1", "te")).collect()
    for r in out:
        assert r["mu0"] == pytest.approx(1 / 3 if r["a"] == 0 else 1.0)
        assert r["mu1"] == pytest.approx(1.0 if r["a"] == 0 else 0.5)
        assert r["tau0"] == pytest.approx(3 / 8)
        assert r["tau1"] == pytest.approx(-1 / 9)
        assert r["g"] == pytest.approx(3 / 7)
        assert r["te"] == pytest.approx(7 / 72)


def test_fit_refuses_bad_training_rows(spark):
    from churnlift.models.xlearner import ModelInputError

    one_arm = spark.createDataFrame([(1, 0, 1, 0), (2, 1, 1, 1)], "member_id bigint, a int, outreach int, churn int")
    with pytest.raises(ModelInputError):
        stratum_xlearner(["a"], "a", "0").fit(one_arm)
    bad = spark.createDataFrame([(1, 0, 1, 2), (2, 1, 0, 1)], "member_id bigint, a int, outreach int, churn int")
    with pytest.raises(ModelInputError):
        stratum_xlearner(["a"], "a", "0").fit(bad)
