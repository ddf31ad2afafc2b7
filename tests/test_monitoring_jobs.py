"""List changes, Qini intervals and distribution distances against plain Python."""

import random
from datetime import datetime

import numpy as np
import pytest

from churnlift.operators import resampling, uplift_metrics
from churnlift.plans import monitoring_jobs

LABELS = "member_id bigint, signup_date timestamp_ntz, churn int, outreach int"


def test_list_changes_name_added_kept_and_dropped_members(spark):
    rows = [(1, datetime(2025, 4, 1), 0, 1), (2, datetime(2025, 4, 10), 0, 0), (2, datetime(2025, 4, 10), 0, 0),
            (3, datetime(2025, 7, 1), 1, 0), (4, datetime(2025, 4, 16), 0, 1), (5, datetime(2025, 7, 16), 0, 1)]
    labels = spark.createDataFrame(rows, LABELS)
    found = monitoring_jobs.list_changes(labels, "2025-04-16 00:00:00", "2025-07-16 00:00:00", n=3)
    assert sorted(found.collect()) == [(1, 2, None, "dropped"), (2, 1, 3, "kept"), (3, None, 1, "added"), (4, None, 2, "added")]


def test_list_of_no_labels_is_empty(spark):
    labels = spark.createDataFrame([], LABELS)
    assert monitoring_jobs.list_changes(labels, "2025-04-16 00:00:00", "2025-07-16 00:00:00").count() == 0


@pytest.fixture(scope="module")
def scored_rows():
    rng = random.Random(5)
    rows = []
    for member in range(300):
        score, outreach = rng.randrange(12) / 12, rng.randrange(2)
        churn = int(rng.random() > 0.5 + 0.3 * outreach * score)
        # Every tenth member is delivered three times, with another outcome once.
        rows += [("train", member, score, outreach, churn)]
        rows += [("train", member, score, outreach, k) for k in (0, 1)] if member % 10 == 0 else []
    return rows


def test_unchanged_draw_gives_the_exact_coefficient(spark, scored_rows):
    scored = spark.createDataFrame(scored_rows, "split string, member_id bigint, score double, outreach int, churn int")
    exact = uplift_metrics.qini_auc(scored, "score", ("split",), 4).first()["qini_auc"]
    _, _, score, treated, churn = (np.array(c) for c in zip(*scored_rows, strict=True))
    assert resampling.redrawn_qini(score, treated, 1 - churn, np.ones((1, len(score))))[0] == pytest.approx(exact)


def test_interval_matches_redraws_member_by_member(spark, scored_rows):
    scored = spark.createDataFrame(scored_rows, "split string, member_id bigint, score double, outreach int, churn int")
    found = resampling.qini_intervals(scored).first()
    _, member, score, treated, churn = (np.array(c) for c in zip(*scored_rows, strict=True))
    rng = np.random.default_rng(1)
    times = np.array([np.bincount(rng.integers(0, 300, 300), minlength=300) for _ in range(4000)])
    low, high = np.quantile(resampling.redrawn_qini(score, treated, 1 - churn, times[:, member]), [0.025, 0.975])
    assert abs(found["low"] - low) < 0.1 * (high - low)
    assert abs(found["high"] - high) < 0.1 * (high - low)


def test_split_without_outcomes_has_no_interval(spark):
    rows = [("test", 1, 0.5, 1, 1), ("test", 2, 0.2, 0, 1)]
    scored = spark.createDataFrame(rows, "split string, member_id bigint, score double, outreach int, churn int")
    assert resampling.qini_intervals(scored, redraws=50).count() == 0


def test_distribution_distance(spark):
    first = spark.createDataFrame([(1.0, 5), (2.0, 5), (2.0, 6), (9.0, 7)], "te double, visits int")
    second = spark.createDataFrame([(2.0, 5), (3.0, 6), (4.0, 5), (9.0, 7)], "te double, visits int")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = {r["measure"]: tuple(r)[1:] for r in
             monitoring_jobs.distribution_distances(first, second, ["te", "visits"], 4).collect()}
    assert found == {"te": (4, 4, 3.5, 4.5, 0.5), "visits": (4, 4, 5.75, 5.75, 0.0)}
