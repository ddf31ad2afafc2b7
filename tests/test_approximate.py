"""Approximate jobs stay within their stated error of the exact answers."""

import math
import os

import pytest

from churnlift.plans import audit_jobs, ranking_jobs

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {(r["table"], r["column"]): r for r in audit_jobs.source_profile(spark, path).collect()}
    approx = audit_jobs.approx_source_profile(spark, path).collect()
    assert len(approx) == len(exact) - 1
    for r in approx:
        e = exact[(r["table"], r["column"])]
        assert (r["rows"], r["nulls"]) == (e["rows"], e["nulls"])
        assert abs(r["approx_distinct"] - e["distinct"]) <= 0.05 * e["distinct"], (r["table"], r["column"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_qini_within_ten_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = ranking_jobs.qini_auc(spark, path).first()["qini_auc"]
    approx = ranking_jobs.approx_qini_auc(spark, path).first()
    assert approx["n"] == ranking_jobs.baseline_scored(spark, path).count()
    assert abs(approx["approx_qini_auc"] - exact) <= 0.1 * abs(exact)


def test_rank_buckets_within_one_of_exact(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = ranking_jobs.approx_rank_buckets(spark, path).collect()
    n = len(got)
    scores = sorted((r["prioritization_score"] for r in got), reverse=True)
    first, last = {}, {}
    for i, s in enumerate(scores, start=1):
        first.setdefault(s, i)
        last[s] = i
    for r in got:
        s = r["prioritization_score"]
        lo = math.ceil(100 * first[s] / n)
        hi = math.ceil(100 * last[s] / n)
        assert lo - 1 <= r["bucket"] <= hi + 1
