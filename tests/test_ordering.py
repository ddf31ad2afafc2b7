"""Properties of the distributed ordering operators, checked against plain
Python over small made-up tables with heavy ties."""

import random

import pytest
from pyspark.sql import functions as F

from churnlift.operators import ordering, uplift_metrics


def _rows(n, seed, tie_share):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        score = 0.0 if rnd.random() < tie_share else round(rnd.random(), 3)
        member = rnd.randrange(n // 2)
        rows.append((member, score, rnd.randrange(2), rnd.randrange(2)))
    return rows


@pytest.mark.parametrize("buckets", [1, 4, 16])
@pytest.mark.parametrize("seed", [1, 2])
def test_rank_rows_is_a_sorted_permutation(spark, buckets, seed):
    rows = _rows(400, seed, 0.35)
    df = spark.createDataFrame(rows, "member_id bigint, score double, outreach int, churn int")
    got = ordering.rank_rows(df, "score", "member_id", n_buckets=buckets).select("member_id", "score", "rank")
    ranked = sorted(got.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    keys = [(-r["score"], r["member_id"]) for r in ranked]
    assert keys == sorted(keys)


@pytest.mark.parametrize("buckets", [1, 5, 32])
def test_running_totals_match_python(spark, buckets):
    rows = _rows(300, 7, 0.2)
    df = spark.createDataFrame(rows, "member_id bigint, score double, outreach int, churn int")
    got = {r["score"]: r["n"] for r in uplift_metrics.cumulative_arm_counts(df, n_buckets=buckets).collect()}
    scores = sorted({r[1] for r in rows}, reverse=True)
    for s in scores:
        assert got[s] == sum(1 for r in rows if r[1] >= s)


def test_partitioned_ranks(spark):
    rows = _rows(300, 3, 0.5)
    df = spark.createDataFrame(rows, "member_id bigint, score double, outreach int, churn int")
    got = ordering.rank_rows(df, "score", "member_id", partition_cols=("outreach",), n_buckets=8).collect()
    for arm in (0, 1):
        ranks = sorted(r["rank"] for r in got if r["outreach"] == arm)
        assert ranks == list(range(1, len(ranks) + 1))


def test_percentile_buckets_within_one_of_exact(spark):
    rows = _rows(2000, 11, 0.3)
    df = spark.createDataFrame(rows, "member_id bigint, score double, outreach int, churn int")
    got = ordering.percentile_buckets(df, "score").select("score", "bucket").collect()
    n = len(rows)
    scores = sorted((r[1] for r in rows), reverse=True)
    first = {}
    last = {}
    for i, s in enumerate(scores, start=1):
        first.setdefault(s, i)
        last[s] = i
    for r in got:
        exact = {-(-100 * k // n) for k in (first[r["score"]], last[r["score"]])}
        lo, hi = min(exact), max(exact)
        assert lo - 1 <= r["bucket"] <= hi + 1
    by_score = sorted(((r["score"], r["bucket"]) for r in got), reverse=True)
    assert all(a[1] <= b[1] for a, b in zip(by_score, by_score[1:]))


def test_null_score_fails_the_job(spark):
    df = spark.createDataFrame([(1, None, 1, 0), (2, 0.5, 0, 1)], "member_id bigint, score double, outreach int, churn int")
    with pytest.raises(Exception):
        uplift_metrics.qini_auc(df).collect()
    assert df.where(F.col("score").isNull()).count() == 1


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_rank_by_packed_key(spark, buckets):
    rnd = random.Random(5)
    rows = [(7 if rnd.random() < 0.4 else rnd.randrange(50), rnd.randrange(1000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "m bigint, t bigint")
    key = F.col("m").cast("double") * F.lit(1e4) + F.col("t")
    got = ordering.rank_by_key(df, key, [F.col("m"), F.col("t")], n_buckets=buckets).collect()
    ranked = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert [(r["m"], r["t"]) for r in ranked] == sorted(rows)
