"""Matched comparison against brute force. All members here are made up for the tests."""

import os

import numpy as np
import pandas as pd
import pytest

from churnlift.operators import matching

COLUMNS = ["split", "member_id", "outreach", "churn", "g"]


def brute_force(rows: pd.DataFrame, limit: float) -> list[tuple]:
    found = []
    for r in rows.itertuples():
        others = rows[(rows["split"] == r.split) & (rows["outreach"] != r.outreach) & (rows["member_id"] != r.member_id)]
        apart = (others["g"] - r.g).abs()
        if others.empty or apart.min() > limit + 1e-12:
            found.append((r.split, r.member_id, r.outreach, r.churn, round(r.g, 9), 0, None, None, None))
            continue
        near = others[apart <= apart.min() + 1e-12]
        retention = 1 - near["churn"].mean()
        effect = (1 - r.churn - retention) * (1 if r.outreach else -1)
        found.append((r.split, r.member_id, r.outreach, r.churn, round(r.g, 9), len(near), *(
            round(x, 9) + 0.0 for x in (apart.min(), retention, effect))))
    return sorted(found, key=str)


def as_tuples(matched: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(None if pd.isna(x) else round(x, 9) + 0.0 if isinstance(x, float) else x for x in r)
                   for r in matched.itertuples(index=False, name=None)), key=str)


def members(n: int, seed: int, many_members: bool = True) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    steps = rng.choice([100, 1000, 10**6], n)
    g = np.where(rng.random(n) < 0.3, 0.25, np.round(rng.random(n) * steps) / steps)
    return pd.DataFrame({
        "split": rng.choice(["train", "test"], n), "member_id": rng.integers(0, n // 2 if many_members else 4, n),
        "outreach": rng.integers(0, 2, n), "churn": rng.integers(0, 2, n), "g": g})


@pytest.mark.parametrize("many_members", [True, False], ids=["many", "four"])
def test_matches_equal_brute_force(spark, many_members):
    """Tied distances, a common propensity, repeated rows and members in both arms; with four
    members only, the nearest rows often are a member's own."""
    rows = members(500, 3, many_members)
    found = matching.matched_effects(spark.createDataFrame(rows), n_buckets=7).toPandas()
    assert list(found.columns) == [*COLUMNS, "matches", "distance", "matched_retention", "effect"]
    assert as_tuples(found) == brute_force(rows, 0.01)


def test_rows_without_a_counterpart(spark):
    rows = pd.DataFrame([("train", 1, 1, 0, 0.5), ("train", 1, 0, 0, 0.5), ("test", 2, 1, 0, 0.5), ("test", 3, 0, 1, 0.52)], columns=COLUMNS)
    found = matching.matched_effects(spark.createDataFrame(rows)).toPandas()
    assert (found["matches"] == 0).all() and found[["distance", "matched_retention", "effect"]].isna().all(axis=None)
    assert matching.matched_effects(spark.createDataFrame(rows).where("false")).count() == 0
