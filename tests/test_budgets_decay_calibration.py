"""Outreach within budgets, fading event counts and calibrated scores. All members and
events here are made up for the tests."""

import datetime
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnlift.models.calibration import calibrated
from churnlift.operators.budgets import within_budgets
from churnlift.operators.decayed_counts import decayed_counts, merge_sums, weight_sums

MEMBERS = "member_id bigint, team string, te double, cost bigint"


@pytest.mark.parametrize("seed", range(3))
def test_list_within_budgets_equals_the_best_of_all_choices(spark, seed):
    rng = random.Random(seed)
    members = [(i, rng.choice("ab"), rng.choice([-0.1, 0.1, 0.2, 0.2, 0.3, 0.5]), 1) for i in range(11)]
    limits, total = {"a": 3, "b": 2}, 4
    rows = within_budgets(spark.createDataFrame(members, MEMBERS), spark.createDataFrame(list(limits.items()), "team string, budget bigint"),
                          total, 4).collect()
    assert len(rows) == 11
    chosen = [r for r in rows if r["contacted"]]

    def allowed(some):
        return len(some) <= total and all(sum(m[1] == team for m in some) <= most for team, most in limits.items())

    best = max(sum(m[2] for m in some) for n in range(total + 1) for some in itertools.combinations(members, n) if allowed(some))
    assert allowed([tuple(r)[:4] for r in chosen]) and sum(r["te"] for r in chosen) == pytest.approx(best)


def test_no_budget_is_exceeded_when_costs_differ(spark):
    rng = random.Random(7)
    members = [(i, "big" if i % 3 else rng.choice(["small", "unpaid", None]), rng.choice([0.25, rng.random()]), rng.randint(1, 9)) for i in range(3000)]
    limits = {"big": 2500, "small": 40}
    got = within_budgets(spark.createDataFrame(members, MEMBERS), spark.createDataFrame(list(limits.items()), "team string, budget bigint"),
                         2000, 8).toPandas()
    assert len(got) == 3000
    spent = got[got["contacted"]].groupby("team")["cost"].sum().to_dict()
    assert set(spent) == {"big", "small"} and sum(spent.values()) <= 2000 and all(spent[t] <= limits[t] for t in spent)
    assert sum(spent.values()) > 2000 - 9


def test_faded_counts_merge_exactly_and_equal_a_sum_over_events(spark):
    rng = random.Random(5)
    start, as_of = datetime.date(2023, 1, 1), datetime.date(2025, 7, 16)
    events = [(rng.randint(0, 5) if i % 3 else 9, start + datetime.timedelta(rng.randrange((as_of - start).days))) for i in range(3000)]
    events.append((7, None))

    def sums(rows):
        df = spark.createDataFrame(rows, "member_id bigint, time date")
        return weight_sums({"dx": (df.where("member_id % 2 = 0"), "time"), "au": (df.where("member_id % 2 = 1"), "time")})

    def counts(state):
        return {r["member_id"]: (r["dx_recent"], r["au_recent"]) for r in decayed_counts(state, ["dx", "au"], str(as_of)).collect()}

    whole = counts(sums(events))
    assert counts(merge_sums(sums(events[2000:]), sums(events[:700]), sums(events[700:2000]))) == whole
    assert set(whole) == {m for m, day in events if day}
    for member, found in whole.items():
        want = sum(0.5 ** ((as_of - day).days / 30) for m, day in events if m == member and day)
        assert found[member % 2] == pytest.approx(want, rel=1e-5) and found[1 - member % 2] == 0
    with pytest.raises(PySparkException, match="cannot be left out"):
        decayed_counts(sums(events), ["dx"], "2024-01-01").collect()


def test_calibrated_scores_are_nearer_to_the_true_effect_and_keep_the_order(spark):
    rng = np.random.default_rng(3)
    score = rng.normal(size=12000)
    effect = 0.1 * np.tanh(score)
    rows = spark.createDataFrame(pd.DataFrame({"te": score, "effect": effect, "target": effect + rng.normal(size=12000) * 0.3, "seen": np.arange(12000) % 2}))
    found = calibrated(rows.where("seen = 1"), rows.where("seen = 0"), 20).toPandas().sort_values("te")
    assert found["calibrated"].is_monotonic_increasing and len(found) == 6000
    assert np.sqrt(np.mean((found["calibrated"] - found["effect"]) ** 2)) < 0.03
    assert calibrated(rows, rows.limit(0)).where(F.col("calibrated").isNotNull()).isEmpty()
