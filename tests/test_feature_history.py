"""Features at several cutoffs and activity streaks against plain Python."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from churnlift.operators import cleaning, feature_history, features
from churnlift.plans.datasets import load_dataset

from conftest import data_root

START = datetime(2024, 7, 16)
CUTOFFS = ["2024-08-01 12:00:00", "2024-09-16 00:00:00", "2024-12-31 00:00:00", "2025-01-01 00:00:00", "2025-07-16 00:00:00"]


def test_history_matches_brute_force_at_five_cutoffs(spark):
    rng = random.Random(6)
    cutoffs = [datetime.fromisoformat(c) for c in CUTOFFS]
    labels = [(m, START + timedelta(days=rng.randrange(-400, 380))) for m in range(40) for _ in range(rng.choice((1, 1, 2)))]
    # Two fifths of all events belong to one member; some lie exactly on a cutoff or before the start.
    times = [START + timedelta(minutes=rng.randrange(-40_000, 560_000)) for _ in range(900)] + cutoffs + [START, START]
    events = [[(0 if rng.random() < 0.4 else rng.randrange(45), t) for t in times] for _ in range(3)]
    frames = [spark.createDataFrame(rows, f"member_id long, {time} timestamp_ntz")
              for rows, time in zip(events, ("diagnosis_date", "timestamp", "timestamp"), strict=True)]
    got = feature_history.feature_history(spark.createDataFrame(labels, "member_id long, signup_date timestamp_ntz"), *frames,
                                          "2024-07-16 00:00:00", CUTOFFS).collect()
    signup = {m: min(t for n, t in labels if n == m) for m, _ in labels}
    want = set()
    for cutoff in cutoffs:
        for member, signed in signup.items():
            if signed >= cutoff:
                continue
            row = [cutoff, member, (cutoff - signed).days]
            for rows in events:
                own = [t for m, t in rows if m == member and START <= t < cutoff]
                row += [len(own), *((float((cutoff - t).days) for t in (min(own), max(own))) if own else (100000.0, 100000.0))]
            want.add(tuple(row))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_last_cutoff_equals_the_plain_matrix(spark):
    ds = load_dataset(spark, os.path.join(data_root(), "sf0.001"), window=cleaning.Window("2024-07-16 00:00:00", "2025-07-15 23:59:59"))
    history = feature_history.feature_history(ds.labels, ds.claims, ds.web, ds.app, "2024-07-16 00:00:00", CUTOFFS)
    events = [c for c in features.FEATURE_COLUMNS if c != "signup_date_dt"]
    last = history.where("cutoff = timestamp_ntz'2025-07-16 00:00:00'").select("member_id", *events)
    plain = features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app).where("signup_date_dt > 0").select("member_id", *events).distinct()
    assert last.count() > 300 and last.exceptAll(plain).isEmpty()


def test_streaks_match_plain_python(spark):
    rng = random.Random(1)
    days = [date(2024, 12, 20) + timedelta(days=i) for i in range(200)]
    rows = [(0 if rng.random() < 0.4 else rng.randrange(1, 60), datetime(d.year, d.month, d.day, rng.randrange(24)))
            for d in rng.choices(days, k=2500)]
    active, sessions = defaultdict(set), defaultdict(int)
    for member, time in rows:
        active[member].add(time.date())
        sessions[member] += 1
    want = set()
    for member, found in active.items():
        ordered, streak, longest, pause = sorted(found), 1, 1, 0
        for a, b in zip(ordered, ordered[1:], strict=False):
            streak = streak + 1 if (b - a).days == 1 else 1
            longest, pause = max(longest, streak), max(pause, (b - a).days - 1)
        want.add((member, sessions[member], len(found), longest, pause, (date(2025, 7, 15) - ordered[-1]).days))
    frame = spark.createDataFrame(rows, "member_id long, timestamp timestamp_ntz")
    assert {tuple(r) for r in feature_history.activity_streaks(frame, "2025-07-15").collect()} == want
