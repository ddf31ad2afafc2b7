"""Jobs behave alike however many splits, codes, strata or rows there are."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlift.models.learners import StratumMeanLearner
from churnlift.models.xlearner import ModelInputError, validate_training_rows
from churnlift.operators import audits, feature_history, features
from churnlift.operators.uplift_metrics import _q
from churnlift.plans import ranking_jobs
from churnlift.plans.datasets import load_dataset
from churnlift.sources.csv import read_csv_by_header, write_csv


def _widths(df, node):
    """How many columns each plan node of this name puts out; a pivot's slots count as columns."""
    found, left = [], [df._jdf.queryExecution().optimizedPlan()]
    while left:
        plan = left.pop()
        if plan.nodeName() == node:
            found.append(plan.output().size() + 300 * ("pivotfirst" in plan.toString().splitlines()[0].lower()))
        left += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_more_than_a_thousand_splits_are_all_named(spark):
    splits = spark.range(1001).select(F.concat(F.lit("s"), "id").alias("split"))
    assert len(ranking_jobs.split_names(splits)) == 1001


def test_pivot_over_more_than_two_thousand_codes(spark):
    codes = [f"C{i:04d}" for i in range(2001)]
    day = dt.datetime(2025, 7, 15)
    claims = spark.createDataFrame([(1, "C0000", day), (1, "C0000", day), (2, "C2000", day)],
                                   "member_id long, icd_code string, diagnosis_date timestamp_ntz")
    wide = features.claims_features_by_code(claims, codes)
    assert len(wide.columns) == 1 + 3 * 2001
    got = {r["member_id"]: (r["dx_count_C0000"], r["dx_count_C2000"]) for r in wide.select(
        "member_id", "dx_count_C0000", "dx_count_C2000").collect()}
    assert got == {1: (2, None), 2: (None, 1)}


def test_codes_of_a_member_are_gathered_without_a_slot_for_every_code(spark):
    claims = spark.createDataFrame([(1, "A", dt.datetime(2025, 7, 15))], "member_id long, icd_code string, diagnosis_date timestamp_ntz")
    wide = features.claims_features_by_code(claims, [f"C{i}" for i in range(300)])
    assert max(_widths(wide, "Aggregate")) < 10


def test_joins_for_the_matrix_per_code_move_narrow_rows(spark, sf001):
    ds = load_dataset(spark, sf001)
    matrix = features.feature_matrix_per_code(ds.labels, ds.claims, ds.web, ds.app, [f"C{i}" for i in range(300)])
    assert max(_widths(matrix, "Join")) < 20


def test_distinct_values_are_counted_without_copies_of_wide_rows(spark):
    texts = ["a" * 40, "a" * 41, "", None, "a" * 40]
    frame = spark.createDataFrame([(i % 2, text) for i, text in enumerate(texts)], "n long, text string")
    profile = audits.column_profile(frame, "t")
    assert not _widths(profile, "Expand")
    assert [tuple(r)[1:5] for r in profile.collect()] == [("n", 5, 0, 2), ("text", 5, 1, 3)]


def test_streaks_need_no_sorted_days(spark):
    sessions = spark.createDataFrame([(1, dt.datetime(1969, 12, 31)), (1, dt.datetime(1970, 1, 1)), (1, dt.datetime(1970, 6, 1))],
                                     "member_id long, timestamp timestamp_ntz")
    streaks = feature_history.activity_streaks(sessions, "1970-06-03")
    assert not _widths(streaks, "Window")
    assert tuple(streaks.first()) == (1, 3, 3, 2, 150, 2)


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write_csv(spark.range(1000).coalesce(1), path, rows_per_file=100)
    assert len(list((tmp_path / "t.csv").glob("part-*.csv"))) == 10
    assert read_csv_by_header(spark, path, "id BIGINT").distinct().count() == 1000


def test_training_rows_with_two_thousand_features(spark):
    names = [f"f{i}" for i in range(2000)]
    rows = spark.range(4).select((F.col("id") % 2).alias("outreach"), F.lit(0).alias("churn"), *[F.lit(1.0).alias(n) for n in names])
    assert validate_training_rows(rows, names) == {"rows": 4, "controls": 2, "treated": 2}
    with pytest.raises(ModelInputError, match="4 training rows have a missing feature"):
        validate_training_rows(rows.withColumn("f1999", F.lit(None).cast("double")), names)


def test_more_than_ten_thousand_strata(spark):
    df = spark.range(10_001).select("id", (F.col("id") % 7).cast("double").alias("y"))
    fitted = StratumMeanLearner("id").fit(df, "y")
    assert fitted.predict(df, "p").where("p != y").count() == 0


def test_qini_points_of_billions_of_members(spark):
    q = _q(*[F.lit(n).cast("bigint") for n in (3_000_000_000, 4_000_000_000, 5_000_000_000, 5_000_000_000)])
    assert spark.range(1).select(q).first()[0] == -1e9


def test_sessions_sort_by_member_then_time_over_all_years(spark):
    top = 2**62
    rows = [(5, "9999-12-31 23:59:59"), (50, "1900-01-01 00:00:00"), (top + 1, "1900-01-01 00:00:00"), (top, "9999-12-31 00:00:00")]
    rows += [(7, f"2025-01-01 {i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d}") for i in range(4000)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(m, "session", t) for m, t in rows], "member_id long, event_type string, timestamp string").repartition(
        4).write.parquet(os.path.join(folder, "app_usage.parquet"))
    got = ranking_jobs.sort_events(spark, folder).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["member_id"], str(r["timestamp"])) for r in got] == sorted(rows)


def test_fill_all_keeps_nan(spark):
    df = spark.sql("select double('NaN') as x, cast(null as int) as y, cast(null as string) as z")
    row = features.fill_all(df, 0).first()
    assert row["x"] != row["x"] and row["y"] == 0 and row["z"] is None
