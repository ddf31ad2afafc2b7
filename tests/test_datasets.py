"""Loading data set folders: required tables, the load report, CSV data sets."""

import os
import shutil
import tempfile

import pytest

from churnlift.operators import cleaning, features
from churnlift.plans import audit_jobs, feature_jobs
from churnlift.plans.datasets import load_dataset
from churnlift.sources.csv import write_csv
from churnlift.sources.tables import MissingTableError, read_table

EVENT_AND_LABEL_TABLES = ("churn_labels", "claims", "web_visits", "app_usage")

from conftest import data_root


def _partial_copy(tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in tables:
        shutil.copy(os.path.join(data_root(), "sf0.001", f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_missing_table_fails_before_any_work(spark):
    folder = _partial_copy(["churn_labels", "claims", "web_visits", "member_split"])
    with pytest.raises(MissingTableError, match="app_usage"):
        load_dataset(spark, folder)
    with pytest.raises(MissingTableError):
        feature_jobs.member_feature_matrix(spark, folder)
    with pytest.raises(MissingTableError):
        audit_jobs.folder_load(spark, folder)


def test_folder_load_reports_read_and_kept(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = {r["table"]: r for r in audit_jobs.folder_load(spark, folder).collect()}
    assert set(rows) == {"churn_labels", "member_split", "claims", "web_visits", "app_usage"}
    assert rows["member_split"]["rows_read"] == rows["member_split"]["rows_kept"]
    ds = load_dataset(spark, folder)
    assert ds.labels.count() == rows["churn_labels"]["rows_kept"]
    assert ds.app.count() == rows["app_usage"]["rows_kept"]


def test_csv_data_set_gives_the_same_features(spark):
    src = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in EVENT_AND_LABEL_TABLES:
        df = read_table(spark, src, t)
        write_csv(df, os.path.join(folder, f"{t}.csv"), list(reversed(df.columns)))
    from_csv = load_dataset(spark, folder, fmt="csv")
    from_parquet = load_dataset(spark, src)
    a = features.feature_matrix(from_csv.labels, from_csv.claims, from_csv.web, from_csv.app)
    b = features.feature_matrix(from_parquet.labels, from_parquet.claims, from_parquet.web, from_parquet.app)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert cleaning.RULES.keys() == set(EVENT_AND_LABEL_TABLES)


def test_held_out_prefix_and_collisions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(data_root(), "sf0.001")
    for t in ("churn_labels", "claims", "web_visits", "app_usage"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"test_{t}.parquet"))
    ds = load_dataset(spark, folder)
    assert ds.labels.count() == load_dataset(spark, src).labels.count()
    shutil.copy(os.path.join(src, "claims.parquet"), os.path.join(folder, "claims.parquet"))
    with pytest.raises(ValueError, match="both"):
        read_table(spark, folder, "claims")


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, 2, 1.0)], "a bigint, dx_count_x bigint, c double")
    assert cleaning.drop_null_rows(df, ["a"]).count() == 1
    assert cleaning.drop_null_rows(df).count() == 0
    filled = features.fill_matching(df, "^dx_count_.*$", 0).collect()
    assert [r["dx_count_x"] for r in filled] == [0, 2]
    assert features.fill_all(df, 0).where("a IS NULL").count() == 0


def test_window_can_spare_web_visits(spark):
    from churnlift.operators.cleaning import Window

    folder = os.path.join(data_root(), "sf0.001")
    w = Window("2025-01-01 00:00:00", "2025-06-30 23:59:59")
    all_windowed = load_dataset(spark, folder, window=w)
    spared = load_dataset(spark, folder, window=w, window_web_visits=False)
    unwindowed = load_dataset(spark, folder)
    assert spared.web.count() == unwindowed.web.count() > all_windowed.web.count()
    assert spared.app.count() == all_windowed.app.count()
