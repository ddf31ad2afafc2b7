"""Streaming jobs, keyed upserts, incremental refresh and CSV round trips,
on small tables built here. All rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlift.operators import cleaning, features
from churnlift.sources.csv import read_csv_by_header, write_csv
from churnlift.streaming import incremental, keyed_table
from churnlift.streaming import jobs as stream_jobs

APP_DDL = "member_id bigint, event_type string, timestamp string"
FIRST = [(1, "session", "2025-07-01 08:00:00"), (1, "session", "2025-07-01 08:00:00"),
         (2, None, "2025-07-20 10:00:00"), (3, "session", "bad time"), (None, "session", "2025-07-01 00:00:00")]
SECOND = [(1, "session", "2025-06-01 08:00:00"), (2, "session", "2025-07-15 23:59:59"),
          (4, "session", "2025-01-01 00:00:00")]


def _batch_features(spark, rows):
    app = cleaning.clean_app_usage(spark.createDataFrame(rows, APP_DDL))
    return sorted(tuple(r) for r in features.event_spans(app, "timestamp", "au").collect())


def test_event_stream_restarts_without_loss_or_double_count(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, ckpt, target = (os.path.join(work, d) for d in ("source", "ckpt", "table"))
    spark.createDataFrame(FIRST, APP_DDL).coalesce(1).write.mode("append").parquet(source)
    stream_jobs.run_to_end(stream_jobs.event_features_stream(spark, source, "app_usage", ckpt, target))
    after_first = sorted(tuple(r) for r in keyed_table.read_table(spark, target, ["member_id"]).collect())
    assert after_first == _batch_features(spark, FIRST)
    spark.createDataFrame(SECOND, APP_DDL).coalesce(1).write.mode("append").parquet(source)
    stream_jobs.run_to_end(stream_jobs.event_features_stream(spark, source, "app_usage", ckpt, target))
    final = sorted(tuple(r) for r in keyed_table.read_table(spark, target, ["member_id"]).collect())
    assert final == _batch_features(spark, FIRST + SECOND)


def test_upsert_is_idempotent_per_batch(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    assert keyed_table.read_table(spark, table, ["k"]) is None
    a = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    b = spark.createDataFrame([(2, None), (3, 30)], "k bigint, v bigint")
    keyed_table.upsert(a, table, 0)
    keyed_table.upsert(b, table, 1)
    keyed_table.upsert(b, table, 1)
    got = sorted(tuple(r) for r in keyed_table.read_table(spark, table, ["k"]).collect())
    assert got == [(1, 10), (2, None), (3, 30)]


def test_incremental_refresh_equals_full_recompute(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {"app_usage": spark.createDataFrame(FIRST, APP_DDL)}
    second = {"app_usage": spark.createDataFrame(SECOND, APP_DDL)}
    stored = os.path.join(work, "v1")
    incremental.store_aggregates(incremental.delivery_aggregates(first), stored)
    merged = incremental.refresh(spark, stored, second, os.path.join(work, "v2"))
    labels = cleaning.clean_labels(spark.createDataFrame(
        [(1, "2025-01-01", 0, 1), (2, "2025-07-15", 1, 0), (4, "2024-07-16", 0, 0)],
        "member_id bigint, signup_date string, churn int, outreach int"))
    got = sorted(tuple(r) for r in incremental.matrix_from_aggregates(labels, merged).collect())
    app = cleaning.clean_app_usage(spark.createDataFrame(FIRST + SECOND, APP_DDL))
    empty_claims = spark.createDataFrame([], "member_id bigint, icd_code string, diagnosis_date timestamp_ntz")
    empty_web = spark.createDataFrame([], "member_id bigint, timestamp timestamp_ntz, title string")
    want = sorted(tuple(r) for r in features.feature_matrix(labels, empty_claims, empty_web, app).collect())
    assert got == want


# Made-up page text with the kinds of characters real exports carry.
TRICKY = [
    (1, "https://a.example/x?q=1,2", "  Sleep hygiene", 'He said "rest", then left', "2025-07-01 08:00:00"),
    (2, "https://b.example/", "Sleep hygiene", "line one\nline two", None),
    (3, "https://c.example/", "Sleep hygiene​", "", "2025-07-01 08:00:00"),
    (None, "https://d.example/", None, None, " 2025-07-01 08:00:00"),
    (5, "https://e.example/", "x" * 5000, "comma, and \\ backslash", "2025-07-01 08:00:00"),
]
WEB_DDL = "member_id bigint, url string, title string, description string, timestamp string"


@pytest.mark.parametrize("null_value", ["\\N", ""])
def test_csv_round_trip_by_header(spark, null_value):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "web.csv")
    df = spark.createDataFrame(TRICKY, WEB_DDL)
    write_csv(df, path, ["timestamp", "description", "title", "url", "member_id"], null_value=null_value)
    back = read_csv_by_header(spark, path, WEB_DDL, null_value=null_value)
    assert back.columns == df.columns
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted((tuple(r) for r in df.collect()), key=str)
    if null_value == "":
        want = sorted((tuple(None if v == "" else v for v in r) for r in want), key=str)
    assert got == want
    assert back.where(F.col("member_id").isNull()).count() == 1
