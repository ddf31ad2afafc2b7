"""Data sets delivered as CSV. The typed values are made up for the tests."""

import os

from conftest import data_root

from churnlift.constants import REQUIRED_TABLES
from churnlift.plans.audit_jobs import csv_column_report
from churnlift.plans.feature_jobs import member_feature_matrix
from churnlift.sources.csv import write_csv
from churnlift.sources.tables import read_table


def test_jobs_give_the_same_rows_from_csv(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    for name in REQUIRED_TABLES:
        write_csv(read_table(spark, folder, name), str(tmp_path / f"{name}.csv"))
    from_csv, from_parquet = member_feature_matrix(spark, str(tmp_path)), member_feature_matrix(spark, folder)
    assert from_csv.schema == from_parquet.schema and from_parquet.count() > 100
    assert from_csv.exceptAll(from_parquet).isEmpty() and from_parquet.exceptAll(from_csv).isEmpty()


def test_many_tasks_share_a_large_csv_file(spark, tmp_path):
    (tmp_path / "app_usage.csv").write_text("member_id,event_type,timestamp\n" + "7,session,2025-01-01 00:00:00\n" * 60_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400k")
    try:
        rows = read_table(spark, str(tmp_path), "app_usage")
        assert rows.rdd.getNumPartitions() > 3 and rows.where("member_id = 7").count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_follow_from_all_values(spark, tmp_path):
    values = {
        "whole": ["1", "-2", "+3", "9223372036854775807"], "too_long": ["1", "2", "3", "9223372036854775808"], "point": ["1", "2", "3", "4.0"],
        "odd": ["NaN", "-Infinity", "1e5", ".5"], "last_is_text": ["1", "2", "3", "x"], "suffix": ["1", "2", "3", "1.0d"], "padded": ["1", "2", "3", " 4"],
        "day": ["2025-01-01"] * 4, "gaps": ["1", "", "3", ""], "none": [""] * 4, "a.b `c`": ["1", "two\nlines", 'say ""x"", y', "4"]}
    lines = [",".join(f'"{v[i]}"' if v[i] else "" for v in values.values()) for i in range(4)]
    (tmp_path / "extra.csv").write_text("\n".join([",".join(values), *lines]) + "\n")
    (tmp_path / "empty.csv").write_text("a,b\n")
    (tmp_path / "claims.csv").write_text("member_id\n1\n")
    found = {(r["table"], r["column"]): (r["position"], r["type"], r["rows"], r["nulls"]) for r in csv_column_report(spark, str(tmp_path)).collect()}
    kinds = ["BIGINT", "DOUBLE", "DOUBLE", "DOUBLE", "STRING", "STRING", "STRING", "STRING", "BIGINT", "STRING", "STRING"]
    nulls = {"gaps": 2, "none": 4}
    expected = {("extra", c): (i, kind, 4, nulls.get(c, 0)) for i, (c, kind) in enumerate(zip(values, kinds), 1)}
    assert found == expected | {("empty", "a"): (1, "STRING", 0, 0), ("empty", "b"): (2, "STRING", 0, 0)}
    loaded = read_table(spark, str(tmp_path), "extra")
    assert [kind.upper() for _, kind in loaded.dtypes] == kinds
    assert [r["a.b `c`"] for r in loaded.collect()] == ["1", "two\nlines", 'say "x", y', "4"]
