import pytest
from pyspark.sql import functions as F

from churnlift.functions.timeparse import days_before, parse_date, parse_time


@pytest.mark.parametrize("text,ok", [
    ("2025-07-15 23:59:59", True),
    ("2024-02-29 00:00:00", True),
    ("2023-02-29 00:00:00", False),
    ("2025-7-15 23:59:59", False),
    (" 2025-07-15 23:59:59", False),
    ("2025-07-15 23:59:59 ", False),
    ("2025-07-15T23:59:59", False),
    ("2025-07-15 23:59", False),
    ("2025-07-15 23:59:59.5", False),
    ("2025-07-15 24:00:00", False),
    ("2025-07-15 23:59:60", False),
    ("15/07/2025 23:59:59", False),
    ("2025-07-15 23:59:59\n", False),
    ("", False),
    ("unknown", False),
])
def test_parse_time(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_time("s").alias("t")).first()["t"]
    assert (got is not None) == ok


@pytest.mark.parametrize("text,ok", [
    ("2025-07-15", True), ("2025-7-15", False), ("2025/07/15", False), (" 2025-07-15", False),
    ("2025-07-15 00:00:00", False), ("2025-02-30", False), ("", False),
])
def test_parse_date(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_date("s").alias("t")).first()["t"]
    assert (got is not None) == ok


def test_days_before_truncates_and_ignores_session_zone(spark):
    rows = [("2025-07-15 23:59:59", 0), ("2025-07-15 00:00:00", 1), ("2025-07-16 00:00:00", 0),
            ("2025-07-17 12:00:00", -1), ("2024-07-16 00:00:00", 365), ("2025-03-09 02:30:00", 128)]
    df = spark.createDataFrame(rows, "s string, want long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select("want", days_before(parse_time("s"), "2025-07-16 00:00:00").alias("d")).collect()
            assert all(r["want"] == r["d"] for r in got), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_days_across_dst_gap(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = df.select(days_before(parse_time("s"), "2025-03-10 02:45:00").alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == 1
    assert df.select(F.lit(1)).count() == 1
