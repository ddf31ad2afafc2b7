"""Incremental refresh of per-member event aggregates.

Count, earliest and latest time per member and source combine exactly across
deliveries (sum, min, max), so a new delivery is cleaned, reduced to one row
per member and source, and merged into the stored aggregates with one more
aggregate; earlier deliveries are never read again. The feature matrix is
then a join of the labels with the merged aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF, MISSING_AGE
from churnlift.functions.timeparse import days_before
from churnlift.operators import cleaning, features

EVENT_SOURCES = (("claims", "dx", "diagnosis_date"), ("web_visits", "wv", "timestamp"),
                 ("app_usage", "au", "timestamp"))


def delivery_aggregates(raw: dict[str, DataFrame]) -> DataFrame:
    """Clean a delivery of raw event tables and reduce it to
    ``(member_id, source, n, first, last)``. Tables absent from ``raw`` add nothing."""
    parts = []
    for table, prefix, ts in EVENT_SOURCES:
        if table not in raw:
            continue
        ev = cleaning.clean_table(raw[table], table)
        parts.append(ev.groupBy("member_id").agg(
            F.count(F.lit(1)).alias("n"), F.min(ts).alias("first"), F.max(ts).alias("last"))
            .select("member_id", F.lit(prefix).alias("source"), "n", "first", "last"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def merge_aggregates(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Combine stored aggregates with a delivery's: counts add, the earliest
    and latest times are the min and max of both."""
    return stored.unionByName(delivery).groupBy("member_id", "source").agg(
        F.sum("n").cast("bigint").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))


def store_aggregates(aggs: DataFrame, path: str) -> DataFrame:
    """Write aggregates to ``path`` and return the stored table."""
    aggs.write.mode("errorifexists").parquet(path)
    return aggs.sparkSession.read.parquet(path)


def refresh(spark: SparkSession, stored_path: str, delivery_raw: dict[str, DataFrame], new_path: str) -> DataFrame:
    """Merge a new delivery into the aggregates stored at ``stored_path`` and
    store the result at ``new_path`` (a new version; the old one stays)."""
    stored = spark.read.parquet(stored_path)
    return store_aggregates(merge_aggregates(stored, delivery_aggregates(delivery_raw)), new_path)


def matrix_from_aggregates(labels: DataFrame, aggs: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                           age_fill: float = MISSING_AGE) -> DataFrame:
    """The filled feature matrix from clean labels and per-member aggregates."""
    cols = []
    for _, p, _ in EVENT_SOURCES:
        hit = F.col("source") == p
        cols += [F.sum(F.when(hit, F.col("n"))).alias(f"{p}_count"),
                 F.min(F.when(hit, F.col("first"))).alias(f"_{p}_lo"),
                 F.max(F.when(hit, F.col("last"))).alias(f"_{p}_hi")]
    wide = aggs.groupBy("member_id").agg(*cols)
    out = ["member_id"]
    for _, p, _ in EVENT_SOURCES:
        out += [F.col(f"{p}_count").cast("bigint").alias(f"{p}_count"),
                days_before(f"_{p}_lo", cutoff).alias(f"first_{p}_dt"),
                days_before(f"_{p}_hi", cutoff).alias(f"last_{p}_dt")]
    profile = wide.select(*out)
    matrix = features.signup_tenure(labels, cutoff).join(profile, "member_id", "left")
    matrix = matrix.select(*features.MATRIX_COLUMNS)
    counts = [f"{p}_count" for _, p, _ in EVENT_SOURCES]
    ages = [f"{k}_{p}_dt" for _, p, _ in EVENT_SOURCES for k in ("first", "last")]
    return features.fill_gaps(matrix, counts, ages, 0, age_fill)
