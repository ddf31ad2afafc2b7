"""Ranking, targeting and Qini jobs over a data set folder.

Before an uplift model exists, these jobs run on the tenure baseline score
(:func:`churnlift.functions.scores.tenure_baseline_score`): members in their
first year, newest first. The same operators take any score column, and the
model jobs in :mod:`churnlift.plans.model_jobs` feed them the X-learner's
treatment-effect score instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF, DEFAULT_TOP_N
from churnlift.functions.scores import tenure_baseline_score
from churnlift.operators import cleaning, ordering, uplift_metrics
from churnlift.session import default_buckets, fresh_path
from churnlift.sources.csv import read_csv_by_header, write_csv
from churnlift.sources.files import write_line
from churnlift.sources.tables import read_table


def baseline_scored(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                    with_split: bool = False) -> DataFrame:
    """Clean label rows with the tenure baseline ``score`` (and ``split``)."""
    labels = cleaning.clean_labels(read_table(spark, folder, "churn_labels"))
    scored = labels.select("member_id", "churn", "outreach",
                           tenure_baseline_score("signup_date", cutoff).alias("score"))
    if with_split:
        split = read_table(spark, folder, "member_split")
        scored = scored.join(split.select("member_id", "split"), "member_id", "inner")
    return scored


def ranked_list(scored: DataFrame, score_col: str = "score", partition_cols: tuple[str, ...] = (),
                n_buckets: int = 64) -> DataFrame:
    """``member_id, prioritization_score, rank``: rank 1..N by score
    descending, ties by ``member_id`` ascending."""
    ranked = ordering.rank_rows(scored, score_col, "member_id", True, partition_cols=partition_cols,
                                n_buckets=n_buckets)
    return ranked.select(*partition_cols, "member_id", F.col(score_col).alias("prioritization_score"), "rank")


def prioritization_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean label row ranked by priority score, with a unique rank."""
    return ranked_list(baseline_scored(spark, folder), n_buckets=default_buckets(spark))


def top_n_members(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` highest-priority rows of the ranked list (all rows when fewer)."""
    top = ordering.first_rows(baseline_scored(spark, folder), "score", "member_id", n)
    return top.select("member_id", F.col("score").alias("prioritization_score"), "rank")


def cumulative_arm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running member and retained counts per arm at each distinct score."""
    return uplift_metrics.cumulative_arm_counts(baseline_scored(spark, folder),
                                                n_buckets=default_buckets(spark))


def qini_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The Qini curve of the score, one point per distinct score plus the origin."""
    return uplift_metrics.qini_curve(baseline_scored(spark, folder), n_buckets=default_buckets(spark))


def qini_reference_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The random line and the perfect-ranking curve."""
    return uplift_metrics.qini_reference_curves(baseline_scored(spark, folder), n_buckets=default_buckets(spark))


def qini_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised Qini coefficient of the score over all members, with its areas."""
    res = uplift_metrics.qini_auc(baseline_scored(spark, folder), n_buckets=default_buckets(spark))
    return res.select("qini_auc", "area_model", "area_random", "area_perfect")


def approx_qini_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Qini coefficient over all members from a curve of at most 1000 points."""
    return uplift_metrics.approx_qini_auc(baseline_scored(spark, folder))


def train_test_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test Qini coefficients of one score, and their difference."""
    per_split = uplift_metrics.qini_auc(baseline_scored(spark, folder, with_split=True), "score", ("split",),
                                        n_buckets=default_buckets(spark))
    return gap_table(per_split)


def gap_table(per_split: DataFrame) -> DataFrame:
    """Per-split Qini rows plus a ``gap`` row: train minus test."""
    rows = per_split.select("split", "members", "qini_auc")
    gap = rows.groupBy().agg(
        (F.max(F.when(F.col("split") == "train", F.col("qini_auc")))
         - F.max(F.when(F.col("split") == "test", F.col("qini_auc")))).alias("qini_auc")
    ).select(F.lit("gap").alias("split"), F.lit(None).cast("bigint").alias("members"), "qini_auc")
    return rows.unionByName(gap)


def outreach_size(spark: SparkSession, folder: str) -> DataFrame:
    """How many members to contact: the curve point furthest above random."""
    return uplift_metrics.outreach_size(baseline_scored(spark, folder), n_buckets=default_buckets(spark))


def first_elbow_outreach_size(spark: SparkSession, folder: str) -> DataFrame:
    """Outreach size at the first elbow of the Qini curve."""
    return uplift_metrics.first_elbow(baseline_scored(spark, folder), n_buckets=default_buckets(spark))


def outreach_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked list cut at the Qini-chosen outreach size; tied scores are
    never split because the size is always a curve point."""
    scored = baseline_scored(spark, folder)
    size = uplift_metrics.outreach_size(scored, n_buckets=default_buckets(spark))
    ranked = ranked_list(scored, n_buckets=default_buckets(spark))
    cut = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(size.withColumn("_k", F.lit(0))), "_k")
    return cut.where(F.col("rank") <= F.col("outreach_size")).select("member_id", "prioritization_score", "rank")


def uplift_at_k(spark: SparkSession, folder: str, k: float = 0.3) -> DataFrame:
    """Treated minus control retention among the top ``k`` of the ranked list."""
    return uplift_metrics.uplift_at_k(baseline_scored(spark, folder), k, False, n_buckets=default_buckets(spark))


def uplift_at_k_by_group(spark: SparkSession, folder: str, k: float = 0.3) -> DataFrame:
    """Treated minus control retention, the top ``k`` of each arm ranked within it."""
    return uplift_metrics.uplift_at_k(baseline_scored(spark, folder), k, True, n_buckets=default_buckets(spark))


def approx_rank_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile bucket 1..100 of priority score for every row, from one
    quantile sketch instead of a global sort."""
    scored = baseline_scored(spark, folder)
    return ordering.percentile_buckets(scored, "score").select(
        "member_id", F.col("score").alias("prioritization_score"), "bucket")


def sort_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean app sessions numbered 1..N by member then time: the member
    timelines with explicit positions.

    The global sort cuts its ranges by member and time together, so a member
    holding a large share of all sessions spans many ranges. The sorted rows
    are written once; a row's position is its place in its range plus the rows
    of earlier ranges, of which there is one total each.
    """
    sessions = cleaning.clean_app_usage(read_table(spark, folder, "app_usage")).select("member_id", "timestamp")
    path = fresh_path(spark, "sorted_events")
    sessions.orderBy("member_id", "timestamp").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    # These row numbers hold the range in the upper bits and the place within it in the lower 33.
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_row", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(offsets), "_range").select(
        (F.col("_before") + place + 1).alias("position"), "member_id", "timestamp")


def arm_retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and arm: rows, retained rows and retention rate."""
    scored = baseline_scored(spark, folder, with_split=True)
    return scored.groupBy("split", "outreach").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("churn") == 0).alias("retained"),
    ).select("split", "outreach", "members", "retained",
             (F.col("retained") / F.col("members")).alias("retention_rate"))


def write_ranked_lists(ranked: DataFrame, out: str, splits: list[str]) -> dict[str, str]:
    """Write each split's ranked list as a headered CSV data set at
    ``<out>/<split>/top_n.csv``, in rank order, replacing earlier output."""
    paths = {}
    for s in splits:
        path = os.path.join(out, s, "top_n.csv")
        part = ranked.where(F.col("split") == s).select("member_id", "prioritization_score", "rank")
        write_csv(part.orderBy("rank"), path, mode="overwrite")
        paths[s] = path
    return paths


def read_ranked_lists(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read written ranked lists back, each with its split."""
    frames = [read_csv_by_header(spark, p, "member_id BIGINT, prioritization_score DOUBLE, rank BIGINT")
              .select(F.lit(s).alias("split"), "*") for s, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_names(split: DataFrame) -> list[str]:
    """The distinct split names (a handful), sorted."""
    return sorted(r["split"] for r in split.select("split").distinct().collect())


def ranked_csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each split's ranked outreach list to ``<out>/<split>/top_n.csv``
    and return what was written, read back. Without ``out`` the lists go to a
    new folder under the shared work folder."""
    out = out or fresh_path(spark, "ranked_lists")
    scored = baseline_scored(spark, folder, with_split=True)
    ranked = ranked_list(scored, partition_cols=("split",), n_buckets=default_buckets(spark))
    splits = split_names(read_table(spark, folder, "member_split"))
    return read_ranked_lists(spark, write_ranked_lists(ranked, out, splits))


def report_lines(per_split: DataFrame) -> DataFrame:
    """``split, line`` with ``line = 'AUUC Score: x.xxx'`` (``nan`` when null)."""
    line = F.when(F.col("qini_auc").isNull() | F.isnan("qini_auc"), F.lit("AUUC Score: nan")).otherwise(
        F.format_string("AUUC Score: %.3f", F.col("qini_auc")))
    return per_split.select("split", line.alias("line"))


def write_reports(lines: DataFrame, out: str) -> list[str]:
    """Write each split's one-line report (``split``, ``line``) as the file
    ``<out>/<split>/report.txt``; returns the splits written."""
    reports = lines.select("split", "line").collect()
    for r in reports:
        write_line(lines.sparkSession, os.path.join(out, r["split"], "report.txt"), r["line"])
    return sorted(r["split"] for r in reports)


def metric_report_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each split's Qini score as ``AUUC Score: x.xxx`` to
    ``<out>/<split>/report.txt`` and return the lines read back. Without
    ``out`` the reports go to a new folder under the shared work folder."""
    out = out or fresh_path(spark, "reports")
    per_split = uplift_metrics.qini_auc(baseline_scored(spark, folder, with_split=True), "score", ("split",),
                                        n_buckets=default_buckets(spark))
    splits = write_reports(report_lines(per_split), out)
    frames = [spark.read.text(os.path.join(out, s, "report.txt")).select(F.lit(s).alias("split"),
                                                                           F.col("value").alias("line"))
              for s in splits]
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return res
