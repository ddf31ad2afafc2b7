"""Feature jobs over a data set folder.

Each job takes a session and the folder holding the raw tables and returns
a DataFrame; jobs that persist a table take an output path, or write under
the session's shared work folder when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import BRIEF_CODES, DEFAULT_CUTOFF
from churnlift.functions.timeparse import ntz_literal
from churnlift.operators import cleaning, decayed_counts, feature_history, features
from churnlift.plans.datasets import load_dataset
from churnlift.session import fresh_path
from churnlift.sources.tables import read_table

# The year that the feature history looks at, and its monthly cutoffs.
HISTORY_START, HISTORY_END = "2024-07-16 00:00:00", "2025-07-15 23:59:59"
MONTHLY_CUTOFFS = [f"{year}-{month:02d}-16 00:00:00" for year, months in ((2024, range(8, 13)), (2025, range(1, 8))) for month in months]


def _write_and_reread(spark: SparkSession, df: DataFrame, out: str | None, kind: str,
                      partition_by: list[str] | None = None) -> DataFrame:
    path = out or fresh_path(spark, kind)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def claims_features(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per member with a clean claim: ``dx_count``, ``first_dx_dt``, ``last_dx_dt``."""
    claims = cleaning.clean_claims(read_table(spark, folder, "claims"))
    return features.event_spans(claims, "diagnosis_date", "dx", cutoff)


def web_visit_features(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per member with a clean health web visit: ``wv_count``, ``first_wv_dt``, ``last_wv_dt``."""
    web = cleaning.clean_web_visits(read_table(spark, folder, "web_visits"))
    return features.event_spans(web, "timestamp", "wv", cutoff)


def app_usage_features(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per member with a clean app session: ``au_count``, ``first_au_dt``, ``last_au_dt``."""
    app = cleaning.clean_app_usage(read_table(spark, folder, "app_usage"))
    return features.event_spans(app, "timestamp", "au", cutoff)


def signup_tenure(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean label rows with the signup date replaced by its age in days."""
    labels = cleaning.clean_labels(read_table(spark, folder, "churn_labels"))
    return features.signup_tenure(labels, cutoff)


def member_feature_matrix(spark: SparkSession, folder: str, out: str | None = None,
                          cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build and write the member feature matrix; returns the written table.

    All four tables are checked before any work starts.
    """
    ds = load_dataset(spark, folder)
    matrix = features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app, cutoff)
    return _write_and_reread(spark, matrix, out, "member_feature_matrix")


def feature_matrix_unfilled(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feature matrix with gaps left null and ages as whole-day integers."""
    ds = load_dataset(spark, folder)
    return features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app, cutoff, fill=False)


def feature_matrix_brief_codes(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                               codes: tuple[str, ...] = BRIEF_CODES) -> DataFrame:
    """The feature matrix whose claims columns count only the brief's codes."""
    ds = load_dataset(spark, folder)
    claims = features.claims_code_filter(ds.claims, codes)
    return features.feature_matrix(ds.labels, claims, ds.web, ds.app, cutoff)


def split_feature_matrices(spark: SparkSession, folder: str, out: str | None = None,
                           cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feature matrix of each split, written as one table per split
    (``<out>/split=<name>``); members without a split are left out."""
    ds = load_dataset(spark, folder, with_split=True)
    matrix = features.with_split(features.feature_matrix(ds.labels, ds.claims, ds.web, ds.app, cutoff), ds.split)
    written = _write_and_reread(spark, matrix, out, "split_feature_matrices", partition_by=["split"])
    return written.select("split", *features.MATRIX_COLUMNS)


def train_codes(claims: DataFrame, split: DataFrame, train_name: str = "train") -> list[str]:
    """The distinct diagnosis codes of train members, sorted: the columns of
    the per-code pivot."""
    codes = (
        claims.join(split.where(F.col("split") == train_name).select("member_id"), "member_id", "left_semi")
        .select("icd_code").distinct()
    )
    return sorted(r["icd_code"] for r in codes.collect())


def claims_features_by_code(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-code claims columns, one row per member, with the code list fixed on train."""
    claims = cleaning.clean_claims(read_table(spark, folder, "claims"))
    split = read_table(spark, folder, "member_split")
    return features.claims_features_by_code(claims, train_codes(claims, split), cutoff)


def feature_matrix_per_code(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feature matrix with per-code claims columns (codes fixed on train)."""
    ds = load_dataset(spark, folder, with_split=True)
    codes = train_codes(ds.claims, ds.split)
    return features.feature_matrix_per_code(ds.labels, ds.claims, ds.web, ds.app, codes, cutoff)


def event_span_by_member_code(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per member and exact code: count, first and last age."""
    claims = cleaning.clean_claims(read_table(spark, folder, "claims"))
    return features.event_span_by_member_code(claims, cutoff)


def claims_code_filter(spark: SparkSession, folder: str, codes: tuple[str, ...] = BRIEF_CODES) -> DataFrame:
    """Clean claims coded exactly as one of the brief's codes."""
    claims = cleaning.clean_claims(read_table(spark, folder, "claims"))
    return features.claims_code_filter(claims, codes)


def outreach_balance_audit(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far every feature differs between contacted and uncontacted members;
    uplift scores mislead where the arms differ from the start."""
    return features.arm_balance(feature_matrix_unfilled(spark, folder, cutoff))


def claims_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Clean claims with differently spelled diagnosis codes brought to one spelling."""
    return cleaning.repair_codes(cleaning.clean_claims(read_table(spark, folder, "claims")))


def feature_history_by_cutoff(spark: SparkSession, folder: str, since: str = HISTORY_START,
                              cutoffs: list[str] | None = None) -> DataFrame:
    """Every member's features as they stood at each of twelve monthly cutoffs, to train
    and back-test on more than one date without looking ahead."""
    ds = load_dataset(spark, folder)
    return feature_history.feature_history(ds.labels, ds.claims, ds.web, ds.app, since, cutoffs or MONTHLY_CUTOFFS)


def app_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the longest run of days with app use, the longest pause and the
    current silence: members fall quiet before they leave."""
    window = cleaning.Window(HISTORY_START, HISTORY_END)
    sessions = cleaning.clean_table(read_table(spark, folder, "app_usage"), "app_usage", window)
    return feature_history.activity_streaks(sessions, HISTORY_END[:10])


def decayed_event_counts(spark: SparkSession, folder: str, earlier: str | None = None, out: str | None = None,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per labelled member, how many claims, web visits and app sessions there were, each
    counting half as much after every 30 days: recent activity says more than old activity.

    The sums behind the counts are stored under ``out``. With the ``earlier`` sums of past
    deliveries, ``folder`` need only hold the events that are new since.
    """
    ds = load_dataset(spark, folder)
    events = {prefix: (df.where(F.col(time) < ntz_literal(cutoff)), time)
              for (prefix, time), df in zip(features.SOURCES, (ds.claims, ds.web, ds.app), strict=True)}
    sums = decayed_counts.weight_sums(events)
    if earlier is not None:
        sums = decayed_counts.merge_sums(spark.read.parquet(earlier), sums)
    counts = decayed_counts.decayed_counts(_write_and_reread(spark, sums, out, "decayed_sums"), list(events), cutoff[:10])
    return ds.labels.select("member_id").distinct().join(counts, "member_id", "left").fillna(0.0)
