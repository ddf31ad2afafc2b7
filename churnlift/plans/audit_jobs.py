"""Ingestion, cleaning and audit jobs over a data set folder."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF, HEALTH_TITLES, SPLIT_TABLE
from churnlift.operators import audits, cleaning
from churnlift.operators.cleaning import Window
from churnlift.plans.datasets import load_dataset, load_report, warn_dropped
from churnlift.session import fresh_path
from churnlift.sources.csv import column_types, read_csv_strings
from churnlift.sources.tables import find_tables, read_table, table_path

log = logging.getLogger(__name__)

PROFILED_TABLES = ("churn_labels", "member_split", "claims", "web_visits", "app_usage")
EVENT_TABLES = (("claims", "diagnosis_date"), ("web_visits", "timestamp"), ("app_usage", "timestamp"))
AUDIT_WINDOW = Window("2025-01-01 00:00:00", "2025-06-30 23:59:59")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values and range of every raw column, plus the
    distinct web sites (``url_host``)."""
    parts = []
    for name in PROFILED_TABLES:
        raw = read_table(spark, folder, name)
        extra = {"url_host": audits.url_host("url")} if name == "web_visits" else None
        parts.append(audits.column_profile(raw, name, extra))
    return _union(parts)


def approx_source_profile(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Rows, nulls and estimated distinct values of every raw column, in one
    pass per table."""
    parts = [audits.column_profile(read_table(spark, folder, n), n, exact=False, lg_k=lg_k)
             for n in PROFILED_TABLES]
    return _union(parts)


def title_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and members per exact raw page title, and whether it is kept."""
    return audits.title_profile(read_table(spark, folder, "web_visits"))


def duplicate_member_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Members delivered more than once in the raw label table."""
    return audits.duplicate_member_audit(read_table(spark, folder, "churn_labels"))


def orphan_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events that the feature joins lose because their member has no clean label row."""
    ds = load_dataset(spark, folder)
    return _union([audits.orphan_events(ds.clean[t], ds.labels, t) for t, _ in EVENT_TABLES])


def post_cutoff_events(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean events at or after the cutoff, per event table."""
    parts = []
    for t, time_col in EVENT_TABLES:
        events = cleaning.clean_table(read_table(spark, folder, t), t)
        parts.append(audits.post_cutoff(events, time_col, t, cutoff))
    return _union(parts)


def dropped_row_audit(spark: SparkSession, folder: str, window: Window = AUDIT_WINDOW,
                      titles: tuple[str, ...] = HEALTH_TITLES) -> DataFrame:
    """Per table: rows read, rows dropped for nulls, invalid values, before and
    after the observation window, and rows kept."""
    parts = [cleaning.drop_counts(read_table(spark, folder, name), rules, window, titles)
             for name, rules in cleaning.RULES.items()]
    return _union(parts)


def unparseable_time_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set aside every row whose date or time text is present but invalid;
    the quarantine is written as a table and returned as written."""
    parts = [audits.unparseable_times(read_table(spark, folder, t), t, c, k) for t, c, k in audits.TIME_COLUMNS]
    path = out or fresh_path(spark, "time_quarantine")
    _union(parts).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def label_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw label rows whose churn or outreach is present but not 0 or 1."""
    return audits.label_domain_violations(read_table(spark, folder, "churn_labels"))


def folder_load(spark: SparkSession, folder: str, extra_tables: tuple[str, ...] = (),
                window: Window | None = None) -> DataFrame:
    """Load a data set (refusing one without the four required tables), clean
    each table, warn per table about dropped rows and report rows read and kept.

    The report is one small aggregate per table; the cleaned tables themselves
    stay lazy, ready for later jobs through :func:`load_dataset`.
    """
    ds = load_dataset(spark, folder, window=window, extra_tables=(SPLIT_TABLE, *extra_tables))
    report = load_report(ds, window)
    warn_dropped(report.collect())
    return report


def _log_drops(spark: SparkSession, folder: str, table: str) -> None:
    """Log the rows the table's cleaner drops, by reason (one small aggregate)."""
    r = cleaning.drop_counts(read_table(spark, folder, table), cleaning.RULES[table]).first()
    reasons = {k: r[f"dropped_{k}"] for k in cleaning.REASONS if r[f"dropped_{k}"]}
    if reasons:
        log.warning("%s: %d of %d rows dropped while cleaning %s", table, sum(reasons.values()),
                    r["rows_read"], reasons)


def ingest_churn_labels(spark: SparkSession, folder: str, report_drops: bool = True) -> DataFrame:
    """Clean label rows: no nulls, a valid signup date, labels in {0, 1};
    logs the rows dropped, by reason."""
    if report_drops:
        _log_drops(spark, folder, "churn_labels")
    return cleaning.clean_labels(read_table(spark, folder, "churn_labels"))


def ingest_claims(spark: SparkSession, folder: str, report_drops: bool = True) -> DataFrame:
    """Clean claims with a typed diagnosis date; logs the rows dropped, by reason."""
    if report_drops:
        _log_drops(spark, folder, "claims")
    return cleaning.clean_claims(read_table(spark, folder, "claims"))


def ingest_web_visits(spark: SparkSession, folder: str, report_drops: bool = True) -> DataFrame:
    """Clean health web visits with a typed time; logs the rows dropped, by reason."""
    if report_drops:
        _log_drops(spark, folder, "web_visits")
    return cleaning.clean_web_visits(read_table(spark, folder, "web_visits"))


def ingest_app_usage(spark: SparkSession, folder: str, report_drops: bool = True) -> DataFrame:
    """Clean app sessions, ordered by member then time; logs the rows dropped, by reason."""
    if report_drops:
        _log_drops(spark, folder, "app_usage")
    return cleaning.sort_sessions(cleaning.clean_app_usage(read_table(spark, folder, "app_usage")))


def ingest_drop_counts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows a cleaner drops from one table, by reason."""
    return cleaning.drop_counts(read_table(spark, folder, table), cleaning.RULES[table])


def time_window_filter(spark: SparkSession, folder: str, window: Window = AUDIT_WINDOW) -> DataFrame:
    """All clean events inside an inclusive window, as one ``(source,
    member_id, event_time)`` table."""
    parts = []
    for t, time_col in EVENT_TABLES:
        events = cleaning.clean_table(read_table(spark, folder, t), t, window)
        parts.append(events.select(F.lit(t).alias("source"), "member_id", F.col(time_col).alias("event_time")))
    return _union(parts)


def csv_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the CSV files in ``folder`` that no cleaner knows, with the type its
    values have, its rows and its nulls. Such files are loaded as they are, with a warning."""
    found = []
    for name in find_tables(spark, folder, "csv"):
        if name in cleaning.RULES:
            continue
        log.warning("%s: table %s has no cleaning rules and loads as it is", folder, name)
        types = column_types(read_csv_strings(spark, table_path(folder, name, "csv")))
        found += [(name, column, i, kind.upper(), rows, nulls) for i, (column, kind, rows, nulls) in enumerate(types, 1)]
    return spark.createDataFrame(found, "table string, column string, position int, type string, rows bigint, nulls bigint")
