"""Table cleaners.

Each raw table has one rule set. A row is checked in a fixed order and is
dropped at its first failure:

1. ``null``    -- a column the cleaner reads is null;
2. ``invalid`` -- date or time text that is not valid, a label outside
   {0, 1}, or a page title not exactly on the allowlist;
3. ``early``   -- an event before the observation window, when one is given;
4. ``late``    -- an event after the observation window, when one is given.

The same reason expression drives both the cleaned tables and the drop
counts, so the audit always explains exactly what the cleaner removed.
Cleaners only select, filter and parse: they are narrow, fused into the scan
stage, and let Parquet prune every column they do not read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.constants import HEALTH_TITLES
from churnlift.functions.timeparse import ntz_literal, parse_date, parse_time

REASON = "_drop_reason"
REASONS = ("null", "invalid", "early", "late")


@dataclass(frozen=True)
class Window:
    """Inclusive observation window on event times; either end may be open."""

    start: str | None = None
    end: str | None = None


@dataclass(frozen=True)
class TableRules:
    """How one raw table is cleaned."""

    name: str
    read_columns: tuple[str, ...]
    time_column: str | None
    time_kind: str | None
    output: tuple[tuple[str, str], ...]
    windowed: bool = True


LABEL_RULES = TableRules(
    "churn_labels",
    ("member_id", "signup_date", "churn", "outreach"),
    "signup_date",
    "date",
    (("member_id", "member_id"), ("signup_date", "signup_date"), ("churn", "churn"), ("outreach", "outreach")),
    windowed=False,
)
CLAIMS_RULES = TableRules(
    "claims",
    ("member_id", "icd_code", "diagnosis_date"),
    "diagnosis_date",
    "date",
    (("member_id", "member_id"), ("icd_code", "icd_code"), ("diagnosis_date", "diagnosis_date")),
)
WEB_RULES = TableRules(
    "web_visits",
    ("member_id", "title", "timestamp"),
    "timestamp",
    "time",
    (("member_id", "member_id"), ("timestamp", "timestamp"), ("title", "title")),
)
APP_RULES = TableRules(
    "app_usage",
    ("member_id", "timestamp"),
    "timestamp",
    "time",
    (("member_id", "member_id"), ("timestamp", "timestamp")),
)
RULES = {r.name: r for r in (LABEL_RULES, CLAIMS_RULES, WEB_RULES, APP_RULES)}

_PARSED = "_parsed_time"


def _invalid_value(rules: TableRules, titles: tuple[str, ...]) -> Column:
    parsed_bad = F.col(_PARSED).isNull()
    if rules.name == "churn_labels":
        return parsed_bad | ~F.col("churn").isin(0, 1) | ~F.col("outreach").isin(0, 1)
    if rules.name == "web_visits":
        return ~F.col("title").isin(*titles) | parsed_bad
    return parsed_bad


def with_drop_reason(
    raw: DataFrame,
    rules: TableRules,
    window: Window | None = None,
    titles: tuple[str, ...] = HEALTH_TITLES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Project the columns the cleaner reads (and ``carry``), parse the time
    column into ``_parsed_time`` and add ``_drop_reason`` (null for kept rows)."""
    df = raw.select(*rules.read_columns, *carry)
    parse = parse_date if rules.time_kind == "date" else parse_time
    df = df.withColumn(_PARSED, parse(rules.time_column))
    any_null = None
    for c in rules.read_columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    reason = F.when(any_null, F.lit("null")).when(_invalid_value(rules, titles), F.lit("invalid"))
    if window is not None and rules.windowed:
        if window.start is not None:
            reason = reason.when(F.col(_PARSED) < ntz_literal(window.start), F.lit("early"))
        if window.end is not None:
            reason = reason.when(F.col(_PARSED) > ntz_literal(window.end), F.lit("late"))
    return df.withColumn(REASON, reason)


def _typed_output(df: DataFrame, rules: TableRules) -> DataFrame:
    cols = []
    for out_name, src in rules.output:
        if src == rules.time_column:
            cols.append(F.col(_PARSED).alias(out_name))
        else:
            cols.append(F.col(src).alias(out_name))
    return df.select(*cols)


def clean(
    raw: DataFrame,
    rules: TableRules,
    window: Window | None = None,
    titles: tuple[str, ...] = HEALTH_TITLES,
) -> DataFrame:
    """Rows that pass every check, with the time column typed. Repeated rows
    stay: a session or claim sent twice counts twice downstream."""
    marked = with_drop_reason(raw, rules, window, titles)
    kept = marked.where(F.col(REASON).isNull())
    # Simple predicates implied by the reason check; unlike it, they reach the
    # Parquet reader, which skips row groups that cannot hold a kept row.
    for c in rules.read_columns:
        kept = kept.where(F.col(c).isNotNull())
    if rules.name == "web_visits":
        kept = kept.where(F.col("title").isin(*titles))
    return _typed_output(kept, rules)


def clean_labels(raw: DataFrame) -> DataFrame:
    """Member labels: ``member_id, signup_date (midnight, zone-less), churn, outreach``.

    No window applies and nothing is deduplicated: repeated and conflicting
    rows of one member all stay.
    """
    return clean(raw, LABEL_RULES)


def clean_claims(raw: DataFrame, window: Window | None = None) -> DataFrame:
    """Claims: ``member_id, icd_code (exact text), diagnosis_date (midnight)``."""
    return clean(raw, CLAIMS_RULES, window)


def clean_web_visits(
    raw: DataFrame, window: Window | None = None, titles: tuple[str, ...] = HEALTH_TITLES
) -> DataFrame:
    """Health web visits: ``member_id, timestamp, title``; only exactly
    allowlisted titles are kept, and url and description are never read."""
    return clean(raw, WEB_RULES, window, titles)


def clean_app_usage(raw: DataFrame, window: Window | None = None) -> DataFrame:
    """App sessions: ``member_id, timestamp``; ``event_type`` is never read."""
    return clean(raw, APP_RULES, window)


def clean_table(raw: DataFrame, name: str, window: Window | None = None,
                titles: tuple[str, ...] = HEALTH_TITLES) -> DataFrame:
    """Apply the cleaner registered for table ``name``."""
    return clean(raw, RULES[name], window, titles)


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (all columns by default).

    Unlike ``na.drop`` it keeps NaN values, which are not missing values.
    """
    keep = F.lit(True)
    for c in columns or df.columns:
        keep = keep & F.col(f"`{c}`").isNotNull()
    return df.where(keep)


def sort_sessions(sessions: DataFrame) -> DataFrame:
    """Order cleaned sessions by member, then time (a range-partitioned sort)."""
    return sessions.orderBy("member_id", "timestamp")


def drop_counts(
    raw: DataFrame,
    rules: TableRules,
    window: Window | None = None,
    titles: tuple[str, ...] = HEALTH_TITLES,
) -> DataFrame:
    """One row for the table: rows read, drops per reason, rows kept.

    A single aggregate of mutually exclusive conditional counts, computed with
    map-side partial aggregation; it never sorts or shuffles rows.
    """
    marked = with_drop_reason(raw, rules, window, titles)
    r = F.col(REASON)
    return marked.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(r == "null").alias("dropped_null"),
        F.count_if(r == "invalid").alias("dropped_invalid"),
        F.count_if(r == "early").alias("dropped_early"),
        F.count_if(r == "late").alias("dropped_late"),
        F.count_if(r.isNull()).alias("rows_kept"),
    ).select(F.lit(rules.name).alias("table"), "*")


def code_spelling_key(code: str | Column) -> Column:
    """What all spellings of a diagnosis code share: no dots, no white space, capitals."""
    bare = F.regexp_replace(code, r"[.\p{IsWhite_Space}]", "")
    return F.translate(bare, string.ascii_lowercase, string.ascii_uppercase)


def repair_codes(claims: DataFrame) -> DataFrame:
    """Cleaned claims with ``icd_code`` in the spelling that most claims use and the
    delivered one as ``raw_code``. Of equally common spellings the first in
    code-point order wins; codes of only dots and white space stay as they are.

    Claims are first counted per spelling, so the choice handles one row for each.
    """
    counts = claims.groupBy("icd_code").agg(F.count("*").alias("n")).withColumn("spelling_key", code_spelling_key("icd_code"))
    best = counts.where("spelling_key != ''").groupBy("spelling_key").agg(
        F.min_by("icd_code", F.struct(-F.col("n"), "icd_code")).alias("repaired"))
    spellings = counts.join(best, "spelling_key", "left").select(
        F.col("icd_code").alias("raw_code"), F.coalesce("repaired", "icd_code").alias("icd_code"))
    return claims.withColumnRenamed("icd_code", "raw_code").join(spellings, "raw_code").select(
        "member_id", "raw_code", "icd_code", "diagnosis_date")
