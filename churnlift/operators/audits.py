"""Data-quality profiles and audits behind the cleaning choices.

All are single aggregates or narrow filters: each table is scanned once,
partial aggregation runs before any shuffle, and results are small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.constants import DEFAULT_CUTOFF, HEALTH_TITLES
from churnlift.functions.timeparse import ntz_literal, parse_date, parse_time

# Date or time columns of each raw table, and how each is parsed.
TIME_COLUMNS = (
    ("churn_labels", "signup_date", "date"),
    ("claims", "diagnosis_date", "date"),
    ("web_visits", "timestamp", "time"),
    ("app_usage", "timestamp", "time"),
)


def url_host(url: str | Column = "url") -> Column:
    """The url text between the first '://' and the next '/'; null without '://'."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.contains("://"), F.regexp_extract(u, "://([^/]*)", 1))


def _as_text(c: Column, dtype: str) -> Column:
    return c.cast("string") if dtype != "string" else c


def column_profile(df: DataFrame, table: str, extra: dict[str, Column] | None = None,
                   exact: bool = True, lg_k: int = 14) -> DataFrame:
    """One row per column of ``df`` (plus ``extra`` derived columns): rows,
    nulls, distinct non-null values and, when ``exact``, the smallest and
    largest value as text (numbers compared as numbers, text by code point).

    With ``exact=False`` distinct counts are HyperLogLog sketch estimates
    (``2^lg_k`` buckets; about 0.8% relative standard error at 14) and no
    range is computed: one pass, a fixed-size binary sketch per column and
    partition, no shuffle of values, cheap enough for every delivery.
    """
    src = df
    if extra:
        src = src.withColumns(extra)
    cols = [(c, t) for c, t in src.dtypes]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if exact:
            aggs += [_as_text(F.min(col), t).alias(f"_lo{i}"), _as_text(F.max(col), t).alias(f"_hi{i}")]
        else:
            # The sketch passes over empty text, so every text gets a character in front.
            value = F.concat(F.lit("="), col) if t == "string" else col
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(f"_d{i}"))
    wide = src.agg(*aggs)
    if exact:
        wide = wide.crossJoin(_distinct_values(src))
    fields = []
    for i, (c, _) in enumerate(cols):
        distinct = F.coalesce(F.try_element_at("_distinct", F.lit(i)), F.lit(0)) if exact else F.col(f"_d{i}")
        parts = [F.lit(table).alias("table"), F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"),
                 distinct.cast("bigint").alias("distinct" if exact else "approx_distinct")]
        if exact:
            parts += [F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value")]
        fields.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*fields)))


def _distinct_values(src: DataFrame) -> DataFrame:
    """One row, ``_distinct``: the number of distinct non-null values by column position.

    Each value moves by itself, once per task that holds it, and long texts as their SHA-256
    digest, so that neither wide rows nor descriptions are shuffled.
    """
    def key(name: str) -> Column:
        value = F.col(f"`{name}`")
        text = value.cast("string")
        # Shorter than a digest, so no text can be mistaken for one.
        return F.when(F.octet_length(text) < 32, F.encode(text, "UTF-8")).otherwise(F.unhex(F.sha2(text, 256)))

    values = src.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_column"), key(c).alias("_value")) for i, c in enumerate(src.columns)])))
    counts = values.where(F.col("_value").isNotNull()).distinct().groupBy("_column").agg(F.count("*").alias("_values"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("_column", "_values"))).alias("_distinct"))


def title_profile(web_raw: DataFrame, titles: tuple[str, ...] = HEALTH_TITLES) -> DataFrame:
    """Per exact title text (null as its own row): visits, distinct members,
    and whether the allowlist keeps it."""
    return web_raw.groupBy("title").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("member_id").alias("members"),
    ).select(
        "title", "visits", "members",
        F.coalesce(F.col("title").isin(*titles), F.lit(False)).alias("kept"),
    )


def duplicate_member_audit(labels_raw: DataFrame) -> DataFrame:
    """Members delivered in two or more raw label rows, with how many distinct
    ``(signup_date, churn, outreach)`` versions they carry.

    Grouping first by the full row collapses exact repeats on the map side,
    so a member with many copies never lands whole on one reducer.
    """
    versions = labels_raw.groupBy("member_id", "signup_date", "churn", "outreach").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_member = versions.groupBy("member_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_member.where(F.col("rows") >= 2).select(
        "member_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def orphan_events(events: DataFrame, labels: DataFrame, table: str) -> DataFrame:
    """Clean events whose member has no clean label row: rows and members.

    Events are first counted per member (partial aggregation absorbs a hot
    member), so the anti join sees one row per member on each side.
    """
    per_member = events.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    known = labels.select("member_id").distinct()
    orphans = per_member.join(known, "member_id", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_members"),
    ).select(F.lit(table).alias("table"), "orphan_rows", "orphan_members")


def post_cutoff(events: DataFrame, time_col: str, table: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean events at or after the cutoff: rows, distinct members, latest time."""
    late = events.where(F.col(time_col) >= ntz_literal(cutoff))
    return late.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("member_id").alias("members"),
        F.max(time_col).alias("last_time"),
    ).select(F.lit(table).alias("table"), "rows", "members", "last_time")


def unparseable_times(raw: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    """Rows whose date or time text is present but not valid (empty text
    included), with the text exactly as stored."""
    parse = parse_date if kind == "date" else parse_time
    return raw.where(F.col(column).isNotNull() & parse(column).isNull()).select(
        F.lit(table).alias("source"), F.col("member_id"), F.col(column).alias("raw_value")
    )


def label_domain_violations(labels_raw: DataFrame) -> DataFrame:
    """Raw label rows whose churn or outreach is present but not 0 or 1."""
    bad = (F.col("churn").isNotNull() & ~F.col("churn").isin(0, 1)) | (
        F.col("outreach").isNotNull() & ~F.col("outreach").isin(0, 1)
    )
    return labels_raw.where(bad).select("member_id", "churn", "outreach")
