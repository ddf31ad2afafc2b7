"""Per-member count and recency features.

For each event source a member gets a count and the ages, in whole days
before the cutoff, of the first and the last event. The feature matrix puts
these beside each clean label row with the member's tenure.

Plan shape: the three cleaned event tables are unioned into one narrow
``(member_id, source, time)`` stream and reduced by a single hash aggregate
keyed by ``member_id``. Partial aggregation runs before the shuffle, so a hot
member (a shared demo account holding a tenth of all sessions) collapses to
one row per map task and never skews a reducer. The aggregate is then left
joined to the labels; it is already hash-partitioned on ``member_id``, so
only the labels are exchanged, and adaptive execution may turn the join into
a broadcast when the runtime size of a side is under the broadcast threshold.
Aggregating before joining is what keeps the join from multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlift.constants import DEFAULT_CUTOFF, MISSING_AGE
from churnlift.functions.timeparse import days_before

SOURCES = (("dx", "diagnosis_date"), ("wv", "timestamp"), ("au", "timestamp"))
FEATURE_COLUMNS = (
    "signup_date_dt",
    "dx_count", "first_dx_dt", "last_dx_dt",
    "wv_count", "first_wv_dt", "last_wv_dt",
    "au_count", "first_au_dt", "last_au_dt",
)
MATRIX_COLUMNS = ("member_id", "churn", "outreach") + FEATURE_COLUMNS


def event_spans(events: DataFrame, time_col: str, prefix: str, cutoff: str = DEFAULT_CUTOFF,
                keys: tuple[str, ...] = ("member_id",)) -> DataFrame:
    """Per key: ``{prefix}_count``, ``first_{prefix}_dt``, ``last_{prefix}_dt``.

    Counts every row, repeats included; ages are bigint days before ``cutoff``
    (zero or negative for events at or after it).
    """
    agg = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_count"),
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
    )
    return agg.select(
        *keys,
        f"{prefix}_count",
        days_before("_first", cutoff).alias(f"first_{prefix}_dt"),
        days_before("_last", cutoff).alias(f"last_{prefix}_dt"),
    )


def signup_tenure(labels: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Replace the signup date of clean label rows by its age, ``signup_date_dt``."""
    return labels.select(
        "member_id", "churn", "outreach",
        days_before("signup_date", cutoff).alias("signup_date_dt"),
    )


def member_event_profile(claims: DataFrame | None, web: DataFrame | None, app: DataFrame | None,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One row per member with any clean event: count, first and last age per
    source, null where the member has no event of that source.

    The given sources are unioned into one ``(member_id, source, time)`` stream
    and reduced by a single aggregate, one shuffle for all of them. A source
    passed as None is left out, and its columns are not produced.
    """
    frames = []
    present = []
    for i, ((p, time_col), df) in enumerate(zip(SOURCES, (claims, web, app))):
        if df is None:
            continue
        present.append((i, p))
        frames.append(df.select("member_id", F.lit(i).alias("_src"), F.col(time_col).alias("_t")))
    events = frames[0]
    for f in frames[1:]:
        events = events.unionByName(f)
    aggs = []
    for i, p in present:
        hit = F.col("_src") == i
        aggs += [
            F.count_if(hit).alias(f"{p}_count"),
            F.min(F.when(hit, F.col("_t"))).alias(f"_{p}_first"),
            F.max(F.when(hit, F.col("_t"))).alias(f"_{p}_last"),
        ]
    agg = events.groupBy("member_id").agg(*aggs)
    cols = ["member_id"]
    for _, p in present:
        cols += [
            F.when(F.col(f"{p}_count") > 0, F.col(f"{p}_count")).alias(f"{p}_count"),
            days_before(f"_{p}_first", cutoff).alias(f"first_{p}_dt"),
            days_before(f"_{p}_last", cutoff).alias(f"last_{p}_dt"),
        ]
    return agg.select(*cols)


def fill_gaps(matrix: DataFrame, count_cols: list[str], age_cols: list[str],
              count_fill: int = 0, age_fill: float = MISSING_AGE) -> DataFrame:
    """Counts missing become ``count_fill``; ages missing become ``age_fill``.

    Ages become DOUBLE, as the fill value is fractional by type.
    """
    cols = []
    for c in matrix.columns:
        if c in count_cols:
            cols.append(F.coalesce(F.col(c), F.lit(count_fill).cast("bigint")).alias(c))
        elif c in age_cols:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(float(age_fill))).alias(c))
        else:
            cols.append(F.col(c))
    return matrix.select(*cols)


def fill_all(df: DataFrame, value: float | int = 0) -> DataFrame:
    """Fill every null of every numeric column with ``value``; NaN stays."""
    numeric = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(value).cast(numeric[c])).alias(c) if c in numeric
                       else F.col(f"`{c}`") for c in df.columns])


def fill_matching(df: DataFrame, pattern: str, value: float | int) -> DataFrame:
    """Fill nulls in the columns whose names match the regular expression
    ``pattern`` (for example ``^dx_count_.*$``), in one projection."""
    import re

    rx = re.compile(pattern)
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(value)) for c in df.columns if rx.search(c)})


def feature_matrix(labels: DataFrame, claims: DataFrame, web: DataFrame, app: DataFrame,
                   cutoff: str = DEFAULT_CUTOFF, fill: bool = True,
                   age_fill: float = MISSING_AGE) -> DataFrame:
    """The member feature matrix from cleaned tables.

    One row per clean label row, repeats included, with ``member_id, churn,
    outreach, signup_date_dt`` and count/first/last for claims (dx), health web
    visits (wv) and app sessions (au). Events of unlabelled members vanish.
    With ``fill`` counts default to 0 and ages to ``age_fill`` (DOUBLE);
    without it gaps stay null and ages stay whole-day bigints.
    """
    base = signup_tenure(labels, cutoff)
    profile = member_event_profile(claims, web, app, cutoff)
    matrix = base.join(profile, "member_id", "left").select(*MATRIX_COLUMNS)
    if not fill:
        return matrix
    counts = [f"{p}_count" for p, _ in SOURCES]
    ages = [f"{k}_{p}_dt" for p, _ in SOURCES for k in ("first", "last")]
    return fill_gaps(matrix, counts, ages, 0, age_fill)


def with_split(matrix: DataFrame, split: DataFrame) -> DataFrame:
    """Attach each row's split; rows whose member has no split are left out.

    ``member_split`` holds one row per member, so this inner join never
    multiplies rows.
    """
    return matrix.join(split.select("member_id", "split"), "member_id", "inner").select(
        "split", *matrix.columns
    )


def claims_code_filter(claims: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Clean claims whose code equals one of ``codes`` exactly."""
    return claims.where(F.col("icd_code").isin(*codes))


def event_span_by_member_code(claims: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per member and exact diagnosis code: count, first and last age."""
    return event_spans(claims, "diagnosis_date", "dx", cutoff, keys=("member_id", "icd_code"))


def _column_safe(code: str) -> str:
    out = "".join(ch if ch.isalnum() else "_" for ch in code)
    return out or "_"


def code_column_names(codes: list[str]) -> dict[str, str]:
    """A distinct, select-safe column suffix for every code.

    Spark resolves column names without regard to case, so 'E11.9' and
    'e11.9' must not both become 'E11_9'; later ones get a numeric suffix.
    """
    names: dict[str, str] = {}
    used: set[str] = set()
    for code in codes:
        base = _column_safe(code)
        name, k = base, 1
        while name.lower() in used:
            k += 1
            name = f"{base}_{k}"
        used.add(name.lower())
        names[code] = name
    return names


def claims_by_code(claims: DataFrame, codes: list[str], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One row per member with a claim under any of ``codes``: ``by_code`` maps each code
    that the member has to its count, first and last age.

    A member has few of the codes, so this form is small to move and join; only
    :func:`code_columns` makes it wide.
    """
    spans = event_span_by_member_code(claims.where(F.col("icd_code").isin(*codes)), cutoff)
    entry = F.struct("icd_code", F.struct("dx_count", "first_dx_dt", "last_dx_dt"))
    return spans.groupBy("member_id").agg(F.map_from_entries(F.collect_list(entry)).alias("by_code"))


def code_columns(codes: list[str]) -> dict[str, Column]:
    """Three columns per code by name, read off ``by_code``; null where the member lacks the code."""
    names = code_column_names(list(codes))
    return {f"{part}_{names[code]}": F.try_element_at("by_code", F.lit(code))[part]
            for code in codes for part in ("dx_count", "first_dx_dt", "last_dx_dt")}


def claims_features_by_code(claims: DataFrame, codes: list[str], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-code claims features, long to wide: three columns per code in ``codes``,
    ``dx_count_<code>``, ``first_dx_dt_<code>``, ``last_dx_dt_<code>``, one row
    per member with a claim under any listed code; gaps are null.

    ``codes`` is an explicit, fixed list (for a model, the codes of the train
    split), so the output schema does not depend on the rows being scored.
    """
    return claims_by_code(claims, codes, cutoff).select(
        "member_id", *[value.alias(name) for name, value in code_columns(codes).items()])


def feature_matrix_per_code(labels: DataFrame, claims: DataFrame, web: DataFrame, app: DataFrame,
                            codes: list[str], cutoff: str = DEFAULT_CUTOFF,
                            count_fill: int = 0, age_fill: float = MISSING_AGE) -> DataFrame:
    """The feature matrix with per-code claims columns in place of pooled ones.

    Rows become wide only after the joins, which therefore move a member's own codes alone.
    """
    base = signup_tenure(labels, cutoff)
    profile = member_event_profile(None, web, app, cutoff)
    matrix = base.join(claims_by_code(claims, codes, cutoff), "member_id", "left").join(profile, "member_id", "left")
    per_code = code_columns(codes)
    other_cols = [c for c in profile.columns if c != "member_id"]
    wide = matrix.select("member_id", "churn", "outreach", "signup_date_dt",
                         *[value.alias(name) for name, value in per_code.items()], *other_cols)
    counts = [c for c in [*per_code, *other_cols] if "_count" in c]
    ages = [c for c in [*per_code, *other_cols] if "_count" not in c]
    return fill_gaps(wide, counts, ages, count_fill, age_fill)


def arm_balance(matrix: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature: non-null rows and mean of contacted (treated) and uncontacted
    (control) members, and their standardised mean difference.

    The difference is null where an arm has fewer than two values or neither
    arm varies. All features come from one aggregate over the matrix.
    """
    def arm(column: str, outreach: int) -> list[Column]:
        value = F.when(F.col("outreach") == outreach, F.col(column).cast("double"))
        return [F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var")]

    totals = matrix.agg(*[F.struct(*arm(c, a)).alias(f"{c}_{a}") for c in columns for a in (1, 0)])
    per_feature = totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}_1").alias("t"), F.col(f"{c}_0").alias("c")) for c in columns])))
    spread = F.sqrt((F.col("t.var") + F.col("c.var")) / 2)
    return per_feature.select(
        "feature", F.col("t.n").alias("treated_rows"), F.col("c.n").alias("control_rows"),
        F.col("t.mean").alias("treated_mean"), F.col("c.mean").alias("control_mean"),
        F.when(spread > 0, (F.col("t.mean") - F.col("c.mean")) / spread).alias("std_diff"))
