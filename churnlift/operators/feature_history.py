"""Member features as they stood at several cutoffs, and how steadily members use the app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.constants import MISSING_AGE
from churnlift.functions.timeparse import days_before, ntz_literal
from churnlift.operators.features import FEATURE_COLUMNS, SOURCES


def feature_history(labels: DataFrame, claims: DataFrame, web: DataFrame, app: DataFrame, since: str, cutoffs: list[str]) -> DataFrame:
    """One row per cutoff and member signed up before it, with the features that the
    events from ``since`` up to that cutoff give.

    Events are totalled once, by member and period between two cutoffs. A member's few
    totals then serve all cutoffs, so more cutoffs cost no further pass over events, and
    a member with very many events is reduced before anything moves. Repeated label rows
    are one member, whose earliest signup counts.
    """
    cutoffs = sorted(cutoffs)
    frames = [df.select("member_id", F.lit(i).alias("source"), F.col(time).alias("time"))
              for i, ((_, time), df) in enumerate(zip(SOURCES, (claims, web, app), strict=True))]
    events = frames[0].unionByName(frames[1]).unionByName(frames[2]).where(
        (F.col("time") >= ntz_literal(since)) & (F.col("time") < ntz_literal(cutoffs[-1])))
    period = F.lit(len(cutoffs) - 1)
    for i in reversed(range(len(cutoffs) - 1)):
        period = F.when(F.col("time") < ntz_literal(cutoffs[i]), i).otherwise(period)
    own = {prefix: F.when(F.col("source") == i, F.col("time")) for i, (prefix, _) in enumerate(SOURCES)}
    totals = events.groupBy("member_id", period.alias("period")).agg(*[
        total for prefix, time in own.items()
        for total in (F.count(time).alias(f"{prefix}_n"), F.min(time).alias(f"{prefix}_first"), F.max(time).alias(f"{prefix}_last"))])
    periods = totals.groupBy("member_id").agg(F.collect_list(F.struct(*totals.columns[1:])).alias("periods"))
    members = labels.groupBy("member_id").agg(F.min("signup_date").alias("signup_date"))
    dates = F.array(*[F.struct(F.lit(i).alias("number"), ntz_literal(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    rows = members.join(periods, "member_id", "left").select("member_id", "signup_date", "periods", F.inline(dates)).where(
        F.col("signup_date") < F.col("cutoff"))
    rows = rows.withColumn("seen", F.filter("periods", lambda p: p["period"] <= F.col("number")))

    def of_all(name: str) -> Column:
        return F.transform("seen", lambda p: p[name])

    columns = [days_before("signup_date", F.col("cutoff")).alias("signup_date_dt")]
    for prefix, _ in SOURCES:
        count = F.aggregate(of_all(f"{prefix}_n"), F.lit(0).cast("bigint"), lambda total, n: total + n)
        columns.append(F.coalesce(count, F.lit(0).cast("bigint")).alias(f"{prefix}_count"))
        for name, time in (("first", F.array_min(of_all(f"{prefix}_first"))), ("last", F.array_max(of_all(f"{prefix}_last")))):
            columns.append(F.coalesce(days_before(time, F.col("cutoff")).cast("double"), F.lit(MISSING_AGE)).alias(f"{name}_{prefix}_dt"))
    return rows.select("cutoff", "member_id", *columns).select("cutoff", "member_id", *FEATURE_COLUMNS)


def activity_streaks(sessions: DataFrame, last_day: str) -> DataFrame:
    """Per member with a session: ``sessions``, ``active_days``, the ``longest_streak`` of
    days in a row with a session, the ``longest_pause`` between two such days, and
    ``quiet_days``, those after the last one up to ``last_day``.

    Each member's days are kept as bits of a few 64-day numbers, so that what a task holds
    grows with its members and not with their days, and nothing needs sorting.
    """
    day = F.datediff(F.to_date("timestamp"), F.lit("1970-01-01").cast("date"))
    span = F.floor(day / 64).cast("int")
    # The first day is the highest bit, so that bits read as text run forward in time.
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (63 - F.pmod(day, F.lit(64))).cast("int"))
    spans = sessions.groupBy("member_id", span.alias("span")).agg(F.count("*").alias("sessions"), F.bit_or(bit).alias("bits"))
    members = spans.groupBy("member_id").agg(
        F.sum("sessions").alias("sessions"), F.min("span").alias("first"), F.max("span").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("span", "bits"))).alias("bits"))
    days = F.array_join(F.transform(F.sequence("first", "last"), lambda s: F.lpad(
        F.bin(F.coalesce(F.try_element_at("bits", s), F.lit(0).cast("bigint"))), 64, "0")), "")
    used = members.select("member_id", "sessions", "first", F.rtrim(days, F.lit("0")).alias("days"))

    def longest(text: Column, between: str) -> Column:
        return F.array_max(F.transform(F.split(text, between), lambda run: F.length(run))).cast("bigint")

    last = F.col("first") * 64 + F.length("days") - 1
    return used.select(
        "member_id", "sessions", F.length(F.replace("days", F.lit("0"), F.lit(""))).cast("bigint").alias("active_days"),
        longest(F.col("days"), "0+").alias("longest_streak"), longest(F.ltrim("days", F.lit("0")), "1+").alias("longest_pause"),
        (F.datediff(F.lit(last_day).cast("date"), F.lit("1970-01-01").cast("date")) - last).cast("bigint").alias("quiet_days"))
