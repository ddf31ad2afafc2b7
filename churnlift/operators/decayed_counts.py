"""Event counts that fade with time and stay exact when deliveries are merged.

An event counts 1 on its day and half as much after every half-life. Weights are kept as
whole numbers relative to the start of the event's half-life, one sum for each member,
source and half-life with events. Such sums add up exactly in any order, never need to be
faded in place, and give the count as of any later day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 30
# An event on the first day of its half-life weighs this much, on the last one nearly twice.
UNIT = 1 << 20
STATE_KEYS = ("member_id", "source", "half_life")


def _day(time: Column) -> Column:
    return F.unix_date(F.to_date(time))


def weight_sums(events: dict[str, tuple[DataFrame, str]], half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """The stored form of a delivery: ``member_id, source, half_life, day, weight``.

    ``events`` maps each source to its clean events and their time column. ``day`` is the
    last one with an event.
    """
    weights = F.array(*[F.lit(round(UNIT * 2 ** (d / half_life_days))).cast("bigint") for d in range(half_life_days)])
    parts = [df.select("member_id", F.lit(source).alias("source"), _day(F.col(time)).alias("day"))
             for source, (df, time) in events.items()]
    days = reduce(DataFrame.unionByName, parts).where("day is not null")
    into = F.pmod("day", F.lit(half_life_days))
    placed = days.withColumns({"half_life": ((F.col("day") - into) / half_life_days).cast("int"), "weight": F.get(weights, into)})
    return merge_sums(placed)


def merge_sums(*stored: DataFrame) -> DataFrame:
    """One table of sums from those of several deliveries."""
    return reduce(DataFrame.unionByName, stored).groupBy(*STATE_KEYS).agg(F.max("day").alias("day"), F.sum("weight").alias("weight"))


def decayed_counts(sums: DataFrame, sources: list[str], as_of: str, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Per member, ``<source>_recent``: the faded count of each source at the start of day
    ``as_of``, 0 without events.

    ``as_of`` must come after every event; the job fails otherwise, as a sum cannot leave
    out single events again.
    """
    now = F.unix_date(F.lit(as_of).cast("date"))
    faded = F.col("weight") / UNIT * F.pow(F.lit(2.0), F.col("half_life") - now / half_life_days)
    checked = F.when(F.col("day") < now, faded).otherwise(F.raise_error(F.lit(f"events on or after {as_of} cannot be left out")))
    # Half-lives are added in order, so that equal sums give equal counts to the last digit.
    terms = sums.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("source", "half_life", checked.alias("n")))).alias("terms"))

    def total(source: str) -> Column:
        return F.aggregate(F.filter("terms", lambda t: t["source"] == source), F.lit(0.0), lambda so_far, t: so_far + t["n"])

    return terms.select("member_id", *[total(source).alias(f"{source}_recent") for source in sources])
