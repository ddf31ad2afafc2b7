"""URL filters with dated lists.

Each list entry names a host (``bad.example``, with all hosts below it) or a path
on a host (``example.org/ads``, with all paths below it) and is added to or taken
off its list on a given day. Consecutive changes become validity intervals, and a
capture is judged by the entries that were valid on the day it was fetched.

Captures are reduced to distinct days for each listed key before they meet the
intervals, so a host with a third of all captures costs no more than its days.

Odd input: captures without URL, host or fetch day are kept, as no entry applies;
entries without key, list or day are ignored; of several changes of one entry on
one day an addition wins; repeated captures are judged alike; empty tables work;
other columns of the captures stay, but ``blocked``, ``lists`` and ``entry`` are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"
RESULTS = ("blocked", "lists", "entry")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``valid_from <= day < valid_until`` of each list entry.

    ``changes`` has ``list_name``, ``entry``, ``changed_on`` (date) and ``listed``
    (true: added, false: taken off).
    """
    daily = (changes.where("list_name is not null and entry is not null and changed_on is not null and listed is not null")
             .groupBy("list_name", F.lower("entry").alias("entry"), "changed_on").agg(F.max("listed").alias("listed")))
    following = F.lead("changed_on").over(Window.partitionBy("list_name", "entry").orderBy("changed_on"))
    return (daily.withColumn("valid_until", F.coalesce(following, F.lit("9999-12-31").cast("date"))).where("listed")
            .select("list_name", "entry", F.col("changed_on").alias("valid_from"), "valid_until"))


def url_keys(url: Column, depth: int) -> Column:
    """All entries that would cover a URL: its host and the hosts above it, and
    its path cut after 1 to ``depth`` steps."""
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda step: step != "")
    longest = F.least(F.size(steps), F.lit(depth))
    paths = F.transform(F.when(longest > 0, F.sequence(F.lit(1), longest)).otherwise(F.array().cast("array<int>")),
                        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), n), "/")))
    return F.when(host != "", F.concat(hosts, paths))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Captures (``url``, ``fetched_on`` date) with ``blocked``, the ``lists``
    that blocked them and the longest matching ``entry``."""
    intervals = validity_intervals(changes)
    depth = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    seen = captures.where("url is not null and fetched_on is not null").select("url", "fetched_on").distinct()
    keyed = seen.select("url", "fetched_on", F.explode(url_keys(F.col("url"), depth)).alias("entry")).join(
        intervals.select("entry").distinct(), "entry", "left_semi")
    active = (keyed.select("entry", "fetched_on").distinct().join(intervals, "entry")
              .where("valid_from <= fetched_on and fetched_on < valid_until")
              .groupBy("entry", "fetched_on").agg(F.collect_set("list_name").alias("lists")))
    hits = keyed.join(active, ["entry", "fetched_on"]).groupBy("url", "fetched_on").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("lists")))).alias("lists"),
        F.max_by("entry", F.struct(F.length("entry"), "entry")).alias("entry"))
    judged = captures.drop(*RESULTS).join(hits, ["url", "fetched_on"], "left")
    names = [c for c in captures.columns if c not in RESULTS]
    return judged.select(*names, F.col("lists").isNotNull().alias("blocked"),
                         F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "entry")
