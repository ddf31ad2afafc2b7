"""Exact deduplication of a new delivery against an immutable snapshot.

Two texts are equal when they are identical after deleting every space and
``\\x09`` to ``\\x0D``. Of equal texts the row with the most code points in its
original text stays, then the one with the smallest ``doc_id``.

A snapshot keeps one entry for each distinct text, and for every bucket of
entries a static binary fuse filter. A delivery is first grouped by itself. Its
digests then meet the small filters; only those that pass are joined with the
snapshot's exact entries, where the texts themselves are compared.

Odd input: a null text counts as empty and all empty texts are equal; repeated
rows form a group, whose kept row is named by its ``doc_id``; empty snapshots and
deliveries work; other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm import binary_fuse
from churnlift.llm.common import ASCII_SPACE, if_few, stored, table, text_or_empty

# Digests in one filter, and in one task's share of a delivery.
BUCKET_DIGESTS = 50_000


@dataclass(frozen=True)
class Snapshot:
    """Documents that never change: rows with digests, one entry per distinct
    text, and a filter per bucket of entries."""

    docs: DataFrame
    rows: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int


def squeezed_text() -> Column:
    """The text without white space."""
    return F.translate(text_or_empty(), ASCII_SPACE, "")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the squeezed text, and the original text's code points."""
    return docs.select("doc_id", F.unhex(F.sha2(squeezed_text(), 256)).alias("digest"),
                       F.char_length(text_or_empty()).alias("n_points"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """One entry per digest: the row that stays and the number of rows."""
    best = F.min(F.struct((-F.col("n_points")).alias("minus_points"), "doc_id"))
    return rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("digest"), F.lit(buckets))


def _build_filter(key: tuple[int], entries: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": [key[0]], "filter": [binary_fuse.build(entries["key"].to_numpy())]})


def take_snapshot(docs: DataFrame) -> Snapshot:
    """Index documents that will not change any more."""
    rows = stored(text_digests(docs), "snapshot-digests")
    entries = stored(distinct_texts(rows), "snapshot-entries")
    buckets = max(1, math.ceil(entries.count() / BUCKET_DIGESTS))
    keys = entries.select(_bucket(buckets).alias("bucket"), F.xxhash64("digest").alias("key"))
    filters = keys.groupBy("bucket").applyInPandas(_build_filter, "bucket int, filter binary")
    return Snapshot(docs, rows, entries, stored(filters, "snapshot-filters"), buckets)


def _screen(_key: tuple[int, int], digests: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if filters.empty:
        return digests[["digest"]].iloc[:0]
    return digests.loc[binary_fuse.contains(filters["filter"].iloc[0], digests["key"].to_numpy().astype(np.int64).view(np.uint64)),
                       ["digest"]]


def probably_stored(entries: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Digests of a delivery that pass the snapshot's filters."""
    parts = max(1, math.ceil(entries.count() / BUCKET_DIGESTS / snapshot.buckets))
    keyed = entries.select("digest", F.xxhash64("digest").alias("key"), _bucket(snapshot.buckets).alias("bucket"),
                           F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(parts)).cast("int").alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return keyed.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInPandas(
        _screen, "digest binary")


def _same_bytes(pairs: DataFrame, docs: DataFrame, snapshot_docs: DataFrame) -> DataFrame:
    """``pairs`` after comparing both texts; different texts with one SHA-256 stop the job."""
    new = docs.select(F.col("doc_id").alias("new_id"), squeezed_text().alias("new_text"))
    old = snapshot_docs.select(F.col("doc_id").alias("old_id"), squeezed_text().alias("old_text"))
    ids = if_few(pairs.select("digest", F.col("best.doc_id").alias("new_id"), F.col("old_best.doc_id").alias("old_id")))
    # A repeated doc_id may carry several texts, so texts are also held against the digest.
    new = new.join(ids, "new_id").drop("old_id").where(F.unhex(F.sha2("new_text", 256)) == F.col("digest"))
    old = old.join(ids, "old_id").drop("new_id").where(F.unhex(F.sha2("old_text", 256)) == F.col("digest"))
    compared = new.join(old, "digest").groupBy("digest").agg(
        F.min((F.col("new_text") == F.col("old_text")).cast("int")).alias("equal"))
    checked = F.when(F.col("equal") == 1, True).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("boolean"))
    return pairs.join(compared, "digest").where(checked).drop("equal")


def dedup_delivery(docs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Every row of the delivery and of the snapshot with its group's ``keep_id``
    and ``group_size``, whether the row is ``kept``, and its ``text_sha256``."""
    rows = stored(text_digests(docs), "delivery-digests")
    entries = stored(distinct_texts(rows), "delivery-entries")
    old = snapshot.entries.select("digest", F.col("best").alias("old_best"), F.col("group_size").alias("old_size"))
    pairs = entries.join(stored(probably_stored(entries, snapshot), "screened-digests"), "digest").join(old, "digest")
    both = stored(_same_bytes(stored(pairs, "digest-pairs"), docs, snapshot.docs).select(
        "digest", F.least("best", "old_best").alias("best"), (F.col("group_size") + F.col("old_size")).alias("group_size")),
        "shared-texts")
    groups = (entries.join(both, "digest", "left_anti").unionByName(snapshot.entries.join(both, "digest", "left_anti"))
              .unionByName(both))
    joined = rows.unionByName(snapshot.rows).join(groups, "digest")
    return joined.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                         F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """Groups of equal texts within one table.

    Half of the documents, by a hash of their key, stand as the stored snapshot
    and the other half as the new delivery; the result covers both.
    """
    docs = docs.select("doc_id", "text")
    new = F.xxhash64("doc_id") >= 0
    return dedup_delivery(docs.where(new), take_snapshot(docs.where(~new)))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a data set."""
    return deduplicate(table(spark, folder, "documents"))
