"""Balanced sharding that keeps linked documents together.

Documents with one link key, here equal texts, are neighbours. Starting from
hashed shards, each round lets a key's documents vote and moves the minority
towards the shard that holds most of their neighbours, as far as that shard's
quota of free rows reaches. A final cut of the resulting order into equal pieces
makes row counts differ by at most one, and splits at most one key at each border.
Keys with more rows than a shard may hold come first in that order, each in one
piece: they fill shards side by side, and the other keys share what is left.

A key's documents in one shard are interchangeable, so rounds work on counts per
key and shard, never on single documents.

Odd input: null and empty texts are equal and have size 16; repeated rows are
neighbours; fewer rows than shards leave some shards empty; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.llm.common import checkpointed, stored, table, text_or_empty

SHARDS = 40
ROUNDS = 6
RECORD_OVERHEAD = 16
# Rows a shard may hold during the rounds, over its even share; the final cut evens them out.
SLACK = 1.1


def _uniform(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) * F.lit(math.ldexp(1, -53))


def _propagate(cells: DataFrame, capacity: int, step: int) -> DataFrame:
    """One round over ``cells`` (link, shard, n): move minorities under quotas."""
    # Equal votes are settled by hash, so that no shard attracts more keys than another.
    target = F.max(F.struct("n", F.xxhash64("link", "shard").alias("lot"), "shard")).over(Window.partitionBy("link"))["shard"]
    voted = cells.withColumn("target", target)
    staying = voted.where("shard = target").groupBy("shard").agg(F.sum("n").alias("load"))
    wanted = voted.where("shard != target").groupBy(F.col("target").alias("shard")).agg(F.sum("n").alias("asked"))
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), capacity - F.coalesce("load", F.lit(0))) / F.col("asked"))
    # One row for each of the few shards.
    quotas = wanted.join(staying, "shard", "left").select(F.col("shard").alias("target"), share.alias("share"))
    moving = voted.join(F.broadcast(quotas), "target", "left").withColumn(
        "moved", F.when(F.col("shard") == F.col("target"), 0).otherwise(
            F.floor(F.col("n") * F.col("share") + _uniform(F.lit(step), "link", "shard"))))
    moved = F.least("n", "moved")
    after = F.array(F.struct("shard", (F.col("n") - moved).alias("n")),
                    F.struct(F.col("target").alias("shard"), moved.alias("n")))
    return (moving.select("link", F.inline(after)).where("n > 0")
            .groupBy("link", "shard").agg(F.sum("n").alias("n")))


def _laid_out(cells: DataFrame, blocks: int) -> DataFrame:
    """Add ``base``: the rows before each cell when all are lined up by shard."""
    blocked = cells.withColumn("block", F.pmod("link", F.lit(blocks)))
    before = (Window.unboundedPreceding, -1)
    shard_base = blocked.groupBy("shard").agg(F.sum("n").alias("shard_n")).select(
        "shard", F.coalesce(F.sum("shard_n").over(Window.orderBy("shard").rowsBetween(*before)), F.lit(0)).alias("shard_base"))
    block_base = blocked.groupBy("shard", "block").agg(F.sum("n").alias("block_n")).select(
        "shard", "block", F.coalesce(F.sum("block_n").over(
            Window.partitionBy("shard").orderBy("block").rowsBetween(*before)), F.lit(0)).alias("block_base"))
    bases = block_base.join(F.broadcast(shard_base), "shard").select(
        "shard", "block", (F.col("shard_base") + F.col("block_base")).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("link").rowsBetween(*before)
    return (blocked.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0)))
            .join(bases, ["shard", "block"])
            .select("link", "shard", "n", (F.col("first") + F.col("within")).alias("base")))


def _numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Add ``nth``: each row's number within its link key, counted in parts so
    that no task needs all rows of a key."""
    split = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    earlier = Window.partitionBy("link").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy("link", "part").agg(F.count("*").alias("rows")).select(
        "link", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    row = F.row_number().over(Window.partitionBy("link", "part").orderBy("doc_id")) - 1
    return split.withColumn("row", row).join(offsets, ["link", "part"]).withColumn(
        "nth", F.col("offset") + F.col("row")).drop("part", "row", "offset")


def balance_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a ``doc_id`` and a 64-bit ``link`` key."""
    total = rows.count()
    parts = max(1, math.isqrt(total))
    capacity = math.ceil(SLACK * total / shards)
    counts = rows.groupBy("link").agg(F.count("*").alias("rows"))
    # Fewer keys than shards, in front of the first shard.
    large = counts.where(F.col("rows") > capacity).select("link", F.lit(-1).alias("shard"), F.col("rows").alias("n"))
    alone = counts.where("rows = 1").select(
        "link", F.pmod(F.xxhash64("link", F.lit(0)), F.lit(shards)).cast("int").alias("shard"), F.col("rows").alias("n"))
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    cells = rows.join(counts.where(F.col("rows").between(2, capacity)), "link").groupBy("link", start.alias("shard")).agg(F.count("*").alias("n"))
    cells = checkpointed(cells)
    for step in range(rounds):
        cells = checkpointed(_propagate(cells, capacity, step))
    placed = _laid_out(cells.unionByName(alone).unionByName(large), parts)
    upto = Window.partitionBy("link").orderBy("shard")
    # A link key has one cell per shard at most.
    places = (placed.withColumn("until", F.sum("n").over(upto)).groupBy("link")
              .agg(F.array_sort(F.collect_list(F.struct("until", (F.col("base") + F.col("n")).alias("end")))).alias("cells")))
    cell = F.filter("cells", lambda c: c["until"] > F.col("nth"))[0]
    rank = cell["end"] - cell["until"] + F.col("nth")
    ranked = _numbered(rows, parts).join(places, "link").withColumn("rank", rank).drop("cells", "nth")
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first).drop("rank")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set in 40 shards of equal row counts, equal texts together."""
    text = text_or_empty()
    rows = stored(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "document-sizes")
    return balance_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
