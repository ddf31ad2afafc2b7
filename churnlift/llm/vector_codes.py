"""Compressing vectors to short codes by dual-tree Lloyd iterations.

A vector of integers is cut into equal parts, and each part is replaced by the number
of the nearest entry in the codebook of its position. The codebooks come from Lloyd's
iterations: assign every part to its nearest entry, then move entries to the mean of
their parts.

Both the parts of a batch and the entries stand in trees whose nodes know their
bounding boxes. Pairs of nodes are taken down together. A pair is dropped once another
entry node is certainly nearer to all parts of the node. Where one entry is left, the
node joins it whole, by its cached sum. Only parts that stay uncertain down to the
leaves are compared one by one, in integers. The trees over parts are built once and
stored; a round moves nothing but one sum for each entry and task.

Odd input: vectors that are null, hold null or non-finite components, or have another
length than the vector of the smallest ``vec_id`` are dropped; components beyond 2**19
either way stop the job, since distances would no longer be exact; repeated rows count
each time and equal entries are served by the first; missing labels form one group;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, map_texts, stored, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Steps for one unit of a component.
SCALE = 256
LARGEST = 1 << 27
# Parts in a leaf of a tree.
LEAF = 16


@dataclass(frozen=True)
class Level:
    """Nodes of one depth: runs ``starts[i]:starts[i + 1]`` of the ordered points, their
    bounding boxes, and the first child of each node on the next level."""

    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray


def _halved(starts: np.ndarray) -> np.ndarray:
    out = np.empty(2 * starts.size - 1, dtype=np.int64)
    out[::2], out[1::2] = starts, (starts[:-1] + starts[1:]) // 2
    return out


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which every node of the tree is a run: nodes are halved at the
    median of their widest side."""
    order, starts = np.arange(len(points)), np.array([0, len(points)])
    while np.diff(starts).min() >= 2 * leaf:
        placed = points[order]
        side = (np.maximum.reduceat(placed, starts[:-1]) - np.minimum.reduceat(placed, starts[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(starts.size - 1), np.diff(starts))
        order = order[np.lexsort((placed[np.arange(len(placed)), side[node]], node))]
        starts = _halved(starts)
    return order


def tree_levels(placed: np.ndarray, leaf: int) -> list[Level]:
    """The levels of the tree over points in tree order, from the root to single points."""
    levels, starts = [], np.array([0, len(placed)])
    while True:
        low, high = np.minimum.reduceat(placed, starts[:-1]), np.maximum.reduceat(placed, starts[:-1])
        if np.diff(starts).min() < 2 * leaf:
            levels.append(Level(starts, low, high, starts))
            return [*levels, Level(np.arange(len(placed) + 1), placed, placed, np.arange(0))]
        levels.append(Level(starts, low, high, 2 * np.arange(starts.size)))
        starts = _halved(starts)


def _descend(nodes: np.ndarray, others: np.ndarray, level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the children of ``nodes`` with what each node was paired with."""
    first, n = level.children[nodes], level.children[nodes + 1] - level.children[nodes]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(first, n) + within, np.repeat(others, n)


def nearest_entries(parts: list[Level], codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of ordered parts (starts and ends) with the entry nearest to all of them,
    the first of equally near ones."""
    distinct, number = np.unique(codebook, axis=0, return_index=True)
    order = tree_order(distinct, 1)
    entries, number = tree_levels(distinct[order], 1), number[order]
    a = b = np.zeros(1, dtype=np.int64)
    depth_a = depth_b = 0
    while a.size:
        x, y = parts[depth_a], entries[depth_b]
        apart = np.maximum(0, np.maximum(x.low[a] - y.high[b], y.low[b] - x.high[a]))
        across = np.maximum(np.abs(x.high[a] - y.low[b]), np.abs(y.high[b] - x.low[a]))
        at_least, at_most = (apart * apart).sum(axis=1), (across * across).sum(axis=1)
        best = np.full(x.starts.size - 1, np.iinfo(np.int64).max)
        np.minimum.at(best, a, at_most)
        near = at_least <= best[a]
        a, b = a[near], b[near]
        single_parts, single_entries = depth_a == len(parts) - 1, depth_b == len(entries) - 1
        if single_entries:
            if single_parts:
                # What is left is exactly as near as the best; the first entry takes it.
                first = np.lexsort((number[b], a))
                a, b = a[first], b[first]
                settled = np.diff(a, prepend=-1) > 0
            else:
                settled = np.bincount(a)[a] == 1
            yield x.starts[a[settled]], x.starts[a[settled] + 1], number[b[settled]]
            if single_parts:
                return
            a, b = a[~settled], b[~settled]
        if not single_parts:
            a, b = _descend(a, b, x)
            depth_a += 1
        if not single_entries:
            b, a = _descend(b, a, y)
            depth_b += 1


def _plant(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """One row per batch: its vectors' parts in tree order, for each position."""
    for batch in batches:
        if batch.empty:
            continue
        points = np.stack(batch["vector"].to_numpy()).astype(np.int64).reshape(len(batch), parts, -1).transpose(1, 0, 2)
        orders = np.stack([tree_order(p, LEAF) for p in points])
        placed = np.stack([p[order] for p, order in zip(points, orders, strict=True)])
        yield pd.DataFrame({"vec_ids": [batch["vec_id"].to_numpy()], "orders": [orders.astype("<i4").tobytes()],
                            "points": [placed.astype("<i4").tobytes()]})


def _trees(row: tuple, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Order, ordered parts and codebook of each position of a stored batch."""
    parts, _, width = codebooks.shape
    orders = np.frombuffer(row.orders, dtype="<i4").reshape(parts, -1)
    points = np.frombuffer(row.points, dtype="<i4").reshape(parts, -1, width).astype(np.int64)
    yield from zip(orders, points, codebooks, strict=True)


def _entry_sums(batches: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[pd.DataFrame]:
    parts, entries, width = codebooks.shape
    for batch in batches:
        n, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries, width), dtype=np.int64)
        for row in batch.itertuples(index=False):
            for i, (_, placed, codebook) in enumerate(_trees(row, codebooks)):
                cached = np.concatenate([np.zeros((1, width), dtype=np.int64), np.cumsum(placed, axis=0)])
                for start, end, entry in nearest_entries(tree_levels(placed, LEAF), codebook):
                    np.add.at(n[i], entry, end - start)
                    np.add.at(sums[i], entry, cached[end] - cached[start])
        part, entry = np.nonzero(n)
        yield pd.DataFrame({"part": part, "entry": entry, "n": n[part, entry], "sums": list(sums[part, entry])})


def _codes(batches: Iterator[pd.DataFrame], codebooks: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            codes = np.empty((len(row.vec_ids), len(codebooks)), dtype=np.uint8)
            error = np.zeros(len(row.vec_ids), dtype=np.int64)
            for i, (order, placed, codebook) in enumerate(_trees(row, codebooks)):
                found = np.empty(len(order), dtype=np.int64)
                for starts, ends, entry in nearest_entries(tree_levels(placed, LEAF), codebook):
                    n = ends - starts
                    found[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(entry, n)
                codes[order, i] = found
                error[order] += ((placed - codebook[found]) ** 2).sum(axis=1)
            yield pd.DataFrame({"vec_id": row.vec_ids, "code": [c.tobytes().hex() for c in codes], "error": error})


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the components in whole steps, of all usable vectors."""
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # Null where the vector is not usable, so that only usable ones are checked for size.
    stepped = F.when(usable, F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)))
    too_large = F.raise_error(F.lit("a vector component exceeds 2**19")).cast("boolean")
    checked = F.when(F.exists("vector", lambda x: F.abs(x) > LARGEST), too_large).otherwise(F.col("vector").isNotNull())
    return vectors.select("vec_id", stepped.alias("vector")).where(checked)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``code`` (the entry of each part, two hex digits each) and ``error``
    (its squared distances, in steps) of every usable vector, and the codebooks by part,
    entry and component. At most 256 entries; the length of a vector must be a multiple
    of ``parts``. The codebooks start from the vectors with the smallest keys."""
    whole = integer_vectors(vectors)
    length = whole.agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0] or 0
    whole = whole.where(F.size("vector") == length)
    seeds = [r["vector"] for r in whole.orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = np.array(seeds, dtype=np.int64).reshape(len(seeds), parts, length // parts).transpose(1, 0, 2)
    trees = stored(map_texts(whole, partial(_plant, parts=parts),
                             "vec_ids array<long>, orders binary, points binary"), "vector-trees")
    for _ in range(rounds if seeds else 0):
        sums = trees.mapInPandas(partial(_entry_sums, codebooks=codebooks), "part int, entry int, n long, sums array<long>")
        totals = sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "total")).groupBy("part", "entry", "at").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        codebooks = codebooks.copy()
        for r in totals.collect():  # one row for each number in the codebooks
            codebooks[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    return trees.mapInPandas(partial(_codes, codebooks=codebooks), "vec_id long, code string, error long"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings of a data set, with the error of each label
    and the SHA-256 of the codebooks' numbers."""
    vectors = table(spark, folder, "embeddings")
    codes, codebooks = compress_vectors(vectors)
    labelled = stored(codes, "vector-codes").join(vectors.select("vec_id", "label").distinct(), "vec_id", "left")
    by_label = stored(labelled.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    total = if_few(by_label.withColumnRenamed("label", "of"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return labelled.join(total, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
