"""Packing documents into training sequences without harmful neighbours.

A sequence of ``capacity`` tokens never holds two documents of one source or two
of one duplicate cluster. Open sequences are kept in the order of their free
space, each with a bitmap of the sources and one of the clusters it holds. A
document searches upwards from the smallest free space that fits it until it
finds a sequence without a conflict, which is the tightest compatible one.

Tokens are the text's UTF-8 bytes, as a byte-level model reads them. A text longer
than a sequence fills whole sequences first, and only its rest is packed. Documents
are dealt at random into groups of about ``GROUP_ROWS``, packed side by side, so
neither a large source nor a large cluster gathers in one task.

Odd input: null and empty texts take one token, for the separator; a null source
is a source of its own; repeated rows count as one cluster; an empty table gives
no sequences; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import table, text_or_empty

CAPACITY = 8192
GROUP_ROWS = 4096

SCHEMA = "sequence long, position int, doc_id long, piece int, start long, n_tokens long"


def _bits(keys: np.ndarray) -> np.ndarray:
    """A bitmap row for each key; equal keys share a bit, single ones need none."""
    values, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    words = max(1, math.ceil((shared[-1] + 1) / 64)) if values.size else 1
    bits = np.zeros((keys.size, words), dtype=np.uint64)
    rows = np.flatnonzero(counts[codes] > 1)
    bit = shared[codes[rows]]
    bits[rows, bit // 64] = np.uint64(1) << (bit % 64).astype(np.uint64)
    return bits


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: items go largest first, each into the fullest bin
    that has room and shares neither its source nor its cluster."""
    n = sizes.size
    masks = np.hstack([_bits(sources), _bits(clusters)])
    free, held = np.empty(n, dtype=np.int64), np.empty((n, masks.shape[1]), dtype=np.uint64)
    names, out, bins = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64), 0
    for item in np.argsort(-sizes, kind="stable"):
        at = int(np.searchsorted(free[:bins], sizes[item]))
        fits = ~(held[at:bins] & masks[item]).any(axis=1)
        found = at + int(fits.argmax()) if fits.any() else -1
        if found < 0:
            name, room, mask, end = bins, capacity - sizes[item], masks[item].copy(), bins
            bins += 1
        else:
            name, room, mask, end = names[found], free[found] - sizes[item], held[found] | masks[item], found
        to = int(np.searchsorted(free[:end], room))
        for column, value in ((free, room), (held, mask), (names, name)):
            column[to + 1:end + 1] = column[to:end].copy()
            column[to] = value
        out[item] = name
    return out


def _pack_group(capacity: int):
    def pack(key: tuple[int], docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["n_tokens", "doc_id", "source_key", "cluster"], ignore_index=True)
        whole = np.maximum((docs["n_tokens"].to_numpy() - 1) // capacity, 0)
        rest = docs["n_tokens"].to_numpy() - whole * capacity
        bins = best_fit(rest, docs["source_key"].to_numpy(), docs["cluster"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        counts = np.bincount(bins)
        position = np.arange(bins.size) - np.repeat(np.cumsum(counts) - counts, counts)
        packed = pd.DataFrame({"sequence": bins[order], "position": position, "doc_id": docs["doc_id"].array[order],
                               "piece": whole[order], "start": (whole * capacity)[order], "n_tokens": rest[order]})
        rows = np.repeat(np.arange(whole.size), whole)
        piece = np.arange(rows.size) - np.repeat(np.cumsum(whole) - whole, whole)
        full = pd.DataFrame({"sequence": counts.size + np.arange(rows.size), "position": 0,
                             "doc_id": docs["doc_id"].array[rows], "piece": piece, "start": piece * capacity,
                             "n_tokens": capacity})
        out = pd.concat([packed, full], ignore_index=True)
        out["sequence"] += key[0] << 32
        return out

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, cluster_col: str | None = None) -> DataFrame:
    """One row for each document piece: its ``sequence`` and ``position`` in it,
    and the piece's first token and length.

    ``cluster_col`` names a column of duplicate clusters; without it, equal texts
    are a cluster.
    """
    groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
    cluster = F.xxhash64(F.col(cluster_col) if cluster_col else text_or_empty())
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("source").alias("source_key"), cluster.alias("cluster"),
        F.greatest(F.octet_length(text_or_empty()), F.lit(1)).cast("long").alias("n_tokens"),
        # Row numbers spread repeated rows, too.
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("pack_group"))
    return rows.groupBy("pack_group").applyInPandas(_pack_group(capacity), SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set packed into sequences of 8,192 bytes."""
    return pack_documents(table(spark, folder, "documents"))
