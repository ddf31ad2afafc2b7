"""Removing runs of words that occurred earlier in a corpus.

A window is 20 words in a row. Every word goes that lies in a window whose words also
start earlier: in a document with a smaller ``doc_id``, or further up in the same one.

A count-min sketch tells first which windows can be repeated at all. Each batch of texts
makes its own sketch, kept as a list of filled counters, so it is no larger than its
texts whatever the size of the corpus. Counters are dealt in blocks to tasks that add
them up, and every group of documents gets back which of its own counters exceed one.
Counts are never too low, so no repeated window is lost. A second pass groups exactly
those windows that may be repeated, by 128 bits of hash, and keeps the first of each.

Odd input: null and empty texts have no words; texts shorter than a window lose nothing;
a missing ``doc_id`` counts as the smallest; rows with one ``doc_id`` follow each other in
the order of their texts, so the later ones lose what the first has; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import map_texts, stored, table
from churnlift.operators.ordering import bucketize, quantile_cuts

WINDOW = 20
# Text of the documents that are handled together in the second pass.
GROUP_BYTES = 4 << 20
# Rows of counters in the sketch, and windows for each block of a row.
SKETCH_ROWS = 2
BLOCK_WINDOWS = 4 << 20
# Counters for each window, and bytes of text taken for one window.
COUNTERS_PER_WINDOW = 4
BYTES_PER_WORD = 6

# A window's place is its group of documents and, in the lower bits, its first word there.
WORD_BITS = 40

MULTIPLIER = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_keys(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The windows of several texts put one behind the other: where each starts, and its
    two 64-bit hashes as two rows. No window crosses from one text to the next."""
    ends = np.cumsum([0, *map(len, texts)])
    n = int(ends[-1])
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chain.from_iterable(texts))), dtype="<u8").reshape(-1, 2).T
    starts = np.flatnonzero(np.repeat(ends[1:], np.diff(ends)) - np.arange(n) >= WINDOW)
    # Differences of prefix sums of a polynomial, shifted back to the same power.
    powers = np.cumprod(np.full(n, MULTIPLIER, dtype=np.uint64))
    inverse = np.cumprod(np.full(n, pow(MULTIPLIER, -1, 1 << 64), dtype=np.uint64))
    keys = np.empty((2, starts.size), dtype=np.uint64)
    for row, code in enumerate(codes):
        sums = np.cumsum(np.append(np.uint64(0), code * powers))
        key = (sums[starts + WINDOW] - sums[starts]) * inverse[starts]
        keys[row] = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return starts, keys


@dataclass(frozen=True)
class Sketch:
    """The shape of a count-min sketch: ``blocks`` in each row, ``width`` counters in a block."""

    blocks: int
    width: int

    @classmethod
    def for_windows(cls, n: float) -> Sketch:
        blocks = math.ceil(max(1.0, n) / BLOCK_WINDOWS)
        return cls(blocks, math.ceil(COUNTERS_PER_WINDOW * max(1.0, n) / blocks))

    def counters(self, keys: np.ndarray) -> np.ndarray:
        """The counter of each key within its row."""
        block = (keys >> np.uint64(32)) * np.uint64(self.blocks) >> np.uint64(32)
        return (block * np.uint64(self.width) + ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(self.width) >> np.uint64(32))).astype(np.int64)


def _packed(counters: np.ndarray) -> bytes:
    """Sorted counters as their gaps, all low bytes first, which compresses well."""
    return np.diff(counters, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.int64)


def _sketch_texts(batches: Iterator[pd.DataFrame], sketch: Sketch) -> Iterator[pd.DataFrame]:
    """The filled counters of each batch, by group of documents and block. A counter
    stands twice where the batch fills it more than once."""
    starts = np.arange(sketch.blocks + 1) * sketch.width
    for batch in batches:
        for group, texts in batch.groupby("group")["text"]:
            _, keys = window_keys([words_of(text) for text in texts])
            rows = []
            for row in range(SKETCH_ROWS):
                filled = np.sort(sketch.counters(keys[row]))
                filled = filled[np.append(filled[:-2] != filled[2:], np.ones(min(2, filled.size), dtype=bool))]
                at = np.searchsorted(filled, starts)
                rows += [(group, row * sketch.blocks + i, _packed(filled[at[i]:at[i + 1]] - starts[i]))
                         for i in range(sketch.blocks) if at[i] < at[i + 1]]
            yield pd.DataFrame(rows, columns=["group", "block", "counters"])


def _merge_block(parts: pd.DataFrame, sketch: Sketch) -> pd.DataFrame:
    """Those counters of each part that exceed one over all parts of the block."""
    filled = [_unpacked(data) for data in parts["counters"]]
    once, more = np.zeros(sketch.width, dtype=bool), np.zeros(sketch.width, dtype=bool)
    for counters in filled:
        more[counters[once[counters]]] = True
        more[counters[1:][counters[1:] == counters[:-1]]] = True
        once[counters] = True
    return parts.assign(counters=[_packed(np.unique(counters[more[counters]])) for counters in filled])


def _may_repeat(keys: np.ndarray, merged: pd.DataFrame, sketch: Sketch) -> np.ndarray:
    """The windows whose estimated count exceeds one."""
    found = np.arange(keys.shape[1])
    for row in range(SKETCH_ROWS):
        own = merged[merged["block"] // sketch.blocks == row]
        repeated = [_unpacked(data) + int(block) % sketch.blocks * sketch.width
                    for data, block in zip(own["counters"], own["block"], strict=True)]
        counters = pd.Series(sketch.counters(keys[row, found]))
        found = found[counters.isin(np.concatenate([np.empty(0, dtype=np.int64), *repeated])).to_numpy()]
    return found


def _candidates(texts: pd.DataFrame, merged: pd.DataFrame, sketch: Sketch) -> tuple[pd.DataFrame, list[list[bytes]], np.ndarray, np.ndarray]:
    """A group's documents in order and their words, with the places in the group and
    the keys of the windows that may repeat."""
    texts = texts.assign(text=texts["text"].fillna("")).sort_values(["place", "text"])
    words = [words_of(text) for text in texts["text"]]
    starts, keys = window_keys(words)
    may = _may_repeat(keys, merged, sketch)
    return texts, words, starts[may], keys[:, may]


def _keyed_candidates(texts: pd.DataFrame, merged: pd.DataFrame, sketch: Sketch) -> pd.DataFrame:
    if texts.empty:
        return pd.DataFrame({"high": [], "low": [], "at": []})
    _, _, starts, keys = _candidates(texts, merged, sketch)
    high, low = keys.view(np.int64)
    return pd.DataFrame({"high": high, "low": low, "at": (int(texts["group"].iloc[0]) << WORD_BITS) + starts})


def _without_repeats(texts: pd.DataFrame, notes: pd.DataFrame, sketch: Sketch) -> pd.DataFrame:
    texts, words, starts, _ = _candidates(texts, notes[notes["counters"].notna()], sketch)
    firsts = np.concatenate([np.empty(0, dtype=np.int64), *notes["firsts"].dropna()])
    repeated = np.setdiff1d(starts, firsts & ((1 << WORD_BITS) - 1), assume_unique=True)
    ends = np.cumsum([0, *map(len, words)])
    step = np.zeros(ends[-1] + 1, dtype=np.int64)
    step[repeated] += 1
    step[repeated + WINDOW] -= 1
    gone = np.cumsum(step) > 0
    rows = []
    for place, own, start, end in zip(texts["place"], words, ends, ends[1:], strict=False):
        lost = gone[start:end]
        edges = np.flatnonzero(np.diff(lost, prepend=False, append=False)).reshape(-1, 2)
        kept = b" ".join(compress(own, ~lost) if edges.size else own)
        rows.append((place, len(own), int(lost.sum()), [{"start": a, "end": b} for a, b in edges.tolist()],
                     kept.decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["place", "n_words", "n_removed", "removed", "kept_text"])


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, the spans of words ``removed``
    and ``kept_text``, the other words joined by single spaces."""
    nowhere = -(1 << 63)
    placed = docs.select(F.coalesce("doc_id", F.lit(nowhere)).alias("place"), "text")
    size = placed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sketch = Sketch.for_windows(size / BYTES_PER_WORD)
    # Neighbours in order share a group, so a batch of texts usually fills one group's counters.
    texts = bucketize(placed, F.col("place"), "group", quantile_cuts(placed, "place", math.ceil(size / GROUP_BYTES)))
    sketches = map_texts(texts, partial(_sketch_texts, sketch=sketch), "group int, block int, counters binary")
    merged = stored(sketches.groupBy("block").applyInPandas(
        partial(_merge_block, sketch=sketch), "group int, block int, counters binary"), "merged-sketches")
    by_group = texts.groupBy("group")
    candidates = by_group.cogroup(merged.groupBy("group")).applyInPandas(
        partial(_keyed_candidates, sketch=sketch), "high long, low long, at long")
    first = candidates.groupBy("high", "low").agg(F.min("at").alias("at"))
    firsts = first.groupBy(F.shiftright("at", WORD_BITS).cast("int").alias("group")).agg(F.collect_list("at").alias("firsts"))
    notes = merged.unionByName(firsts, allowMissingColumns=True)
    return by_group.cogroup(notes.groupBy("group")).applyInPandas(
        partial(_without_repeats, sketch=sketch),
        "place long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string").select(
        F.when(F.col("place") != nowhere, F.col("place")).alias("doc_id"), "n_words", "n_removed", "removed", "kept_text")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents of a data set without repeated runs of words."""
    return without_repeated_words(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
