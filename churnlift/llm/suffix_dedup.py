"""Removing passages that occur more than once anywhere in a corpus.

Texts are UTF-8 bytes. Every byte goes that lies in a string of ``WINDOW`` (400)
bytes which also starts at any other place, in the same document or another one.

Each window has an anchor, 200 bytes chosen by hash, and equal windows choose
alike. So only places whose anchors occur twice can hold repeated windows, and one
row for each of the few anchors is shuffled instead of one for every byte. Runs of
windows that recur as a whole, as in copies, are settled by counting. Around the
edges of repeats, the distinct contexts of an anchor are suffix-sorted by hashed
comparisons, which tells for each window whether another context holds it. Anchors
with very many distinct contexts, such as a notice in a third of all documents, are
settled by counting single windows, so that no task has to hold them.

Odd input: null, empty and short texts lose nothing; repeated rows lose whatever is
long enough, since each occurrence counts; an empty table gives an empty result;
other columns are ignored. Documents are told apart by ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, map_texts, stored, table
from churnlift.llm.suffix_order import WINDOW, repeated_windows, window_anchors

# Distinct contexts of one anchor that are sorted together, and in one buffer.
SORTED_CONTEXTS = 2048


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document, its runs of windows: anchor hash, hash of the whole run, place."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            raw = _utf8(text)
            if len(raw) < WINDOW:
                continue
            grams, anchor, first, last = window_anchors(np.frombuffer(raw, dtype=np.uint8))
            whole = [xxhash.xxh3_64_intdigest(raw[a:b + WINDOW], seed=c - a) for a, b, c in
                     zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True)]
            rows.append((doc_id, grams.view(np.int64), np.array(whole, dtype=np.uint64).view(np.int64),
                         first.astype(np.int32), last.astype(np.int32), anchor.astype(np.int32)))
        yield pd.DataFrame(rows, columns=["doc_id", "gram", "whole", "first", "last", "anchor"])


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each run that is still open."""
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            raw = _utf8(text)
            rows += [(run["gram"], doc_id, run["first"], run["last"], run["anchor"], run["alone"],
                      raw[run["first"]:run["last"] + WINDOW]) for run in runs]
        yield pd.DataFrame(rows, columns=["gram", "doc_id", "first", "last", "anchor", "alone", "context"])


def _spans(contexts: pd.DataFrame) -> pd.DataFrame:
    """Repeated byte spans of complete groups of contexts."""
    sizes = contexts["context"].str.len().to_numpy()
    offset = np.cumsum(sizes) - sizes
    first, last, anchor = (contexts[c].to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
    repeated = repeated_windows(np.frombuffer(b"".join(contexts["context"]), dtype=np.uint8), contexts["gram"].to_numpy(),
                                offset + anchor - first, anchor - last, anchor - first)
    repeated &= contexts["alone"].to_numpy(dtype=bool)[:, None]
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    return pd.DataFrame({"doc_id": contexts["doc_id"].to_numpy()[row], "start": anchor[row] - farthest,
                         "end": anchor[row] - nearest + WINDOW})


def _sort_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort contexts, which arrive by anchor, in buffers of whole groups."""
    held = []
    for batch in batches:
        for at in range(0, len(batch), SORTED_CONTEXTS):
            held.append(batch.iloc[at:at + SORTED_CONTEXTS])
            if sum(map(len, held)) < SORTED_CONTEXTS:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_group = rows["gram"] == rows["gram"].iloc[-1]
            held = [rows[open_group]]
            if not open_group.all():
                yield _spans(rows[~open_group].reset_index(drop=True))
    if held:
        yield _spans(pd.concat(held, ignore_index=True))


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row with a 128-bit hash for every window of the contexts."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            starts = np.arange(row.last - row.first + 1)
            yield pd.DataFrame({"window": [xxhash.xxh3_128_digest(row.context[s:s + WINDOW]) for s in starts],
                                "doc_id": row.doc_id, "start": row.first + starts, "alone": row.alone})


def _open_contexts(docs: DataFrame, runs: DataFrame, cells: DataFrame) -> DataFrame:
    """One context for each distinct run of the anchors that have several."""
    several = cells.groupBy("gram").agg(F.count("*").alias("contexts"), F.min("n").alias("fewest")).where("contexts > 1 and fewest = 1")
    chosen = cells.join(several, "gram").select(
        "gram", "contexts", (F.col("n") == 1).alias("alone"), "place.doc_id", "place.first", "place.last", "place.anchor")
    by_doc = stored(chosen.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last", "anchor", "alone")).alias("runs")), "open-runs")
    cut = map_texts(docs.join(if_few(by_doc), "doc_id"), _cut_contexts,
                    "gram long, doc_id long, first int, last int, anchor int, alone boolean, context binary")
    large = several.where(f"contexts > {SORTED_CONTEXTS}").select("gram", F.lit(True).alias("large"))
    return cut.join(large, "gram", "left")


def merged_spans(spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, its spans (``start``, ``end``) joined to maximal runs, in order.

    Spans overlap a lot. They are joined as sorted rows, so that only the few runs of a document
    are ever held together.
    """
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.select("doc_id", "start", "end", (reached.isNull() | (F.col("start") > reached)).cast("long").alias("opens"))
    numbered = opened.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = numbered.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the maximal runs of repeated bytes (start, end),
    for each document that has any."""
    found = stored(map_texts(docs, _anchor_texts, "doc_id long, gram array<long>, whole array<long>, first array<int>, "
                             "last array<int>, anchor array<int>"), "window-anchors")
    runs = found.select("doc_id", F.inline(F.arrays_zip("gram", "whole", "first", "last", "anchor")))
    place = F.min(F.struct("doc_id", "first", "last", "anchor"))
    repeated = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs = stored(runs.join(repeated, "gram", "left_semi"), "repeated-anchors")
    cells = stored(runs.groupBy("gram", "whole").agg(F.count("*").alias("n"), place.alias("place")), "anchor-contexts")
    copied = runs.join(cells.where("n > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end"))
    contexts = stored(_open_contexts(docs, runs, cells), "open-contexts")
    by_anchor = contexts.where("large is null").drop("large").repartition("gram").sortWithinPartitions("gram")
    edges = map_texts(by_anchor, _sort_contexts, "doc_id long, start int, end int")
    windows = stored(map_texts(contexts.where("large"), _single_windows, "window binary, doc_id long, start int, alone boolean"), "single-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.join(twice, "window", "left_semi").where("alone").select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    return merged_spans(copied.unionByName(edges).unionByName(single))


def _remove_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
            raw, at, digest, removed = _utf8(text), 0, hashlib.sha256(), 0
            spans = [] if spans is None else spans
            for span in spans:
                digest.update(raw[at:span["start"]])
                at = span["end"]
                removed += span["end"] - span["start"]
            digest.update(raw[at:])
            rows.append((doc_id, len(raw), removed, len(spans), digest.hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document, its bytes, the bytes and runs removed, and a digest of the rest."""
    docs = docs.select("doc_id", "text")
    spans = stored(repeated_spans(docs), "repeated-spans")
    return map_texts(docs.join(if_few(spans), "doc_id", "left"), _remove_spans,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set without their repeated passages of 400 bytes."""
    return without_repeats(table(spark, folder, "documents"))
