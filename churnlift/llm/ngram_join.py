"""Jaccard join of word n-gram sets by universe partitioning.

A document's set holds its distinct shingles of a few words, four by default. Two
sets link when their intersection is at least a given percentage of their union, 85
by default, which bounds how many elements they can differ in. For every band of set sizes the universe of shingles is cut by hash
into a few more segments than that bound: by the pigeonhole principle a linked pair
agrees on several whole segments. Sets too small for more than one difference are
indexed whole and with each single element deleted instead. Which of the two a band
uses, and how many spare segments, follows from the expected number of index rows
and of empty segments, which would match by chance.

Documents with equal sets are one node. Each node is first compared with the centre
that it shares most segments with; groups of nodes that are connected by then need
no further comparison. Nodes that share a segment but are still apart, such as
distant versions of one text, must also share one of their rarest shingles: of a
linked pair, the rarest shingles of each set, 15% of it at a percentage of 85, cannot
all be missing in the other. Every
candidate pair is verified on the full sets, and no possible link is left out.

Odd input: null, empty and blank texts have no shingles and link with nothing;
texts shorter than a shingle are a single one; repeated rows link; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.llm.common import free_shuffles, if_few, map_texts, stored, table, temporary_tables
from churnlift.llm.components import connected_components, joined_components, pairs_between

SHINGLE_WORDS = 4
PERCENT = 85
# Sets that are looked at to tell frequent shingles, and the most that are noted.
# They decide the order in which shingles count as rare, never the result.
SAMPLED_SETS = 1000
FREQUENT_SHINGLES = 300_000
# Cost, in index rows, of a set whose matching segments may all be empty.
EMPTY_COST = 20_000

# Rare shingles before each one that tell whether a pair was met already. Any number
# gives the same pairs; with more, fewer of them are made twice.
EARLIER_KEYS = 8

# Sets with the same centre are dealt into heaps of some HEAP_SETS, so many times, and compared
# with one set of their heap. Most sets that link are connected by then, and the pairs of a large
# group need not be made. Any number gives the same result.
DEALS = 8
HEAP_SETS = 4
# So often are sets dealt and compared.
DEAL_TURNS = 2

# The index is searched in so many parts, one after another, since its rows take far more
# disk while they are shuffled than what is found.
INDEX_PARTS = 2

# The most 64-bit numbers in a set's parities, which rule distant pairs out inside a join.
PARITY_WORDS = 64

# Kinds of index keys. Two sets that lack one element each differ in two and never link.
SEGMENT, WHOLE, DELETION = 0, 1, 2


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _multipliers(shingle_words: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(shingle_words)], dtype=np.uint64)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < shingle_words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - shingle_words + 1
    return np.unique(_mix(sum(codes[k:k + n] * m for k, m in enumerate(_multipliers(shingle_words)))))


@dataclass(frozen=True)
class Scheme:
    """How sets up to ``largest`` elements are indexed: ``segments`` with
    ``spare`` more than the possible differences, or whole with deletions."""

    largest: int
    segments: int
    spare: int
    deletions: bool


@cache
def scheme(band: int, percent: int) -> Scheme | None:
    """The scheme of a size band; None where only equal sets can link."""
    largest = band_starts(percent)[band + 1] - 1
    differences = 2 * (100 - percent) * largest // (100 + percent)
    if differences == 0:
        return None

    def cost(spare: int) -> float:
        segments = differences + 1 + spare
        empties = segments * math.exp(-percent / 100 * largest / segments)
        few = sum(math.exp(-empties) * empties**k / math.factorial(k) for k in range(spare))
        return segments + EMPTY_COST * max(0.0, 1 - few)

    spare = min(range(1, 12), key=cost)
    if differences == 1 and largest + 1 <= cost(spare):
        return Scheme(largest, 1, 0, True)
    return Scheme(largest, differences + 1 + spare, spare, False)


@cache
def band_starts(percent: int) -> list[int]:
    """First sizes of the bands. Sizes of linked sets are in one band or neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


def index_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set and their kinds, for its own band and the next."""
    own = int(np.searchsorted(band_starts(percent), shingles.size, side="right")) - 1
    keys, kinds = [], []
    mixed = _mix(shingles + np.uint64(1))
    for band in (own, own + 1):
        plan = scheme(band, percent)
        if plan is None:
            continue
        salt = np.uint64(band << 32)
        if plan.deletions:
            total = mixed.sum(dtype=np.uint64)
            keys += [np.array([total + salt]), total - mixed + salt]
            kinds += [np.array([WHOLE]), np.full(mixed.size, DELETION)]
            continue
        segment = ((shingles >> np.uint64(32)) * np.uint64(plan.segments) >> np.uint64(32)).astype(np.int64)
        # The hashes are sorted, so a segment is a run of them.
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        found, sums = segment[first], np.add.reduceat(mixed, first)
        if plan.segments - found.size >= plan.spare:
            # Few enough segments are filled that all matching ones might be empty.
            filled = np.zeros(plan.segments, dtype=np.uint64)
            filled[found] = sums
            found, sums = np.arange(plan.segments), filled
        keys.append(_mix(sums + salt + found.astype(np.uint64)))
        kinds.append(np.full(found.size, SEGMENT))
    if not keys:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(keys), np.concatenate(kinds)


def _node(shingles: np.ndarray) -> int:
    """The key of a set, as a signed number."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes(), seed=2) - (1 << 63)


def _index_texts(batches: Iterator[pd.DataFrame], shingle_words: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text, shingle_words) for text in batch["text"]]
        indexed = [index_keys(s, percent) if s.size else (s, s) for s in sets]
        yield pd.DataFrame({
            "n_shingles": [s.size for s in sets],
            # A column of numbers and gaps would otherwise become floating point.
            "node": pd.array([_node(s) if s.size else None for s in sets], dtype="Int64"),
            "keys": [keys.view(np.int64) for keys, _ in indexed],
            "kinds": [kinds.astype(np.int8) for _, kinds in indexed],
            "doc_id": batch["doc_id"].array})


def _sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits for each element: the parity of the elements that fall on a bit."""
    bits = 1 << max(3, int(2 * shingles.size - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def sketch_difference(a: bytes, b: bytes) -> int:
    """A number of elements that two sets differ in at least."""
    x, y = sorted((np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)), key=len)
    while y.size > x.size:
        y = y[:y.size // 2] ^ y[y.size // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _parity(shingles: np.ndarray, words: int) -> np.ndarray:
    """``words`` numbers of 64 bits, each bit the parity of the elements that fall on it."""
    bits = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits).view(np.int64)


def parity_words(size: int) -> int:
    """Some two bits for each element of a set, but no more than PARITY_WORDS numbers."""
    return min(PARITY_WORDS, 1 << (2 * size // 64).bit_length())


def _set_of_texts(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [s for s in (shingle_set(text, shingle_words) for text in batch["text"]) if s.size]
        yield pd.DataFrame({"node": [_node(s) for s in sets], "size": [s.size for s in sets],
                            "sketch": [_sketch(s) for s in sets], "shingles": [s.view(np.int64) for s in sets],
                            "parity": [_parity(s, parity_words(s.size)) for s in sets],
                            "half": [_parity(s, max(1, parity_words(s.size) // 2)) for s in sets]})


def _sets_of(nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The full sets of ``nodes`` (each with a ``doc_id`` that has it), with sketches."""
    texts = docs.select("doc_id", "text").join(if_few(nodes.select("doc_id")), "doc_id").select("text")
    return stored(map_texts(texts, partial(_set_of_texts, shingle_words=shingle_words),
                            "node long, size long, sketch binary, shingles array<long>, "
                            "parity array<long>, half array<long>"), "candidate-sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar enough.

    Sketches rule most others out, so that few full sets are moved.
    """
    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([(100 + percent) * sketch_difference(x, y) <= (100 - percent) * n for x, y, n in zip(a, b, sizes, strict=True)],
                         dtype=bool)

    def side(name: str, column: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col(column).alias(f"{name}_set"))

    close = stored(pairs.join(side("a", "sketch", sets), "a").join(side("b", "sketch", sets), "b")
                   .where(may_link("a_set", "b_set", F.col("a_size") + F.col("b_size"))).select("a", "b").distinct(), "close-pairs")
    needed = sets.join(if_few(stored(close.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "close-nodes")), "node", "left_semi")
    common = F.size(F.array_intersect("a_set", "b_set"))
    sized = close.join(side("a", "shingles", needed), "a").join(side("b", "shingles", needed), "b").select(
        "a", "b", common.alias("common"), (F.col("a_size") + F.col("b_size")).alias("sizes"))
    return sized.where(f"100 * common >= {percent} * (sizes - common)").select("a", "b").distinct()


def _apart(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The groups (``key``, ``node``) whose nodes are not all connected, with each
    node's ``component``."""
    labelled = groups.join(if_few(labels), "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return labelled.join(spread.select("key"), "key", "left_semi").select(*groups.columns, "component")


def _rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, enough that linked sets share one, with
    their place ``at`` in the set's order of rarity and the set's ``size``."""
    sample = sets.orderBy(F.xxhash64("node")).limit(SAMPLED_SETS).select(F.explode("shingles").alias("shingle"))
    noted = (sample.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
             .orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas().sort_values("shingle"))
    frequent, times = noted["shingle"].to_numpy(np.int64), noted["n"].to_numpy(np.int64)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for shingles in batch["shingles"]:
                at = np.minimum(np.searchsorted(frequent, shingles), max(frequent.size - 1, 0))
                n = np.where(frequent[at] == shingles, times[at], 0) if frequent.size else np.zeros(shingles.size)
                first = shingles.size - -(-percent * shingles.size // 100) + 1
                keys.append(shingles[np.lexsort((shingles, n))[:first]])
            yield pd.DataFrame({"node": batch["node"], "size": batch["shingles"].map(len), "keys": keys})

    ordered = map_texts(sets, rarest, "node long, size long, keys array<long>")
    return ordered.select("node", "size", F.posexplode("keys").alias("at", "key"))


def _around_centres(groups: DataFrame) -> DataFrame:
    """Each node ``b`` of a group beside the group's centre ``a`` if they are not connected
    yet. Groups with the same nodes have the same centre."""
    centre = groups.groupBy("key").agg(F.min(F.struct(F.xxhash64("node"), "node", "component")).alias("centre"))
    return groups.join(centre, "key").where("component != centre.component").select("key", F.col("centre.node").alias("a"), F.col("node").alias("b"))


def _nearest_centres(matched: DataFrame) -> DataFrame:
    """Each node with the centre that it shares most keys with."""
    shared = matched.groupBy("a", "b").agg(F.count("*").alias("n"))
    return shared.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")


def _dealt(nearest: DataFrame, turn: int) -> DataFrame:
    """Pairs of nodes ``b`` with the same centre ``a``: each node beside one other of every
    heap that it is dealt into. Their number grows with that of the nodes, not of their pairs."""
    sizes = nearest.groupBy("a").agg(F.ceil(F.count("*") / HEAP_SETS).alias("heaps"))
    deals = nearest.join(sizes, "a").select("a", "b", "heaps", F.explode(F.sequence(F.lit(turn * DEALS), F.lit(turn * DEALS + DEALS - 1))).alias("deal"))
    heap = Window.partitionBy("a", "deal", F.pmod(F.xxhash64("b", "deal"), "heaps"))
    return deals.select(F.min("b").over(heap).alias("a"), "b").where("a != b").distinct()


def _least_difference(a: str, b: str) -> Column:
    """A number of elements that the sets of two joined rows differ in at least: the bits
    in which their parities do. The sizes of linked sets differ by less than twice, so
    their parities are as long or one is half as long as the other."""
    def apart(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, bits: n + bits)

    longer = F.size(f"{a}.parity") - F.size(f"{b}.parity")
    return (F.when(longer == 0, apart(f"{a}.parity", f"{b}.parity")).when(longer > 0, apart(f"{a}.half", f"{b}.parity"))
            .otherwise(apart(f"{a}.parity", f"{b}.half")))


def _pairs_apart(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that share a rare shingle.

    All sets follow one order of rarity. Before the first shingle that two sets
    share, each has only shingles that the other lacks, which bounds their
    intersection; pairs that cannot reach the similarity are never made. Nor is a
    pair made at a shingle just before which the sets share another one: it is made
    there. So long texts with much in common do not meet at each of their shingles.
    Last, the parities of two sets tell how much they differ at least. Versions of one
    text that lie below the limit, whose number of pairs would grow with the square of
    the group, are ruled out by it before the join returns them.
    """
    before = Window.partitionBy("node").orderBy("at").rowsBetween(-EARLIER_KEYS, -1)
    groups = groups.withColumn("earlier", F.collect_list("key").over(before))
    a, b = groups.alias("a"), groups.alias("b")
    most = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    reachable = 100 * most >= percent * (F.col("a.size") + F.col("b.size") - most)
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component")) & reachable
                   & ~F.arrays_overlap("a.earlier", "b.earlier")
                   & ((100 + percent) * _least_difference("a", "b") <= (100 - percent) * (F.col("a.size") + F.col("b.size"))))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def _matched_sets(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per document its number of shingles and node, per node its first document, and
    the nodes ``a`` and ``b`` that share an index ``key``, ``a`` being the key's centre,
    and whether the key is that of a ``segment``."""
    indexed = stored(map_texts(docs.select("doc_id", "text"), partial(_index_texts, shingle_words=shingle_words, percent=percent),
                               "n_shingles long, node long, keys array<long>, kinds array<byte>, doc_id long"), "set-index")
    named = stored(indexed.select("doc_id", "n_shingles", "node"), "set-names", keep=True)
    nodes = stored(named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "set-nodes", keep=True)
    rows = indexed.select("node", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("kinds").alias("kind"))).alias("key", "kind"))
    in_order = Window.partitionBy("key").orderBy("kind", "node")
    matched = []
    for part in range(INDEX_PARTS):
        matched.append(stored(
            rows.where(F.pmod("key", F.lit(INDEX_PARTS)) == part).withColumn("centre", F.first(F.struct("kind", "node")).over(in_order))
            .where("node != centre.node").where(f"kind = {SEGMENT} or centre.kind = {WHOLE}")
            .select("key", (F.col("kind") == SEGMENT).alias("segment"), F.col("centre.node").alias("a"), F.col("node").alias("b"))
            .distinct(), "matched-sets", keep=True))
        free_shuffles(docs.sparkSession)
    return named, nodes, reduce(DataFrame.unionByName, matched)


def similar_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach from it. Sets of shingles of ``shingle_words`` words
    link from a Jaccard similarity of ``percent`` on."""
    # The index is by far the largest table; it goes before the candidates are compared.
    with temporary_tables(docs.sparkSession):
        documents, nodes, matched = _matched_sets(docs, shingle_words, percent)
    members = matched.select("key", "segment", F.explode(F.array("a", "b")).alias("node")).distinct()
    # Linked sets agree on one segment more than may be spare, and leave out fewer empty
    # ones than that, so they share two keys at least.
    possible = members.groupBy("node").agg(F.count("*").alias("n"), F.min("segment").alias("segment")).where("n > 1 or not segment")
    possible = stored(possible.select("node").join(nodes, "node"), "matched-nodes")
    members = members.select("key", "node").join(if_few(possible.select("node")), "node", "left_semi")
    sets = _sets_of(possible, docs, shingle_words)
    labels = connected_components(_linked(_nearest_centres(matched), sets, percent))
    free_shuffles(docs.sparkSession)
    left = stored(_apart(members, labels).select("node").distinct(), "nodes-apart")
    rare = stored(_rare_keys(sets.join(if_few(left), "node", "left_semi"), percent), "rare-shingles")
    repeated = stored(_apart(rare, labels), "rare-groups")
    nearest = stored(_nearest_centres(_around_centres(repeated)), "nearest-centres")
    for turn in range(DEAL_TURNS):
        pairs = _dealt(nearest, turn) if turn else nearest.unionByName(_dealt(nearest, turn))
        labels = joined_components(labels, _linked(pairs_between(pairs, labels).select("a", "b"), sets, percent))
    free_shuffles(docs.sparkSession)
    repeated = stored(_apart(repeated.drop("component"), labels), "rare-groups")
    apart = repeated.join(sets.select("node", "parity", "half"), "node")
    pairs = stored(_pairs_apart(apart, percent), "pairs-apart")
    free_shuffles(docs.sparkSession)
    labels = joined_components(labels, _linked(pairs, sets, percent))
    named = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "component").select("node", "component_id")
    return documents.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents among all documents of a data set."""
    return similar_sets(table(spark, folder, "documents"))
