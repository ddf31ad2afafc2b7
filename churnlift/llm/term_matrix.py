"""A sparse document-term matrix over a whole corpus.

Words are runs of anything but ASCII white space, taken as they are. The matrix is a
table of shards in compressed sparse row form, one for each batch of documents. A batch
first numbers its own words; only its distinct words, not those of every document, are
then looked up in the corpus-wide dictionary, which numbers all words from 0 without
gaps.

Odd input: null and empty texts are empty rows; rows with one ``doc_id`` are told apart
by ``version``, a hash of the text; an empty table gives an empty matrix; other columns
are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlift.llm.common import map_texts, stored

# Text in one shard. Larger shards look fewer words up in the dictionary.
SHARD_BYTES = 16 << 20
# monotonically_increasing_id counts the rows of a partition in its lower bits.
ROW_BITS = 33


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One shard per batch, with words numbered within the batch."""
    partition = TaskContext.get().partitionId()
    for n, batch in enumerate(batches):
        number: dict[bytes, int] = {}
        terms, counts, row_starts = [], [], [0]
        for text in batch["text"]:
            found = Counter((text or "").encode("utf-8", "surrogatepass").split())
            terms += [number.setdefault(word, len(number)) for word in found]
            counts += found.values()
            row_starts.append(len(terms))
        yield pd.DataFrame({
            "shard": [(partition << 32) + n], "doc_ids": [batch["doc_id"].tolist()], "versions": [batch["version"].tolist()],
            "row_starts": [row_starts], "terms": [terms], "counts": [counts],
            "words": [[word.decode("utf-8", "surrogatepass") for word in number]]})


def word_numbers(words: DataFrame) -> DataFrame:
    """Each distinct ``word`` with its ``term``, numbered from 0 without gaps."""
    placed = stored(words.distinct().withColumn("id", F.monotonically_increasing_id()), "dictionary")
    partition = F.shiftright("id", ROW_BITS).alias("partition")
    sizes = placed.groupBy(partition).agg(F.count("*").alias("n"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the dictionary.
    offsets = F.broadcast(sizes.select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return placed.withColumn("partition", partition).join(offsets, "partition").select(
        "word", (F.col("offset") + F.col("id").bitwiseAND((1 << ROW_BITS) - 1)).alias("term"))


def document_term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix and its dictionary (``word``, ``term``).

    A shard of the matrix has ``doc_ids`` and ``versions`` of its rows, and their cells:
    row i has the ``terms`` and ``counts`` from ``row_starts[i]`` up to
    ``row_starts[i + 1]``.
    """
    versions = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text")
    shards = stored(map_texts(versions, _count_words, "shard long, doc_ids array<long>, versions array<long>, row_starts array<int>, "
                              "terms array<int>, counts array<int>, words array<string>", SHARD_BYTES), "word-counts")
    dictionary = word_numbers(shards.select(F.explode("words").alias("word")))
    numbers = (shards.select("shard", F.posexplode("words").alias("at", "word")).join(dictionary, "word")
               .groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("at", "term"))).alias("numbers")))
    return shards.join(numbers, "shard", "left").select(
        "shard", "doc_ids", "versions", "row_starts",
        F.transform("terms", lambda t: F.get("numbers", t)["term"]).alias("terms"), "counts"), dictionary


def _row_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for shard in batch.itertuples(index=False):
            before = np.concatenate([[0], np.cumsum(shard.counts, dtype=np.int64)])
            yield pd.DataFrame({"doc_id": pd.array(shard.doc_ids, dtype="Int64"), "version": shard.versions,
                                "n_words": np.diff(before[shard.row_starts]), "n_distinct": np.diff(shard.row_starts)})


def row_totals(matrix: DataFrame) -> DataFrame:
    """The sum (``n_words``) and the number of cells (``n_distinct``) of every row."""
    return matrix.select("doc_ids", "versions", "row_starts", "counts").mapInPandas(
        _row_totals, "doc_id long, version long, n_words long, n_distinct long")
