"""From raw documents to packed training sequences, stage by stage.

Documents of poor quality go first, then exact copies and near copies; what is left
is mixed so that small sources weigh more, and packed into sequences. Each stage
takes a table with the columns of ``documents`` and all but the last return one.
Every stage is written to the shared work folder before the next one reads it, so a
lost executor never costs more than the stage at work.

Odd input is treated as the operators in ``churnlift.llm`` describe. Rows that share
a ``doc_id`` are kept or dropped together. Extra columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.bin_packing import pack_documents
from churnlift.llm.common import if_few, stored, table, temporary_tables
from churnlift.llm.exact_dedup import deduplicate
from churnlift.llm.ngram_join import similar_sets
from churnlift.llm.quality_outliers import judge_quality
from churnlift.llm.source_mixing import mix_sources

# Near copies share this percentage of their shingles of so many words.
NEAR_WORDS = 5
NEAR_PERCENT = 80


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], dropped: str) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` has a row in ``judge(docs)`` that meets
    the condition ``dropped``. All other tables that the judgement needed are removed."""
    with temporary_tables(docs.sparkSession):
        ids = stored(judge(docs).where(dropped).select("doc_id"), "dropped", keep=True)
    return docs.join(if_few(ids), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far outside their source."""
    return _without(docs, judge_quality, "not kept")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, deduplicate, "not kept")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, partial(similar_sets, shingle_words=NEAR_WORDS, percent=NEAR_PERCENT), "doc_id != component_id")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents to the sources' target weights, in random order."""
    return mix_sources(docs).select(*[F.col(f"`{c}`") for c in docs.columns])


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
