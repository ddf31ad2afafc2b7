"""Helpers shared by the corpus operators: whole-table reads, work tables in
the cluster's shared folder, and bounded Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.session import fresh_path, shared_dir
from churnlift.sources.files import remove_work_table

# The ASCII whitespace that separates words: space and \x09 to \x0D.
ASCII_SPACE = " \t\n\x0b\x0c\r"

# Python workers get texts in batches of at most this many bytes, so that a run
# of very long documents cannot fill a worker's memory.
BATCH_BYTES = 4 << 20

# Short rows that may be sent to every executor, some 10 MB of them.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data set folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark drop the shuffle files of plans that nothing refers to any more."""
    gc.collect()
    spark._jvm.System.gc()


# Paths written in the innermost ``temporary_tables`` block: those that go at its end, and
# those that outlive it.
_written: ContextVar[tuple[list[str], list[str]] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work tables written inside the block when it ends. Those stored to
    ``keep`` stay until the block around it ends, if there is one. Frames that still read
    removed tables must not be used any more."""
    outer, (temporary, kept) = _written.get(), ([], [])
    token = _written.set((temporary, kept))
    try:
        yield
    finally:
        _written.reset(token)
        if outer is not None:
            outer[0].extend(kept)
        for path in temporary:
            remove_work_table(spark, path)
        free_shuffles(spark)


def stored(df: DataFrame, kind: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back: later steps
    start from the files, not from the plan behind them, also after the loss of
    an executor."""
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    if _written.get() is not None:
        _written.get()[keep].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_few(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be sent to every executor only if they are counted to be
    few. The rows must be short: a key and a small value."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def map_texts(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
              schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``df.mapInPandas`` with batches bounded in bytes as well as in rows."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    return df.mapInPandas(fn, schema)
