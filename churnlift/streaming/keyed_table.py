"""Current rows by key, kept by streaming micro-batches as plain Parquet.

Each micro-batch appends only the rows that it changed, with its batch number; readers
take the latest row of each key. A batch that runs again after a failure appends rows
equal to those already there, which changes nothing for readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_number"


def upsert(updates: DataFrame, table: str, batch_id: int) -> None:
    """Add the rows changed by micro-batch ``batch_id``."""
    updates.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)


def read_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """The latest row of each key, or None before the first micro-batch."""
    try:
        changes = spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    columns = [c for c in changes.columns if c != BATCH]
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), BATCH).alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*columns)
