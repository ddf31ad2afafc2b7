"""Structured Streaming jobs that keep member features and drop counts current.

Raw tables arrive as Parquet files in a source folder, read in arrival order
a few files per micro-batch. Cleaning is stateless and runs unchanged on
streams. Per-member aggregates live in Spark's state store inside the
checkpoint, so a stopped job restarts where it left off: no row is lost or
counted twice. No watermark is set, because late rows (earlier times arriving
after newer ones) must still count; the state therefore holds one row per
member, the size of the output table itself. Each micro-batch appends its changed
members to the target, which :func:`churnlift.streaming.keyed_table.read_table` reads.

For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnlift.constants import DEFAULT_CUTOFF, HEALTH_TITLES, MISSING_AGE, RAW_SCHEMAS
from churnlift.functions.timeparse import days_before
from churnlift.operators import cleaning
from churnlift.streaming import keyed_table

PREFIX = {"claims": "dx", "web_visits": "wv", "app_usage": "au"}
TIME_COLUMN = {"claims": "diagnosis_date", "web_visits": "timestamp", "app_usage": "timestamp"}
SEQUENCE = "delivery_seq"


def raw_schema(table: str, with_sequence: bool = False) -> StructType:
    ddl = ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[table])
    if with_sequence:
        ddl += f", `{SEQUENCE}` bigint"
    return StructType.fromDDL(ddl)


def raw_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1,
               with_sequence: bool = False) -> DataFrame:
    """A raw table arriving as Parquet files in ``source_dir``, oldest first."""
    return (spark.readStream.schema(raw_schema(table, with_sequence))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _start(frame: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(batch, target, batch_id)

    return (frame.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def event_features_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, target: str,
                          cutoff: str = DEFAULT_CUTOFF, files_per_batch: int = 1,
                          titles: tuple[str, ...] = HEALTH_TITLES) -> StreamingQuery:
    """Start keeping ``<p>_count, first_<p>_dt, last_<p>_dt`` per member of one
    event table (claims, web_visits or app_usage) current in ``target``.

    Runs until every file present has been processed, then stops; start it
    again with the same checkpoint to take in newer files.
    """
    p = PREFIX[table]
    ts = TIME_COLUMN[table]
    events = cleaning.clean_table(raw_stream(spark, source_dir, table, files_per_batch), table, None, titles)
    agg = events.groupBy("member_id").agg(
        F.count(F.lit(1)).alias(f"{p}_count"), F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    out = agg.select("member_id", f"{p}_count",
                     days_before("_first", cutoff).alias(f"first_{p}_dt"),
                     days_before("_last", cutoff).alias(f"last_{p}_dt"))
    return _start(out, target, checkpoint, f"{p}_features")


def feature_matrix_stream(spark: SparkSession, sources: dict[str, str], checkpoint: str, target: str,
                          cutoff: str = DEFAULT_CUTOFF, files_per_batch: int = 1) -> StreamingQuery:
    """Start keeping the member feature table current from four streams.

    ``sources`` maps ``churn_labels``, ``claims``, ``web_visits`` and
    ``app_usage`` to their source folders. Label files carry a
    ``delivery_seq`` column numbering rows in delivery order; of a member's
    clean label rows, the one delivered last sets churn, outreach and tenure.
    Event columns count all of the member's clean events, whether they arrive
    before or after the label. Members without a clean label row stay out.
    """
    lab = cleaning.with_drop_reason(
        raw_stream(spark, sources["churn_labels"], "churn_labels", files_per_batch, with_sequence=True)
        .withColumn("_seq", F.col(SEQUENCE)),
        cleaning.LABEL_RULES, carry=("_seq",),
    )
    lab = lab.where(F.col(cleaning.REASON).isNull())
    parts = [lab.select(
        "member_id", F.lit(3).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_t"),
        "churn", "outreach", days_before(F.col("_parsed_time"), cutoff).alias("_tenure"), "_seq")]
    for i, t in enumerate(("claims", "web_visits", "app_usage")):
        ev = cleaning.clean_table(raw_stream(spark, sources[t], t, files_per_batch), t)
        parts.append(ev.select(
            "member_id", F.lit(i).alias("_src"), F.col(TIME_COLUMN[t]).alias("_t"),
            F.lit(None).cast("int").alias("churn"), F.lit(None).cast("int").alias("outreach"),
            F.lit(None).cast("bigint").alias("_tenure"), F.lit(None).cast("bigint").alias("_seq")))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    aggs = [F.count_if(F.col("_src") == 3).alias("_labels"),
            F.max_by(F.struct("churn", "outreach", "_tenure"),
                     F.when(F.col("_src") == 3, F.col("_seq"))).alias("_label")]
    for i, p in enumerate(("dx", "wv", "au")):
        hit = F.col("_src") == i
        aggs += [F.count_if(hit).alias(f"{p}_count"),
                 F.min(F.when(hit, F.col("_t"))).alias(f"_{p}_lo"),
                 F.max(F.when(hit, F.col("_t"))).alias(f"_{p}_hi")]
    agg = union.groupBy("member_id").agg(*aggs).where(F.col("_labels") > 0)
    cols = ["member_id", F.col("_label.churn").alias("churn"), F.col("_label.outreach").alias("outreach"),
            F.col("_label._tenure").alias("signup_date_dt")]
    for p in ("dx", "wv", "au"):
        cols += [F.col(f"{p}_count"),
                 F.coalesce(days_before(f"_{p}_lo", cutoff).cast("double"), F.lit(MISSING_AGE)).alias(
                     f"first_{p}_dt"),
                 F.coalesce(days_before(f"_{p}_hi", cutoff).cast("double"), F.lit(MISSING_AGE)).alias(
                     f"last_{p}_dt")]
    return _start(agg.select(*cols), target, checkpoint, "feature_matrix")


def drop_audit_stream(spark: SparkSession, sources: dict[str, str], checkpoint: str, target: str,
                      files_per_batch: int = 1, titles: tuple[str, ...] = HEALTH_TITLES) -> StreamingQuery:
    """Start keeping per-table counts of rows read, dropped for nulls,
    dropped for invalid values and kept current as raw tables stream in."""
    parts = []
    for table, rules in cleaning.RULES.items():
        if table not in sources:
            continue
        marked = cleaning.with_drop_reason(raw_stream(spark, sources[table], table, files_per_batch), rules,
                                           None, titles)
        parts.append(marked.select(F.lit(table).alias("table"), F.col(cleaning.REASON).alias("_r")))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    r = F.col("_r")
    agg = union.groupBy("table").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(r == "null").alias("dropped_null"),
        F.count_if(r == "invalid").alias("dropped_invalid"), F.count_if(r.isNull()).alias("rows_kept"))
    return _start(agg, target, checkpoint, "drop_audit")


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed every file present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
