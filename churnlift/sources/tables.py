"""Reading the raw member, claims, web and app tables.

A data set is a folder holding one table per name, as Parquet
(``<folder>/<name>.parquet``) or as headered CSV (``<folder>/<name>.csv``);
readers without a stated format take the one that is there, Parquet first.
Columns are bound by name and cast to the raw layout in
:data:`churnlift.constants.RAW_SCHEMAS`; nothing is cleaned here. Columns of other
CSV tables get the types that their values have.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import RAW_SCHEMAS, REQUIRED_TABLES
from churnlift.sources.csv import cast_columns, column_types, read_csv_strings
from churnlift.sources.files import list_names

FORMATS = ("parquet", "csv")
# Their fields are keys, codes, dates and flags, which hold no line breaks, so that many
# tasks can share one CSV file.
ONE_LINE_TABLES = ("churn_labels", "member_split", "claims", "app_usage")


class MissingTableError(FileNotFoundError):
    """Raised before any work when a data set lacks a required table."""


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def _as_type(name: str, stored: str, wanted: str) -> Column:
    """A column cast to its raw type. Whole numbers may be stored as decimals,
    such as ``1.0``, which many tools write for number columns with gaps."""
    col = F.col(name)
    if stored == wanted:
        return col
    if wanted in ("int", "bigint"):
        if stored == "string":
            col = F.regexp_replace(col, r"\.0*$", "")
        elif stored in ("float", "double") or stored.startswith("decimal"):
            col = F.when(col == F.floor(col), col)
    return col.try_cast(wanted)


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """Select a raw table's known columns by name and cast each to its raw
    type. Text that does not fit a numeric column becomes null."""
    layout = RAW_SCHEMAS.get(name)
    if layout is None:
        return df
    present = set(df.columns)
    missing = [c for c, _ in layout if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    stored = dict(df.dtypes)
    return df.select(*[_as_type(c, stored[c], typ).alias(c) for c, typ in layout])


TEST_PREFIX = "test_"


def _load(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_strings(spark, path, multi_line=name not in ONE_LINE_TABLES)
    raise ValueError(f"unsupported format {fmt!r}")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).schema
    except AnalysisException:
        return False
    return True


def find_tables(spark: SparkSession, folder: str, fmt: str | None = None) -> list[str]:
    """Names of all tables in a data set folder, without the ``test_`` prefix."""
    named = [os.path.splitext(n) for n in list_names(spark, folder)]
    endings = [f".{f}" for f in ([fmt] if fmt else FORMATS)]
    return sorted({name.removeprefix(TEST_PREFIX) for name, ending in named if ending in endings})


def read_table(spark: SparkSession, folder: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table of a data set, conformed to its raw layout.

    A file named with the held-out split's ``test_`` prefix counts as the
    table; a folder holding both ``<name>`` and ``test_<name>`` is refused.
    """
    if fmt is None:
        try:
            return read_table(spark, folder, name, FORMATS[0])
        except AnalysisException as missing:
            try:
                return read_table(spark, folder, name, FORMATS[1])
            except AnalysisException:
                raise missing from None
    plain = table_path(folder, name, fmt)
    prefixed = table_path(folder, TEST_PREFIX + name, fmt)
    try:
        df = _load(spark, plain, name, fmt)
        df.schema
    except AnalysisException:
        df = _load(spark, prefixed, name, fmt)
        df.schema
    else:
        if _exists(spark, prefixed):
            raise ValueError(f"{folder} holds both {plain} and {prefixed} for table {name}")
    if fmt == "csv" and name not in RAW_SCHEMAS:
        return cast_columns(df, column_types(df))
    return conform_raw(df, name)


def read_tables(
    spark: SparkSession,
    folder: str,
    names: tuple[str, ...] | list[str],
    required: tuple[str, ...] | list[str] = REQUIRED_TABLES,
    fmt: str | None = None,
) -> dict[str, DataFrame]:
    """Read several raw tables, first checking that every required one exists.

    Resolving a reader lists its files, so a missing table fails here, before
    any plan is built or any job runs.
    """
    wanted = list(dict.fromkeys(list(names)))
    frames: dict[str, DataFrame] = {}
    missing = []
    for name in wanted:
        try:
            frames[name] = read_table(spark, folder, name, fmt)
        except AnalysisException:
            if name in required:
                missing.append(name)
    missing += [n for n in required if n not in frames and n not in missing and n in wanted]
    if missing:
        raise MissingTableError(f"data set {folder} lacks required tables: {sorted(missing)}")
    return frames
