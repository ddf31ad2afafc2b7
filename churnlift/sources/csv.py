"""Headered CSV in and out.

CSV binds columns by position unless told otherwise, its default escape is a
backslash and it trims spaces on write; each of these silently corrupts text
such as page titles with leading spaces or descriptions with quotes. These
helpers read every field as text by header name and cast by name, use
doubled-quote escaping, and keep surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_FILE = 200_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_strings(spark: SparkSession, path: str, null_value: str = "", multi_line: bool = True) -> DataFrame:
    """Every column of a headered CSV data set as text, named by its header.

    Fields equal to ``null_value`` read as null. With the default, empty text
    also reads as null; data written with a marker such as ``\\N`` keeps
    empty text and nulls apart.

    One task reads each file whole, since fields may hold line breaks. With
    ``multi_line=False`` they may not, and many tasks share a large file.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("nullValue", null_value)
        .csv(path)
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType | str,
                       null_value: str = "") -> DataFrame:
    """Read a headered CSV data set and return ``schema``'s columns, in
    ``schema``'s order, each found by header name and cast to its type.

    Columns may be stored in any order. Numeric text that does not parse
    becomes null rather than failing the job.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = read_csv_strings(spark, path, null_value)
    header = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(
        *[
            (F.col(f"`{f.name}`") if f.dataType.simpleString() == "string"
             else F.col(f"`{f.name}`").try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"(?i)^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)$"


def column_types(raw: DataFrame) -> list[tuple[str, str, int, int]]:
    """Name, type, rows and nulls of every text column, the type read off all its values.

    A column is ``bigint`` if each value is a whole number within 64 bits, ``double`` if each
    is a number, else ``string``, also without values. Dates and padded numbers stay text.
    """
    cols = {name: F.col(f"`{name.replace('`', '``')}`") for name in raw.columns}
    whole = [F.count_if(c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull()) for c in cols.values()]
    number = [F.count_if(c.rlike(_NUMBER)) for c in cols.values()]
    found = raw.agg(F.count("*"), *[F.count(c) for c in cols.values()], *whole, *number).first()
    rows, n = found[0], len(cols)
    types = []
    for i, name in enumerate(cols):
        values, as_whole, as_number = found[1 + i], found[1 + n + i], found[1 + 2 * n + i]
        kind = "string" if not values or as_number < values else "bigint" if as_whole == values else "double"
        types.append((name, kind, rows, rows - values))
    return types


def cast_columns(raw: DataFrame, types: list[tuple[str, str, int, int]]) -> DataFrame:
    """``raw`` with the types that :func:`column_types` found."""
    return raw.select(*[F.col(f"`{name.replace('`', '``')}`").cast(kind).alias(name) for name, kind, _, _ in types])


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists",
              null_value: str = "", rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """Write a headered CSV data set (a folder of part files) at ``path``.

    No file holds more than ``rows_per_file`` rows, since a reader that allows line breaks
    in fields takes each file whole.

    Fields are quoted with doubled-quote escaping and surrounding spaces are
    kept; nulls are written as ``null_value`` (by default an empty unquoted
    field) and empty text as ``""``.
    """
    out = df.select(*columns) if columns else df
    (
        out.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", null_value)
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .csv(path)
    )
