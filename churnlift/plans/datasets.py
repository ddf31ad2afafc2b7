"""Loading a data set folder into raw and cleaned tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.constants import HEALTH_TITLES, REQUIRED_TABLES, SPLIT_TABLE
from churnlift.operators import cleaning
from churnlift.operators.cleaning import Window
from churnlift.sources.tables import find_tables, read_table, read_tables

log = logging.getLogger(__name__)


@dataclass
class Dataset:
    """Raw and cleaned tables of one data set, keyed by table name."""

    raw: dict[str, DataFrame]
    clean: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def labels(self) -> DataFrame:
        return self.clean["churn_labels"]

    @property
    def claims(self) -> DataFrame:
        return self.clean["claims"]

    @property
    def web(self) -> DataFrame:
        return self.clean["web_visits"]

    @property
    def app(self) -> DataFrame:
        return self.clean["app_usage"]

    @property
    def split(self) -> DataFrame:
        return self.clean[SPLIT_TABLE]


def load_dataset(
    spark: SparkSession,
    folder: str,
    with_split: bool = False,
    window: Window | None = None,
    titles: tuple[str, ...] = HEALTH_TITLES,
    fmt: str | None = None,
    extra_tables: tuple[str, ...] = (),
    window_web_visits: bool = True,
    find_others: bool = False,
) -> Dataset:
    """Read the four required tables (and ``member_split`` when asked),
    refusing a data set that lacks any of them, and clean each by its rules.

    An observation ``window`` applies to all three event tables; with
    ``window_web_visits=False`` web visits keep events outside it. Tables
    other than the known ones load uncleaned, CSV columns with the types of their values; ``find_others`` adds all that lie
    in the folder, with a warning for each.
    """
    if find_others:
        known = (*REQUIRED_TABLES, SPLIT_TABLE, *extra_tables)
        others = tuple(n for n in find_tables(spark, folder, fmt) if n not in known)
        for name in others:
            log.warning("%s: table %s has no cleaning rules and loads as it is", folder, name)
        extra_tables += others
    names = list(REQUIRED_TABLES) + ([SPLIT_TABLE] if with_split else []) + list(extra_tables)
    required = list(REQUIRED_TABLES) + ([SPLIT_TABLE] if with_split else [])
    raw = read_tables(spark, folder, names, required=required, fmt=fmt)
    ds = Dataset(raw=raw)
    for name, df in raw.items():
        if name in cleaning.RULES:
            w = None if (name == "web_visits" and not window_web_visits) else window
            ds.clean[name] = cleaning.clean_table(df, name, w, titles)
        else:
            ds.clean[name] = df
    return ds


def read_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def load_report(ds: Dataset, window: Window | None = None,
                titles: tuple[str, ...] = HEALTH_TITLES) -> DataFrame:
    """Rows read and kept per loaded table; tables without a cleaner keep all rows."""
    parts = []
    for name, df in ds.raw.items():
        if name in cleaning.RULES:
            parts.append(cleaning.drop_counts(df, cleaning.RULES[name], window, titles)
                         .select("table", "rows_read", "rows_kept"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows_read"))
                         .select(F.lit(name).alias("table"), "rows_read", F.col("rows_read").alias("rows_kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_dropped(report_rows: list) -> None:
    """Log one warning per table that lost rows to its cleaner."""
    for r in report_rows:
        dropped = r["rows_read"] - r["rows_kept"]
        if dropped:
            log.warning("%s: dropped %d of %d rows while cleaning", r["table"], dropped, r["rows_read"])
