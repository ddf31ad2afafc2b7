import math
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

RAW_TABLES = ("churn_labels", "member_split", "claims", "web_visits", "app_usage")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from churnlift.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", 4, app_name="churnlift-tests", checkpoint_dir=work)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 7)
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    return v


def rows_of(pdf, cols):
    return sorted((tuple(norm(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, con, sql):
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    cols = list(a.columns)
    assert list(b.columns) == cols
    assert len(a) == len(b)
    assert rows_of(a, cols) == rows_of(b, cols)
