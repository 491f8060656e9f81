"""Shared fixtures: one local Spark session, table folders, and a DuckDB runner for the result SQL."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from ticketlens.schema import TICKETS_SCHEMA

TABLES = ["tickets", "ticket_csv", "ticket_extract", "sheet_filters"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("ticketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tickets(spark, tmp_path):
    """Writes a tickets table from rows of a few columns; the others are null."""
    def write(**columns):
        rows = [dict(zip(columns, values, strict=True)) for values in zip(*columns.values(), strict=True)]
        full = [tuple({"ticket_number": str(i), "year": 2010, "month": 1, "hour": 9, **r}.get(f.name) for f in TICKETS_SCHEMA.fields)
                for i, r in enumerate(rows)]
        spark.createDataFrame(full, TICKETS_SCHEMA).write.parquet(str(tmp_path / "tickets.parquet"))
        return str(tmp_path)
    return write


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, cols) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_pandas(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str):
    cols = spark_df.columns
    expected = run_sql(base_dir, sql)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = rows_of_spark(spark_df, cols)
    want = rows_of_pandas(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
