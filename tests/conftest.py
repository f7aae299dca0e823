from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from rivulet.session import build_session
from rivulet.sources.tables import TABLE_SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in list(TABLE_SCHEMAS):
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _close(x, y) -> bool:
    """Equal, or floats that differ only in their last digits."""
    return x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9))


def normalise(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(None if (x is None or (np.ndim(x) == 0 and not isinstance(x, (dict, tuple, str, bytes))
                                                  and pd.isna(x)))
                          else _norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns)
    a = normalise(got, columns)
    b = normalise(expected.rename(columns=str), columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y or all(map(_close, x, y)), f"first differing row: spark {x} vs expected {y}"
