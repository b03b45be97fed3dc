import math
import os
import tempfile

import pytest

from loadgauge.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sql: str, tables_dir: str, names=("runs", "samples", "analysis_responses", "api_docs", "test_plans")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        path = os.path.join(tables_dir, f"{n}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import pandas as pd
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_pandas(pdf, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(actual, expected, label=""):
    def key(t):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    a = sorted((tuple(_norm(x) for x in t) for t in actual), key=key)
    e = sorted((tuple(_norm(x) for x in t) for t in expected), key=key)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{label}: {x} != {y}"
