"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

from paddock.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("paddock-tests", cores=4, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_connection(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for file in os.listdir(source_dir):
        name, suffix = os.path.splitext(file)
        if suffix == ".parquet":
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{file}')")
    return con


def _order(row) -> tuple:
    """Rows by their exact values, then by their floats."""
    exact = [repr(v) for v in row if not isinstance(v, (float, Decimal))]
    return exact, [(v is not None and v == v, v if v == v else 0) for v in row if isinstance(v, (float, Decimal))]


def _same(a, b) -> bool:
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)):
        a, b = float(a), float(b)
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b if type(a) is type(b) else str(a) == str(b)


def assert_same_rows(df, sql: str, source_dir: str, columns: list[str] | None = None) -> int:
    """Compare a Spark result with a DuckDB query as multisets of rows (floats to ~1e-6)."""
    cols = columns or df.columns
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    con = duck_connection(source_dir)
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    idx = [[n.lower() for n in names].index(c.lower()) for c in cols]
    want = [tuple(row[i] for i in idx) for row in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_order)
    want.sort(key=_order)
    for g, w in zip(got, want):
        if not all(_same(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"first differing row: spark={g} duckdb={w}")
    return len(got)
