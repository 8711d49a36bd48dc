"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cargolens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "cargolens", "operators")
TABLES = ["shipment_orders", "state_geo", "factory_sites", "live_shipments", "upload_lines",
          "prediction_requests", "shipment_notes", "product_factory"]


def duckdb_query(data_dir: str, name: str):
    """Rows of the reference SQL ``name``, with the cleaned table as a CTE when needed."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    clean = open(os.path.join(SQL_DIR, "clean_orders.sql")).read().strip().rstrip(";")
    body = open(os.path.join(SQL_DIR, f"{name}.sql")).read().strip().rstrip(";")
    sql = body if name == "clean_orders" else with_clean(clean, body)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 3)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:19]
    return value


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _key(x) == _key(y)


def rows_equal(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Same multiset of rows; floats compared with a relative tolerance of 1e-9."""
    a = sorted(left, key=lambda r: repr(tuple(_key(v) for v in r)))
    b = sorted(right, key=lambda r: repr(tuple(_key(v) for v in r)))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(u, v) for u, v in zip(x, y)):
            return False, f"first difference: {x} != {y}"
    return True, ""


def with_clean(clean: str, body: str) -> str:
    """Prefix ``body`` with the cleaned table as a common table expression."""
    stripped = body.lstrip()
    lines = [ln for ln in stripped.splitlines() if not ln.startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:4].upper() == "WITH":
        return f"WITH clean_orders AS ({clean}),\n{text[4:].lstrip()}"
    return f"WITH clean_orders AS ({clean})\n{text}"
