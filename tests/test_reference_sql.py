"""Each query with reference SQL beside its code equals that SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

import daybook
from daybook import jobs

TABLES = ("daily_customers", "daily_orders", "daily_items", "landing_events", "queue_messages", "outbox_sends")
SQL_FILES = sorted(Path(daybook.__file__).parent.rglob("*.sql"))


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_equals_reference_sql(spark, folder, sql_file):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    result = con.execute(sql_file.read_text())
    want = result.fetchall()
    want_cols = [d[0] for d in result.description]
    df = getattr(jobs, sql_file.stem)(spark, str(folder))
    assert df.columns == want_cols
    assert _key(df.collect()) == _key(want)
