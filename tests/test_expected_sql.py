"""Jobs return what the SQL beside them states, run by DuckDB over the same tables."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from blotter import jobs
from blotter.jobs import cleaning, loading, reports, series, streams

SQL = {p.stem: p for p in (Path(jobs.__file__).parent / "sql").glob("*.sql")}


def job(name):
    return next(getattr(m, name) for m in (cleaning, loading, reports, series, streams) if hasattr(m, name))


def plain(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def in_order(rows):
    return sorted((plain(tuple(r)) for r in rows), key=lambda r: [(x is None, str(type(x)), str(x) if isinstance(x, tuple) else x) for x in r])


def same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def test_sql_is_found():
    assert SQL


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_sql(spark, sf001, name):
    tables = duckdb.connect()
    for path in Path(sf001).glob("*.parquet"):
        tables.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    expected = tables.execute(SQL[name].read_text(encoding="utf-8"))
    columns = [c[0] for c in expected.description]
    found = job(name)(spark, sf001)
    assert found.columns == columns
    found, expected = in_order(found.collect()), in_order(expected.fetchall())
    assert len(found) == len(expected)
    assert [(a, b) for a, b in zip(found, expected, strict=True) if not same(a, b)] == []
