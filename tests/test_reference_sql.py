"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import math

import duckdb
import pytest

from cadence import jobs
from cadence.reference_sql import QUERIES
from cadence.sources.tables import TABLES


def _duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, tables, name):
    got = getattr(jobs, name)(spark, tables)
    columns = got.columns
    ours = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_key)
    con = _duck(tables)
    result = con.execute(QUERIES[name])
    ref_columns = [d[0] for d in result.description]
    theirs = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
    assert columns == ref_columns
    assert len(ours) == len(theirs)
    assert ours == theirs
