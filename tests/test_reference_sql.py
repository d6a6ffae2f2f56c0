"""Queries whose result plain SQL can state, compared with DuckDB running that SQL."""

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from eventloom.plans.oracles import reference_queries

QUERIES = reference_queries()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    fn, sql = QUERIES[name]
    df = fn(spark, data_dir)
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    res = duck(data_dir).execute(sql)
    ref_cols = [d[0] for d in res.description]
    assert ref_cols == cols
    expected = Counter(tuple(norm(v) for v in row) for row in res.fetchall())
    assert got == expected
