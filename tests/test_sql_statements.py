"""Each job with a ``<NAME>_SQL`` statement beside it returns what DuckDB returns for it."""

from __future__ import annotations

import math

import duckdb
import pytest

from tunemart.plans import marts, polls, repairs, reports

TABLES = ("raw_plays", "play_polls", "artist_snapshots", "album_snapshots")
MODULES = (marts, reports, polls, repairs)
JOBS = sorted(
    ((module, name)
     for module in MODULES
     for name in dir(module)
     if not name.startswith("_") and hasattr(module, f"{name.upper()}_SQL") and callable(getattr(module, name))),
    key=lambda job: job[1],
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


def test_every_statement_is_checked():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_statement(spark, data_dir, duck, module, name):
    df = getattr(module, name)(spark, f"{data_dir}/sf0.001")
    res = duck.execute(getattr(module, f"{name.upper()}_SQL"))
    assert df.columns == [c[0] for c in res.description]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert got == want
