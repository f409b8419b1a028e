"""Property tests: the Spark operators agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import raw_rows
from tunemart.operators import scd2
from tunemart.operators.keys import first_load_per_key

DAYS = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(6)]
NAMES = st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", "a "]))
POPS = st.one_of(st.none(), st.integers(-1, 101))

# Made-up raw rows for the properties: a few keys, ids, names and days, with NULLs.
ROWS = st.lists(
    st.fixed_dictionaries({
        "time_track_key": st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3"])),
        "track_id": st.one_of(st.none(), st.sampled_from(["T1", "T2"])),
        "track_name": NAMES,
        "track_popularity": POPS,
        "date_appended": st.one_of(st.none(), st.sampled_from(DAYS)),
    }),
    max_size=12,
)

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _key(v):
    """Sort key with NULL lowest, as the operators compare."""
    return (v is not None, v if v is not None else 0)


def _text_key(v):
    return (v is not None, v.encode("utf-8") if v is not None else b"")


@SLOW
@given(rows=ROWS)
def test_first_load_per_key_matches_rule(spark, rows):
    df = raw_rows(spark, rows)
    got = {r.time_track_key: r.asDict() for r in first_load_per_key(df).collect()}
    cols = [c for c in df.columns if c not in ("time_track_key", "date_appended")]
    want = {}
    for r in rows:
        k = r["time_track_key"]
        if k is None:
            continue
        full = {c: r.get(c) for c in df.columns}
        rank = ((r["date_appended"] is not None, -(r["date_appended"].toordinal()) if r["date_appended"] else 0),
                [(_text_key(full[c]) if isinstance(full[c], str) or full[c] is None else _key(full[c])) for c in cols])
        if k not in want or rank > want[k][0]:
            want[k] = (rank, full)
    assert set(got) == set(want)
    for k, (_, full) in want.items():
        assert got[k] == full


@SLOW
@given(rows=ROWS, split=st.sampled_from(DAYS))
def test_increment_after_any_split_equals_full_build(spark, rows, split):
    df = raw_rows(spark, rows)
    full = scd2.build_dimension(df, scd2.TRACKS)
    first = spark.createDataFrame(
        scd2.build_dimension(df.where(df.date_appended <= split), scd2.TRACKS).collect(), full.schema)
    refreshed = scd2.scd2_increment(first, df.where(df.date_appended > split), scd2.TRACKS)
    assert sorted(map(tuple, refreshed.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    opens = {}
    for r in full.collect():
        opens[r.track_id] = opens.get(r.track_id, 0) + (r.valid_to is None)
    assert all(v == 1 for v in opens.values())
