"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tunemart.operators.fact import build_fact
from tunemart.plans import marts, reports
from tunemart.plans.inputs import Inputs


def test_approx_unique_tracks_daily_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = build_fact(Inputs.open(spark, folder).raw).collect()
    exact = defaultdict(set)
    plays = Counter()
    for r in fact:
        if r.played_at is not None:
            plays[r.played_at] += 1
            if r.track_id is not None:
                exact[r.played_at].add(r.track_id)
    got = {r.played_at: r for r in reports.approx_unique_tracks_daily(spark, folder).collect()}
    assert set(got) == set(plays)
    for day, row in got.items():
        want = len(exact[day])
        assert row.plays == plays[day]
        assert (row.approx_tracks == 0) if want == 0 else abs(row.approx_tracks - want) <= 0.05 * want


def test_approx_popularity_quantiles_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = reports.approx_popularity_quantiles(spark, folder).collect()
    star = marts.star_join_as_of(spark, folder).where("played_at IS NOT NULL AND track_popularity IS NOT NULL")
    values = defaultdict(list)
    for r in star.select("played_at", "track_popularity").collect():
        values[r.played_at.replace(day=1)].append(r.track_popularity)
    assert {r.month for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tol


def test_approx_top_tracks_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = build_fact(Inputs.open(spark, folder).raw)
    counts = Counter(r.track_id for r in fact.select("track_id").collect() if r.track_id is not None)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    c10 = ordered[min(9, len(ordered) - 1)][1]
    got = {r.track_id: r.est_plays for r in reports.approx_top_tracks(spark, folder).collect()}
    assert len(got) == min(10, len(ordered))
    for track, c in counts.items():
        if c >= 1.02 * c10:
            assert track in got
        if c < 0.98 * c10:
            assert track not in got
    for track, est in got.items():
        assert abs(est - counts[track]) <= 0.01 * counts[track]


def test_heavy_hitters(spark):
    import random

    from tunemart.operators.ranking import approx_top

    # Made-up skewed plays: one hit, a few popular songs and a long tail.
    rng = random.Random(3)
    ids = ["hit"] * 3000 + [f"pop{i}" for i in range(12) for _ in range(300 - 10 * i)]
    ids += [f"tail{rng.randint(0, 4000)}" for _ in range(6000)] + [None] * 50
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "track_id string").repartition(6)
    counts = Counter(i for i in ids if i is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.track_id, int(r.est_plays)) for r in approx_top(df, "track_id", 10).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == want
    assert approx_top(df, "track_id", 10, error=0.0035).orderBy(F.desc("est_plays")).first().track_id == "hit"
