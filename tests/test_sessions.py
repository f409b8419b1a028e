from __future__ import annotations

import datetime as dt
import random

from tunemart.operators.sessions import sessions


def _brute_force(plays, gap=dt.timedelta(minutes=30)):
    plays = sorted(plays, key=lambda p: (p[1], p[0]))
    out, cur = [], None
    for key, ts, track in plays:
        if cur is None or ts - cur["end"] > gap:
            cur = {"start": ts, "end": ts, "n": 0, "tracks": set()}
            out.append(cur)
        cur["end"] = ts
        cur["n"] += 1
        cur["tracks"].add(track)
    return {(s["start"], s["end"], s["n"], len(s["tracks"])) for s in out}


def test_sessions_match_sequential_scan(spark):
    # Made-up instants: exact 30-minute gaps, 30 min + 1 microsecond gaps, a session spanning many
    # gap-wide buckets, equal instants, and random spacing.
    t0 = dt.datetime(2024, 3, 1, 23, 50)
    plays = []
    for i in range(40):  # one long session: a play every 29 minutes
        plays.append((f"a{i}", t0 + dt.timedelta(minutes=29 * i), f"T{i % 3}"))
    t1 = t0 + dt.timedelta(days=2)
    plays += [("b0", t1, "X"), ("b1", t1 + dt.timedelta(minutes=30), "X"),
              ("b2", t1 + dt.timedelta(minutes=60, microseconds=1), "Y"), ("b3", t1 + dt.timedelta(minutes=60, microseconds=1), "Z")]
    rng = random.Random(5)
    t = t0 + dt.timedelta(days=5)
    for i in range(300):
        t += dt.timedelta(seconds=rng.choice([10, 200, 1799, 1800, 1801, 4000, 90000]))
        plays.append((f"r{i}", t, f"T{rng.randint(0, 9)}"))
    df = spark.createDataFrame(plays, "play_key string, played_ts timestamp, track_id string")
    got = {tuple(r) for r in sessions(df).select("session_start", "session_end", "plays", "tracks").collect()}
    assert got == _brute_force(plays)


def test_streaks_of_consecutive_days(spark):
    from tunemart.operators.metrics import streaks

    # Made-up play days: runs of 3, 1 and 40 days (a long chain), with gaps between.
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in (0, 1, 2, 5)]
    days += [dt.date(2024, 4, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(f"k{i}", d, "T") for i, d in enumerate(days)] + [("extra", days[0], "T"), ("nul", None, "T")]
    fact = spark.createDataFrame(rows, "time_track_key string, played_at date, track_id string")
    got = {tuple(r) for r in streaks(fact).select("streak_start", "streak_end", "days", "plays").collect()}
    assert got == {
        (dt.date(2024, 3, 1), dt.date(2024, 3, 3), 3, 4),
        (dt.date(2024, 3, 6), dt.date(2024, 3, 6), 1, 1),
        (dt.date(2024, 4, 1), dt.date(2024, 5, 10), 40, 40),
    }
