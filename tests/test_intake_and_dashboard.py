"""Intake of landed JSON, and the published dashboard."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.helpers import as_set, d, raw_rows
from tunemart.plans import reports
from tunemart.plans.dashboard import publish, publish_dashboard
from tunemart.plans.intake import take_in
from tunemart.plans.marts import Star
from tunemart.sources.landing import landed_texts, parsed_documents, read_artist_documents, sound_documents


def test_damaged_documents_are_set_aside_with_a_reason(spark, tmp_path):
    whole = {"id": "a1", "name": "N\u00e9\n", "followers": {"total": 5, "href": None}, "genres": [], "fetched_at": "2024-06-01T10:00:00.123456Z", "new": {"x": [1]}}
    # Made-up landed texts: sound ones first, then damaged ones.
    sound = [json.dumps(whole), json.dumps(whole, indent=2).replace("\n", " "), " " + json.dumps(dict(reversed(whole.items()))) + " "]
    damaged = {json.dumps(whole)[:40]: "unreadable", "": "unreadable", "[]": "unreadable", "{} {}": "unreadable", '{"id": "a"}, {"id": "b"}': "unreadable",
               '{"id": "a"}] [{': "unreadable", '{"error": {"status": 429}}': "incomplete", '{"id": null}': "incomplete", "{}": "incomplete"}
    texts = spark.createDataFrame([(t, d("2024-06-01")) for t in [*sound, *damaged]], "document string, load_date date")
    parsed = parsed_documents(texts, "artist").cache()
    assert {(r.document, r.reason) for r in parsed.collect()} == {(t, None) for t in sound} | set(damaged.items())
    rows = sound_documents(parsed, "artist").collect()
    assert len(rows) == 3 and len({str(r) for r in rows}) == 1
    assert (rows[0].id, rows[0].name, rows[0].followers.total, rows[0].genres, rows[0].load_date) == ("a1", "N\u00e9\n", 5, [], d("2024-06-01"))
    polls = spark.createDataFrame([('{"poll_id": 1, "items": []}', d("2024-06-01")), ('{"poll_id": 2}', d("2024-06-01"))], texts.schema)
    aside = take_in({"poll": polls, "artist": texts, "album": texts.limit(0)}, str(tmp_path))
    assert aside.count() == len(damaged) + 1 and as_set(aside.where("kind = 'poll'"), "reason") == {("incomplete",)}
    assert spark.read.parquet(f"{tmp_path}/play_polls").count() == 1 and spark.read.parquet(f"{tmp_path}/artist_snapshots").count() == 3


def test_readers_leave_out_documents_that_break_off(spark, tmp_path):
    folder = tmp_path / "load_date=2024-06-01"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"id": "a1"}, indent=4))
    (folder / "b.json").write_text('{"id": "b')
    assert as_set(read_artist_documents(spark, str(tmp_path)), "id", "load_date") == {("a1", d("2024-06-01"))}
    assert landed_texts(spark, str(tmp_path)).count() == 2


def test_panels_agree_with_their_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r.panel, r.item): (r["rank"], r.label, r.value) for r in publish_dashboard(spark, folder).collect()}
    expected = {}
    for panel, value in (("unique_tracks", "unique_tracks"), ("unique_artists", "unique_artists"), ("total_listening_time", "total_minutes")):
        expected[panel, ""] = (None, None, getattr(reports, panel)(spark, folder).first()[value])
    for panel, value in (("popularity_over_time", "avg_track_popularity"), ("plays_in_latest_week", "plays")):
        expected |= {(panel, str(r.played_at)): (None, None, r[value]) for r in getattr(reports, panel)(spark, folder).collect()}
    for panel, key, name in (("top_tracks", "track_id", "track_name"), ("top_artists", "artist_id", "artist_name"), ("top_albums", "album_id", "album_name")):
        expected |= {(panel, r[key]): (r["rank"], r[name], r.plays) for r in getattr(reports, panel)(spark, folder).collect()}
    assert found == expected


def test_publishing_again_replaces_the_whole_table(spark, tmp_path):
    def star(*plays):
        # Made-up plays.
        return Star.from_raw(raw_rows(spark, [dict(time_track_key=f"k{i}", track_id=t, track_name=t, played_at=d("2024-01-01"), date_appended=d("2024-01-02")) for i, t in enumerate(plays)]))

    publish(star("T1", "T2", "T2"), str(tmp_path))
    for _ in range(2):
        found = publish(star("T3"), str(tmp_path))
        assert as_set(found.where("panel = 'top_tracks'"), "item", "rank", "value") == {("T3", 1, 1.0)}
    assert publish(star(), str(tmp_path)).where(F.col("rank").isNotNull()).isEmpty()
