"""Polls that land as JSON text: parsing, quarantine and a stream that restarts."""

from __future__ import annotations

import json
import tempfile

from tests.helpers import d
from tunemart.sources.landing import parse_play_documents


def _item(second, track="T1", **changes):
    """A made-up play of 2024-06-02."""
    album = {"id": "B1", "name": "Café \"live\"", "external_urls": {"web": "u"}, "artists": [{"id": "A1", "name": "A"}]}
    return {"played_at": f"2024-06-02T20:00:{second:02}Z", "track": {"id": track, "name": "n", "duration_ms": 1000, "album": album} | changes}


def test_only_whole_objects_give_items(spark):
    # Made-up documents, some of them damaged.
    good = {"new_field": [1, {"x": None}], "items": [_item(1), _item(2, duration_ms="long")], "load_date": "2024-06-02"}
    texts = {
        "plain": json.dumps(good), "spaced": "\n " + json.dumps(good, indent=3, ensure_ascii=False) + "\n", "empty object": "{}",
        "broken": json.dumps(good)[:-30], "last brace": json.dumps(good)[:-1], "text after": json.dumps(good) + " x", "two": json.dumps(good) * 2,
        "two with comma": "{}, {}", "list": "[{}]", "number": "5", "nothing": "", "null": None,
    }
    rows = {r.document: r for r in parse_play_documents(spark.createDataFrame(list(texts.items()), "document string, text string")).collect()}
    assert {name for name, row in rows.items() if row["items"] is not None} == {"plain", "spaced", "empty object"}
    assert rows["empty object"]["items"] == [] and rows["empty object"].load_date is None
    assert rows["plain"]["items"] == rows["spaced"]["items"] and rows["plain"].load_date == d("2024-06-02")
    first, second = rows["plain"]["items"]
    assert (first.track.album.name, first.track.duration_ms, first.track.popularity) == ("Café \"live\"", 1000, None)
    assert second.track.id == "T1" and second.track.duration_ms is None
