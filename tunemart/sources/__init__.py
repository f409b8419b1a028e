"""Readers for the play tables and for landed JSON documents."""

from tunemart.sources.tables import (
    read_album_snapshots,
    read_artist_snapshots,
    read_play_polls,
    read_raw_plays,
    stage_plays,
    table_path,
)

__all__ = [
    "read_album_snapshots",
    "read_artist_snapshots",
    "read_play_polls",
    "read_raw_plays",
    "stage_plays",
    "table_path",
]
