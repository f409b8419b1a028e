"""Batch intake of landed JSON documents of all kinds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tunemart.plans.storage import write_table
from tunemart.sources.landing import KINDS, damaged_documents, parsed_documents, sound_documents

TABLES = {"poll": "play_polls", "artist": "artist_snapshots", "album": "album_snapshots"}


def take_in(texts: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write landed documents as tables and set damaged ones aside.

    ``texts`` has the documents of each kind (see ``landed_texts``).  Sound ones go to
    ``folder/play_polls``, ``folder/artist_snapshots`` and ``folder/album_snapshots``,
    damaged ones to ``folder/damaged_documents``, which is returned: kind, load_date,
    reason and document, one row per document however often it landed.
    """
    parsed = {kind: parsed_documents(texts[kind], kind) for kind in KINDS}
    for kind, documents in parsed.items():
        write_table(sound_documents(documents, kind), f"{folder}/{TABLES[kind]}", ["load_date"])
    damaged = reduce(DataFrame.unionByName, (damaged_documents(documents, kind) for kind, documents in parsed.items()))
    return write_table(damaged, f"{folder}/damaged_documents", ["kind"])
