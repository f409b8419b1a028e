"""Readers for JSON documents as the web API returns them.

A landing folder holds ``load_date=YYYY-MM-DD`` folders of text files, with one
document per file or, in bulk deliveries, one per line.  A document that breaks off,
or that is an error answer instead, would read as an empty row; it is set aside with
its text and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunemart import schemas

# Per kind of document: the layout of its table, and the field without which it says nothing.
KINDS = {
    "poll": (schemas.PLAY_POLLS_READ, "items"),
    "artist": (schemas.ARTIST_SNAPSHOTS, "id"),
    "album": (schemas.ALBUM_SNAPSHOTS, "id"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}




def landed_texts(spark: SparkSession, path: str, one_per_file: bool = True) -> DataFrame:
    """The documents below a landing folder as text: document and load_date."""
    texts = spark.read.schema("value string, load_date date").text(path, wholetext=one_per_file)
    return texts.select(F.col("value").alias("document"), "load_date")


def parsed_documents(texts: DataFrame, kind: str) -> DataFrame:
    """Landed texts with the columns reason and fields.

    ``reason`` is ``unreadable`` if the text is not one whole JSON object, ``incomplete``
    if it lacks the field that its kind needs, and NULL for a sound document, whose
    values are in ``fields``.  A field of a wrong type is NULL.
    """
    schema, needed = KINDS[kind]
    inside = T.StructType([field for field in schema.fields if field.name != "load_date"])
    # A number after the text shows whether the text ends where its first object does.
    parts = F.from_json(F.concat(F.lit("["), "document", F.lit(",7]")), "array<string>", _STRICT_JSON)
    whole = F.when((F.size(parts) == 2) & (F.get(parts, 1) == "7") & F.col("document").rlike(r"^\s*\{"), F.get(parts, 0))
    read = texts.withColumn("whole", whole).withColumn("fields", F.from_json("whole", inside, _STRICT_JSON))
    reason = F.when(F.col("whole").isNull(), "unreadable").when(F.col(f"fields.{needed}").isNull(), "incomplete")
    return read.select("document", "load_date", reason.alias("reason"), "fields")


def sound_documents(parsed: DataFrame, kind: str) -> DataFrame:
    """The sound ones of ``parsed_documents`` in the layout of their table."""
    return parsed.where(F.col("reason").isNull()).select("fields.*", "load_date").select(*KINDS[kind][0].names)


def damaged_documents(parsed: DataFrame, kind: str) -> DataFrame:
    """The others: kind, load_date, reason and document."""
    return parsed.where(F.col("reason").isNotNull()).select(F.lit(kind).alias("kind"), "load_date", "reason", "document")


def read_play_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Sound recently-played documents, in the ``play_polls`` layout."""
    return sound_documents(parsed_documents(landed_texts(spark, path), "poll"), "poll")


def read_artist_documents(spark: SparkSession, path: str) -> DataFrame:
    """Sound artist documents, in the ``artist_snapshots`` layout."""
    return sound_documents(parsed_documents(landed_texts(spark, path), "artist"), "artist")


def read_album_documents(spark: SparkSession, path: str) -> DataFrame:
    """Sound album documents, in the ``album_snapshots`` layout."""
    return sound_documents(parsed_documents(landed_texts(spark, path), "album"), "album")


def parse_play_documents(texts: DataFrame) -> DataFrame:
    """Recently-played documents (``document``, ``text``) in the ``play_polls`` layout, with ``document`` and ``text``.

    ``items`` is NULL where the text is not one whole JSON object, so a document
    that breaks off gives no play at all; an object without items has an empty
    list.  Items are read one by one: a missing field, or one of the wrong type,
    is NULL and leaves the other items alone.  ``poll_id`` is a hash of ``document``.
    """
    # Inside brackets, text after the object or a second object shows as an error or a second element.
    wrapped = F.concat(F.lit("["), F.col("text"), F.lit("]"))
    found = F.from_json(wrapped, "array<struct<load_date: string, items: string>>", _STRICT_JSON)
    whole = F.when((F.size(found) == 1) & F.col("text").rlike(r"^\s*\{"), F.get(found, 0))
    items = F.coalesce(F.from_json("whole.items", "array<string>", _STRICT_JSON), F.array().cast("array<string>"))
    return texts.withColumn("whole", whole).select(
        F.xxhash64("document").alias("poll_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.try_to_date("whole.load_date", "yyyy-MM-dd").alias("load_date"),
        F.when(F.col("whole").isNotNull(), F.transform(items, lambda item: F.from_json(item, schemas.PLAY_ITEM_READ, _STRICT_JSON))).alias("items"),
        "document", "text",
    )
