"""Built-in column expressions for play instants, keys and typed attributes.

All of them stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemart.session import PACIFIC

# ISO-8601 UTC text with 0, 3 or 6 fraction digits, e.g. 2024-06-02T17:56:36.042Z
PLAYED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3}|\.[0-9]{6})?Z\z"
_PLAYED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Key of the URL inside an ``external_urls`` map.
URL_KEY = "web"


def play_instant(text: Column) -> Column:
    """The played-at text as a UTC instant, NULL unless it has the strict form.

    The zone comes from the text, so the result does not depend on the
    session time zone; impossible dates (month 13) give NULL, not an error.
    """
    parsed = F.try_to_timestamp(text, F.lit(_PLAYED_AT_FORMAT))
    return F.when(text.rlike(PLAYED_AT_PATTERN), parsed)


def local_date(instant: Column, zone: str = PACIFIC) -> Column:
    """Calendar date of an instant in ``zone``, daylight saving applied."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), instant))


def play_key(instant: Column, track_id: Column) -> Column:
    """Whole epoch seconds, fraction digits without trailing zeros, track id.

    A whole second keeps a single ``0``: 08:00:00.120 gives ``...12`` and
    08:00:00 gives ``...0``.  NULL when the instant or the id is NULL.
    """
    seconds = F.unix_seconds(instant)
    fraction = F.lpad(F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string"), 6, "0")
    trimmed = F.regexp_replace(fraction, "0+$", "")
    digits = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    return F.concat(seconds.cast("string"), digits, track_id)


def web_url(urls: Column, key: str = URL_KEY) -> Column:
    """The URL stored under ``key`` in an ``external_urls`` map, NULL if absent."""
    return F.try_element_at(urls, F.lit(key))


def length_minutes(ms: Column) -> Column:
    """Milliseconds as minutes, rounded to 2 decimals with halves away from zero.

    The division runs in decimal so ties round exactly (8700 ms is 0.15).
    """
    return F.round(ms.cast("decimal(20,0)") / F.lit(60000), 2).cast("double")


def release_day(text: Column) -> Column:
    """Release text typed as a date.

    ``YYYY`` gives January 1, ``YYYY-MM`` the first of the month and
    ``YYYY-MM-DD`` that day; year 0000, any other text or an impossible date
    give NULL.
    """
    day = (
        F.when(text.rlike(r"^[0-9]{4}$"), F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    )
    return F.when(~text.startswith("0000"), day)
