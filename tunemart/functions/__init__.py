"""Column expressions used across the operators."""

from tunemart.functions.columns import (
    length_minutes,
    local_date,
    play_instant,
    play_key,
    release_day,
    web_url,
)

__all__ = ["length_minutes", "local_date", "play_instant", "play_key", "release_day", "web_url"]
