"""Window arithmetic on epoch milliseconds and report formatting.

Windows are half-open ``[start, end)`` and aligned to the epoch, so a
window's start is a multiple of its slide. Integer arithmetic on BIGINT
milliseconds keeps the grouping keys exact and cheap to hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
#: Epoch seconds this far from zero or farther are other units or damaged values.
SECONDS_LIMIT = 100_000_000_000


def in_seconds(column: str) -> Column:
    """Whether a time is plausible as epoch seconds, so that it can be turned into microseconds; null for null."""
    return F.col(column).between(1 - SECONDS_LIMIT, SECONDS_LIMIT - 1)


def floor_to(ms: Column, step_ms: int) -> Column:
    """Greatest multiple of ``step_ms`` at or below ``ms`` (also for negatives)."""
    return ms - F.pmod(ms, F.lit(step_ms).cast("bigint"))


def slot_of(ms: Column, step_ms: int) -> Column:
    """Index of the ``step_ms`` slot that holds ``ms``."""
    return F.call_function("div", floor_to(ms, step_ms), F.lit(step_ms).cast("bigint"))


def sliding_ends(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """``ARRAY<BIGINT>`` of the ends of every sliding window holding ``ms``.

    A window ``[end - size, end)`` holds ``ms`` when ``ms < end <= ms + size``;
    ends are multiples of ``slide_ms``.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    first = (slot_of(ms, slide_ms) + 1) * F.lit(slide_ms)
    return F.sequence(first, first + F.lit(size_ms - slide_ms), F.lit(slide_ms).cast("bigint"))


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session time zone; null beyond the range of dates."""
    day = slot_of(ms, DAY_MS)
    return F.date_from_unix_date(F.when(F.abs(day) < 2_932_897, day).try_cast("int"))


def render_ms(ms: Column) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss.SSS``.

    Built from the UTC date and the milliseconds into the day, so the text
    does not depend on the session time zone.
    """
    in_day = F.pmod(ms, F.lit(DAY_MS).cast("bigint"))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        (in_day / F.lit(HOUR_MS)).cast("int"),
        ((in_day % F.lit(HOUR_MS)) / F.lit(MINUTE_MS)).cast("int"),
        ((in_day % F.lit(MINUTE_MS)) / F.lit(1000)).cast("int"),
        (in_day % F.lit(1000)).cast("int"),
    )
    return F.concat_ws(" ", F.date_format(utc_date(ms), "yyyy-MM-dd"), clock)
