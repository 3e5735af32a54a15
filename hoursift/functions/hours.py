"""UTC hours and their labels, independent of the session time zone.

An instant is a timestamp in epoch milliseconds, an hour number is a count of whole hours since the
epoch, and a label is the hour formatted as ``yyyy-MM-dd-HH``. Labels sort chronologically.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000

# Range of hours representable as labels: 0001-01-01-00 through 9999-12-31-23.
MIN_HOUR = -17_259_888
MAX_HOUR = 70_389_527

Instant = int | str | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LABEL_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}-(?:[01][0-9]|2[0-3])"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def hour_number(instant: Column) -> Column:
    """Convert epoch milliseconds to an hour number."""
    return floor_div(instant, HOUR_MS)


def hour_to_label(hour: Column) -> Column:
    """Format an hour number as a label; null outside years 1 to 9999."""
    day = F.date_from_unix_date(F.floor(hour / 24).cast("int")).cast("string")
    label = F.concat_ws("-", day, F.lpad(F.pmod(hour, 24).cast("string"), 2, "0"))
    return F.when(hour.between(MIN_HOUR, MAX_HOUR), label)


def hour_label(instant: Column) -> Column:
    """Format epoch milliseconds as an hour label; null outside years 1 to 9999."""
    return hour_to_label(hour_number(instant))


def _parse_label_date(label: Column) -> Column:
    well_formed = label.rlike(rf"\A{_LABEL_PATTERN}\z")
    return F.when(well_formed, F.substring(label, 1, 10).try_cast("date"))


def is_hour_label(label: Column) -> Column:
    """Check whether a string is a valid hour label. Never returns null."""
    return _parse_label_date(label).isNotNull()


def label_to_hour(label: Column) -> Column:
    """Convert a label to an hour number; null for invalid labels."""
    return F.unix_date(_parse_label_date(label)) * 24 + F.substring(
        label, 12, 2
    ).try_cast("long")


def label_to_epoch_ms(label: Column) -> Column:
    """Return the start of a labelled hour in epoch milliseconds; null for invalid labels."""
    return label_to_hour(label) * HOUR_MS


def is_label(text: str) -> bool:
    """Check whether a Python string is a valid hour label."""
    try:
        return bool(re.fullmatch(_LABEL_PATTERN, text)) and bool(
            datetime.fromisoformat(text[:10])
        )
    except ValueError:
        return False


def epoch_ms(instant: Instant) -> int:
    """Parse a time bound given as epoch milliseconds, a datetime, an hour label or ISO 8601 text.

    Times without a time zone are treated as UTC. Unsupported input raises ``ValueError``.
    """
    if isinstance(instant, str):
        if re.fullmatch("-?[0-9]+", instant):
            return int(instant)
        iso = f"{instant[:10]}T{instant[11:]}" if is_label(instant) else instant
        instant = datetime.fromisoformat(iso)
    if isinstance(instant, datetime):
        aware = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
        return (aware - _EPOCH) // timedelta(milliseconds=1)
    if isinstance(instant, int) and not isinstance(instant, bool):
        return instant
    raise ValueError(f"not an instant: {instant!r}")


def instant_to_label(instant: Instant) -> str:
    """Format a time bound as an hour label, clamped to years 1 to 9999."""
    hour = min(max(epoch_ms(instant) // HOUR_MS, MIN_HOUR), MAX_HOUR)
    hour_start = _EPOCH + timedelta(hours=hour)
    return f"{hour_start.date().isoformat()}-{hour_start.hour:02d}"


def labels_between(
    labels: Iterable[str], start: Instant | None, end: Instant | None
) -> list[str]:
    """Return the valid labels from the hour of ``start`` to the hour of ``end``, inclusive.

    A bound of ``None`` leaves that side unbounded.
    """
    start_label = instant_to_label(MIN_HOUR * HOUR_MS if start is None else start)
    end_label = instant_to_label(MAX_HOUR * HOUR_MS if end is None else end)
    return [
        label
        for label in labels
        if is_label(label) and start_label <= label <= end_label
    ]
