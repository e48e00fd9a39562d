"""Event-time text and UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 as producers write event_time: date, "T", time with an optional
# fraction of up to six digits, then "Z" or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_event_time(ts: Column | str | None = None) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The fraction has six digits and is left out when it is zero, like
    Python's ``datetime.isoformat()``.  The text is computed from the
    instant's microseconds, so the session time zone plays no part.
    ``ts`` defaults to the current time.
    """
    t = F.current_timestamp() if ts is None else _col(ts)
    micros = F.unix_micros(t)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(
        ((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
    frac = of_day % 1_000_000
    return F.format_string(
        "%sT%02d:%02d:%02d%s+00:00",
        day.cast("string"),
        (of_day / F.lit(3_600_000_000)).cast("long"),
        ((of_day / F.lit(60_000_000)).cast("long")) % 60,
        ((of_day / F.lit(1_000_000)).cast("long")) % 60,
        F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac)),
    )


def event_time_instant(text: Column | str) -> Column:
    """ISO-8601 event-time text as a UTC instant; null for other text.

    ``2026-03-01T21:00:00-03:00`` and ``2026-03-02T00:00:00Z`` give the same
    instant.  Impossible dates and times (Feb 30, hour 24) give null.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp_ltz"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(
        ((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
