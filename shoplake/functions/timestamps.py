"""Timestamp parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exactly yyyy-MM-dd HH:mm:ss: no T, no fraction, no zone, no padding.
_LANDING_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# An ISO-8601 instant with an offset (Z or +hh:mm), optional fraction.
_INSTANT_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z")

# JSON options that render instants as ISO-8601 UTC with six fraction digits and +00:00,
# whatever the session time zone.
UTC_INSTANTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}


def parse_landing_ts(text: Column) -> Column:
    """Landing text to ``timestamp_ntz``; anything but a real calendar time in
    the exact landing format becomes null. No zone shift."""
    text = text.cast("string")
    return F.when(text.rlike(_LANDING_TS_SHAPE), text.try_cast("timestamp_ntz"))


def landing_ts_unparseable(text: Column) -> Column:
    """True for non-null text that :func:`parse_landing_ts` turns into null."""
    return text.isNotNull() & parse_landing_ts(text).isNull()


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant with an offset to a (UTC-based) timestamp, else null."""
    return F.when(text.rlike(_INSTANT_SHAPE), text.try_cast("timestamp"))
