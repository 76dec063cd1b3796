"""ISO-8601 timestamp texts in the loader's format, both ways."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted form: date, upper-case T, time, optional 1-6 fraction
# digits, then Z or a +HH:MM / -HH:MM offset.  \z, unlike $, allows no newline after it.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: Column | str) -> Column:
    """The UTC instant an ISO text names; null for any other text, never an error.

    The pattern gate rejects spaces, surrounding white space, epoch numbers
    and words; ``try_cast`` then rejects impossible dates and times.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def iso_utc_column(ts: Column | str) -> Column:
    """A timestamp column as `iso_utc_text` writes one value; assumes a UTC session."""
    t = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.when(F.pmod(F.unix_micros(t), F.lit(1_000_000)) != 0, F.date_format(t, ".SSSSSS")).otherwise("")
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def iso_utc_text(value: dt.datetime) -> str:
    """``value`` in UTC as ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``.

    The fraction is left out when microseconds are zero, as Python's
    ``isoformat`` does.
    """
    if value.tzinfo is None:
        raise ValueError("run times must be timezone-aware datetimes")
    return value.astimezone(dt.timezone.utc).isoformat()
