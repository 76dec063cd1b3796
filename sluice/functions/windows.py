"""The 10-minute load-time window and its run id.

A window is the half-open range ``[W, W + 10 minutes)`` of ``loaded_at``,
where ``W`` is a whole multiple of ten minutes since 1970-01-01 UTC.  Its run
id is ``"w"`` followed by ``W`` as ``yyyyMMddHHmm`` in UTC.  The id is a pure
function of the window, so a rerun lands on the same partition and replaces
its own earlier output.  Column expressions here assume a UTC session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_MINUTES = 10
WINDOW_MICROS = WINDOW_MINUTES * 60 * 1_000_000
WINDOW = dt.timedelta(minutes=WINDOW_MINUTES)
RUN_ID_FORMAT = "yyyyMMddHHmm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str) -> Column:
    """Start of the window holding timestamp ``ts`` (exact integer arithmetic)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(WINDOW_MICROS)))


def window_end(start: Column | str) -> Column:
    return _col(start) + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")


def run_id(start: Column | str) -> Column:
    """Run id of the window starting at ``start``; seconds and fractions are ignored."""
    return F.concat(F.lit("w"), F.date_format(_col(start), RUN_ID_FORMAT))


def window_run_id(ts: Column | str) -> Column:
    """Run id of the window that holds timestamp ``ts``."""
    return run_id(window_start(ts))


def on_grid(ts: Column | str) -> Column:
    """True when ``ts`` is exactly a window boundary."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(WINDOW_MICROS)) == 0


def utc_instant(value: dt.datetime) -> dt.datetime:
    """``value`` converted to UTC; naive datetimes are rejected."""
    if value.tzinfo is None or value.utcoffset() is None:
        raise ValueError("window bounds must be timezone-aware datetimes")
    return value.astimezone(dt.timezone.utc)


def derive_run_id(start: dt.datetime) -> str:
    """Driver-side run id of the window starting at ``start``."""
    return "w" + utc_instant(start).strftime("%Y%m%d%H%M")


def require_on_grid(start: dt.datetime) -> dt.datetime:
    """Return ``start`` in UTC, or raise if it is not a window boundary."""
    utc = utc_instant(start)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if (utc - epoch) % WINDOW != dt.timedelta(0):
        raise ValueError(f"window start {start.isoformat()} is not on the {WINDOW_MINUTES}-minute grid")
    return utc
