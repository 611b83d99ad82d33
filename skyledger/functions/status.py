"""Expressions over the flight-status feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event received more than this many seconds after it happened is late.
LATE_AFTER_SECONDS = 2 * 60 * 60


def normalized_status(column: str = "STATUS") -> Column:
    """STATUS trimmed of spaces and upper-cased, so 'arrived ' and 'Arrived' are ARRIVED."""
    return F.upper(F.trim(F.col(column)))


def latency_micros() -> Column:
    """RECEIVED_TIME - EVENT_TIME in microseconds."""
    return F.unix_micros(F.col("RECEIVED_TIME")) - F.unix_micros(F.col("EVENT_TIME"))


def latency_seconds() -> Column:
    """Delivery latency in seconds as a double, microseconds kept."""
    return latency_micros() / F.lit(1_000_000.0)


def is_late(limit_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """True when the event arrived more than ``limit_seconds`` after it happened."""
    return latency_micros() > F.lit(limit_seconds * 1_000_000)
