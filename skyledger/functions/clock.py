"""Clock and calendar values of the on-time data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_to_minutes(column: str | Column) -> Column:
    """Local HHMM clock value (705 is 07:05) as minutes after midnight."""
    c = F.col(column) if isinstance(column, str) else column
    return (c / 100).cast("int") * 60 + c % 100


def flight_date(year: str = "YEAR", month: str = "MONTH", day: str = "DAY") -> Column:
    """The flight's calendar date; null when the parts are not a real date."""
    midnight = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day),
                                        F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(midnight)
