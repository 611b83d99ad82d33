"""Predicates and labels over the seven delay columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import CAUSE_DELAYS, SEVEN_DELAYS


def zero_delay() -> Column:
    """True when each of the seven delays is null or exactly 0.

    This is report 2's notion of "on time": a negative (early) delay fails.
    """
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(c), F.lit(0)) == 0 for c in SEVEN_DELAYS])


def delay_recorded() -> Column:
    """The reports' delay test in reduced form.

    The test reads, per column, ``x IS NOT NULL OR x != 0`` for six delays and
    ``x IS NULL OR x != 0`` for the late-aircraft delay. As a filter that keeps
    every row except those whose late-aircraft delay is exactly 0 while the
    other six delays are all null.
    """
    others = [c for c in SEVEN_DELAYS if c != "LATE_AIRCRAFT_DELAY"]
    any_other = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in others])
    return any_other | ~F.col("LATE_AIRCRAFT_DELAY").eqNullSafe(F.lit(0))


def any_real_delay() -> Column:
    """True when at least one of the seven delays is above 0 (nulls ignored)."""
    return F.coalesce(F.greatest(*[F.col(c) for c in SEVEN_DELAYS]) > 0, F.lit(False))


def any_cause_present() -> Column:
    """True when at least one of the five cause columns holds a value."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CAUSE_DELAYS])


def presence_label(column: str) -> Column:
    """The column's own name where it holds a value, null where it does not."""
    return F.when(F.col(column).isNotNull(), F.lit(column))


def coalesce_default(value: Column, default: str) -> Column:
    """Replace null with a constant text."""
    return F.coalesce(value, F.lit(default))


def ratio_percentage(numerator: Column, denominator: Column) -> Column:
    """``(numerator / denominator) * 100`` as a double, in that order, unrounded.

    The division is done first on purpose: ``a * 100 / b`` can give a
    different double. A zero denominator gives null instead of an error.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
