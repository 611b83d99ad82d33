"""Route keys: direction-free pairs of airport codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_key(origin: str = "ORIGIN_AIRPORT", destination: str = "DESTINATION_AIRPORT"
              ) -> tuple[Column, Column]:
    """The (lo, hi) pair of the reports, by binary string order.

    When either end is null both comparisons are unknown, so both keys become
    the destination: all such rows share the pair (d, d). ``least`` and
    ``greatest`` would skip the null instead, which is why they are not used.
    """
    o, d = F.col(origin), F.col(destination)
    return F.when(o < d, o).otherwise(d), F.when(o > d, o).otherwise(d)


def undirected_pair(origin: str = "ORIGIN_AIRPORT", destination: str = "DESTINATION_AIRPORT"
                    ) -> tuple[Column, Column]:
    """(smaller code, larger code) of a route whose two ends are known."""
    o, d = F.col(origin), F.col(destination)
    return F.least(o, d), F.greatest(o, d)
