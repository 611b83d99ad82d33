"""Reading headed CSV deliveries.

Columns are taken by header name. The flights reader reads every field as
text and casts the known columns by name, so airport codes such as 10135 stay
text with their leading zeros, while times such as 0005 become the integer 5.
``enforceSchema`` is off, so a file whose header disagrees with the others
fails the read instead of being mapped by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import FLIGHT_COLUMNS


def csv_scan_file(spark: SparkSession, prefix: str, name: str, infer_schema: bool = True
                  ) -> DataFrame:
    """Read ``<prefix><name>`` as a headed CSV, inferring types unless told not to."""
    return csv_scan_path(spark, prefix + name, infer_schema)


def csv_scan_path(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Read a headed CSV file, folder or glob; an empty field is null, a doubled quote is one quote."""
    return (spark.read.option("header", True).option("inferSchema", infer_schema)
            .option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path))


def with_flight_types(raw: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Cast the flights columns present to their types by name; extra columns stay as read.

    ``required`` (all 31 flights columns by default) must be present; a
    missing one fails with a clear error before any job runs.
    """
    present = {c.upper(): c for c in raw.columns}
    needed = required if required is not None else [name for name, _ in FLIGHT_COLUMNS]
    missing = [name for name in needed if name not in present]
    if missing:
        raise ValueError(f"flights input lacks required columns: {', '.join(missing)}")
    kinds = dict(FLIGHT_COLUMNS)
    return raw.select(*[
        F.col(f"`{c}`").cast(kinds[c.upper()]).alias(c.upper()) if c.upper() in kinds
        else F.col(f"`{c}`") for c in raw.columns])


def read_flights_csv(spark: SparkSession, path: str, required: list[str] | None = None
                     ) -> DataFrame:
    """Read a flights CSV delivery (file, folder or glob) with the flights types by name."""
    return with_flight_types(csv_scan_path(spark, path, infer_schema=False), required)


def read_dimension_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an airlines or airports CSV; codes and names stay text, coordinates become doubles."""
    raw = csv_scan_path(spark, path, infer_schema=False)
    doubles = {"LATITUDE", "LONGITUDE"}
    return raw.select(*[F.col(f"`{c}`").cast("double").alias(c) if c.upper() in doubles
                        else F.col(f"`{c}`") for c in raw.columns])
