"""Report and raw-table targets: any Spark data source, by folder, catalog name or connector table name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Formats that cannot hold arrays; arrays are written to them as JSON text.
FLAT_FORMATS = {"csv", "jdbc", "text"}


# Options that keep text exact in CSV files: doubled quotes, and spaces as they are.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


@dataclass(frozen=True)
class Target:
    """Where tables go: a connector with its options, and how it is told a table's name.

    With ``location`` each table is written to ``<location>/<name>``; with
    ``database`` it is saved as the catalog table ``<database>.<name>``.
    Without either, the connector itself knows its tables by name, as databases
    and warehouses do: the name is passed in the option ``table_option``, and all
    ``options`` reach the connector unchanged. Writes replace a table's contents.
    """

    format: str = "parquet"
    location: str | None = None
    database: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    table_option: str = "dbtable"

    def _prepared(self, df: DataFrame) -> DataFrame:
        if self.format not in FLAT_FORMATS:
            return df
        return df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                           if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                           else F.col(f.name) for f in df.schema.fields])

    def _options(self) -> dict:
        return {**(CSV_OPTIONS if self.format == "csv" else {}), **self.options}

    def write(self, df: DataFrame, name: str) -> None:
        writer = self._prepared(df).write.format(self.format).mode("overwrite").options(**self._options())
        if self.database:
            writer.saveAsTable(f"{self.database}.{name}")
        elif self.location:
            writer.save(f"{self.location.rstrip('/')}/{name}")
        else:
            writer.option(self.table_option, name).save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.database:
            return spark.table(f"{self.database}.{name}")
        reader = spark.read.format(self.format).options(**self._options())
        if self.location:
            return reader.load(f"{self.location.rstrip('/')}/{name}")
        return reader.option(self.table_option, name).load()


def write_tables(target: Target, tables: dict[str, DataFrame], parallel: int = 4) -> None:
    """Write independent tables to the target as concurrent Spark jobs.

    Each write is its own job; submitting them from a few threads lets the
    scheduler run them side by side instead of one after another. The first
    failure is raised after the others finish. Connectors that know tables by
    name are called one at a time and in the caller's thread, the only one in
    which Spark finds connectors written in Python.
    """
    if not (target.database or target.location):
        for name, df in tables.items():
            target.write(df, name)
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(target.write, df, name) for name, df in tables.items()]
        for future in futures:
            future.result()


def load_raw_tables(target: Target, tables: dict[str, DataFrame]) -> None:
    """Copy each input unchanged to the target under its name, replacing earlier contents."""
    write_tables(target, tables)


def publish_report(target: Target, report: DataFrame, name: str) -> None:
    """Replace the target table ``name`` with a report's rows."""
    target.write(report, name)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Bind each input to a session view name, replacing any earlier binding."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, statement: str) -> DataFrame:
    """Run a SQL statement over the registered views."""
    return spark.sql(statement)
