"""Reading the flight tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FlightTables:
    """Lazy handles on the flight tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @property
    def airlines(self) -> DataFrame:
        return self.table("airlines")

    @property
    def airports(self) -> DataFrame:
        return self.table("airports")

    @property
    def flight_files(self) -> DataFrame:
        return self.table("flight_files")

    @property
    def flight_status(self) -> DataFrame:
        return self.table("flight_status")


def table_stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path the streaming file source accepts for table ``name``.

    The streaming source watches folders. A table kept as a single file is
    addressed by a one-file glob, so the same jobs run over a folder that new
    files keep arriving in and over a table written once.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, folder: str, name: str, schema,
                      files_per_batch: int = 1000) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream, up to ``files_per_batch`` files at a time."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_stream_path(spark, folder, name)))
