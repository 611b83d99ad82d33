"""Tables that change together: a store whose versions appear at once or not at all.

Every update writes new folders only and then adds one small file that lists
the folders of all tables. Readers follow the newest list, so a run that
stops halfway changes nothing, and running it again needs no cleaning up.
Folders that an update leaves alone are listed again, not copied.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """One state of the store: for each table the folders of its parts, by the parts' names."""

    number: int
    tables: dict[str, dict[str, str]]


class VersionedTables:
    """Parquet tables under ``root``, updated together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._versions = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        self._fs = self._versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._versions, f"{number:010d}.json")

    def current(self) -> Version:
        """The newest version; number 0 without tables if nothing is stored yet."""
        names = ([f.getPath().getName() for f in self._fs.listStatus(self._versions)]
                 if self._fs.exists(self._versions) else [])
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return Version(0, {})
        stream = self._fs.open(self._file(number))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(number, json.loads(text))

    def new_folder(self, label: str) -> str:
        """A folder that no other run uses, for parts of the next version."""
        return f"{self.root}/data/{label}-{uuid.uuid4().hex[:12]}"

    def folders_in(self, folder: str, column: str) -> dict[str, str]:
        """The folders that a write partitioned by ``column`` made, by the column's values."""
        found = [f.getPath().getName() for f in self._fs.listStatus(self._jvm.org.apache.hadoop.fs.Path(folder))]
        return {n[len(column) + 1:]: f"{folder}/{n}" for n in found if n.startswith(f"{column}=")}

    def read(self, version: Version, table: str, schema: StructType, parts: list[str] | None = None) -> DataFrame:
        """A table of a version, or only the named parts of it; missing parts hold no rows."""
        stored = version.tables.get(table, {})
        paths = [stored[p] for p in (stored if parts is None else parts) if p in stored]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, based_on: Version, tables: dict[str, dict[str, str]]) -> Version:
        """Make ``tables`` the next version after ``based_on``.

        The list is written under a name of its own and then renamed, so no
        reader sees half of it. If another run was faster, this one fails and
        its folders stay unused.
        """
        number = based_on.number + 1
        text = json.dumps(tables, sort_keys=True)
        draft = self._jvm.org.apache.hadoop.fs.Path(self._versions, f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._file(number)) or not self._fs.rename(draft, self._file(number)):
            raise RuntimeError(f"version {number} was stored by another run")
        return Version(number, tables)
