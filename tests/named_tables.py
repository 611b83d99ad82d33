"""A connector for the tests that knows its tables by name and keeps them as pickled rows."""

import json
import os
import pickle
import uuid

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType


class Written(WriterCommitMessage):
    def __init__(self, name):
        self.name = name


class NamedTables(DataSource):
    """Options: ``vault`` (a folder) and ``dbtable``; every write notes the options that it was given."""

    @classmethod
    def name(cls):
        return "named_tables"

    def _about(self):
        return os.path.join(self.options["vault"], self.options["dbtable"] + ".json")

    def schema(self):
        with open(self._about()) as about:
            return StructType.fromJson(json.load(about)["schema"])

    def reader(self, schema):
        with open(self._about()) as about:
            return Rows([os.path.join(self.options["vault"], n) for n in json.load(about)["parts"]])

    def writer(self, schema, overwrite):
        assert overwrite
        return Parts(self.options["vault"], self._about(), schema.jsonValue(), dict(self.options))


class Rows(DataSourceReader):
    def __init__(self, paths):
        self.paths = paths

    def partitions(self):
        return [InputPartition(p) for p in self.paths]

    def read(self, partition):
        with open(partition.value, "rb") as part:
            yield from pickle.load(part)


class Parts(DataSourceWriter):
    def __init__(self, vault, about, schema, options):
        self.vault, self.about, self.schema, self.options = vault, about, schema, options

    def write(self, iterator):
        name = uuid.uuid4().hex
        with open(os.path.join(self.vault, name), "wb") as part:
            pickle.dump([tuple(r) for r in iterator], part)
        return Written(name)

    def commit(self, messages):
        with open(self.about, "w") as about:
            json.dump({"schema": self.schema, "options": self.options, "parts": [m.name for m in messages if m]}, about)
