"""The delivered-line parser against a plain Python reading of the same rules."""

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger.plans.ingest import flight_csv_ingest, flights_upsert_from_files
from skyledger.schema import FLIGHT_COLUMNS
from tests.support import data_dir, spark_rows

INT = re.compile(r"^[+-]?[0-9]+$")


def brute_force_parse(rows):
    """Good rows (FILE_NAME, LINE_NO, 31 values) and bad (FILE_NAME, LINE_NO) by the rules."""
    files = {}
    for name, no, line in rows:
        files.setdefault(name, {})[no] = line
    good, bad = [], []
    for name, lines in files.items():
        header = [h.strip(" ").upper() for h in lines.get(1, "").removesuffix("\r").split(",")]
        positions = {c: header.index(c) if c in header else -1 for c, _ in FLIGHT_COLUMNS}
        for no, line in lines.items():
            if no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            fields = text.split(",")
            ok = 1 in lines and all(p >= 0 for p in positions.values())
            ok = ok and len(fields) == len(header)
            values = []
            if ok:
                for col, kind in FLIGHT_COLUMNS:
                    v = fields[positions[col]].strip(" ")
                    if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
                        v = v[1:-1]
                    v = v.strip(" ") or None
                    if kind == "int" and v is not None:
                        if not INT.match(v) or not -2**31 <= int(v) < 2**31:
                            ok = False
                            break
                        v = int(v)
                    values.append(v)
            if ok:
                good.append((name, no, *values))
            else:
                bad.append((name, no))
    return Counter(good), Counter(bad)


def test_upsert_latest_delivery_wins(spark):
    folder = data_dir("odd")
    flights = spark.read.parquet(os.path.join(folder, "flights.parquet"))
    files = spark.read.parquet(os.path.join(folder, "flight_files.parquet"))
    merged = flights_upsert_from_files(flights, files)
    parsed = [r for r in flight_csv_ingest(files).collect()]
    key = lambda r: (r.YEAR, r.MONTH, r.DAY, r.AIRLINE, r.FLIGHT_NUMBER, r.ORIGIN_AIRPORT)
    winners = {}
    for r in parsed:
        k = key(r)
        if k not in winners or (r.FILE_NAME, r.LINE_NO) > (winners[k].FILE_NAME, winners[k].LINE_NO):
            winners[k] = r
    expected = Counter(tuple(r)[2:] for r in winners.values())
    for r in flights.collect():
        if key(r) not in winners:
            expected[tuple(r)] += 1
    assert spark_rows(merged) == expected
