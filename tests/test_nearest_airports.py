"""Nearest airports against a full comparison of every pair in Python."""

import math
import os

import pandas as pd
import pytest

from skyledger.plans import routes
from tests.support import data_dir


def haversine(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_airports_brute_force(spark, scale):
    folder = data_dir(scale)
    df = pd.read_parquet(os.path.join(folder, "airports.parquet"))
    pairs = df.dropna(subset=["LATITUDE", "LONGITUDE"])[["IATA_CODE", "LATITUDE", "LONGITUDE"]]
    pairs = pairs.drop_duplicates()
    once = pairs.groupby("IATA_CODE").filter(lambda g: len(g) == 1)
    pts = {r.IATA_CODE: (r.LATITUDE, r.LONGITUDE) for r in once.itertuples()}
    got = {(r.IATA_CODE, r.rank): (r.neighbor, r.miles)
           for r in routes.run_nearest_airports(spark, folder).collect()}
    expected = {}
    for code, p in pts.items():
        others = sorted((haversine(p, q), other) for other, q in pts.items() if other != code)
        for rank, (miles, other) in enumerate(others[:3], start=1):
            expected[(code, rank)] = (other, miles)
    assert set(got) == set(expected)
    for key, (other, miles) in expected.items():
        assert got[key][0] == other, key
        assert abs(got[key][1] - miles) < 1e-6
