"""Approximate queries within their stated error bounds of exact answers."""

import math
import os

import pandas as pd
import pytest

from skyledger.plans import estimates
from tests.support import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, pd.read_parquet(os.path.join(folder, "flights.parquet"))


def test_percentiles_within_rank_error(spark, case):
    folder, df = case
    got = {r.ORIGIN_AIRPORT: r for r in estimates.run_approx_delay_percentiles(spark, folder).collect()}
    rows = df.dropna(subset=["ORIGIN_AIRPORT", "ARRIVAL_DELAY"])
    for code, values in rows.groupby("ORIGIN_AIRPORT")["ARRIVAL_DELAY"]:
        s = values.to_numpy()
        n = len(s)
        r = got[code]
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in set(s.tolist())
            assert (s <= v).sum() >= (q - 0.01) * n
            assert (s >= v).sum() >= (1 - q - 0.01) * n


def _check_distinct(got, exact):
    assert set(got) == set(exact)
    for k, true in exact.items():
        if true < 100:
            assert got[k] == true, k
        else:
            assert abs(got[k] - true) <= 0.05 * true, k


def test_distinct_routes(spark, case):
    folder, df = case
    rows = df.dropna(subset=["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])
    pairs = pd.DataFrame({"a": rows.AIRLINE,
                          "lo": rows[["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]].min(axis=1),
                          "hi": rows[["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]].max(axis=1)})
    exact = pairs.drop_duplicates().groupby("a").size().to_dict()
    got = {r.AIRLINE: r.routes for r in estimates.run_approx_distinct_routes(spark, folder).collect()}
    _check_distinct(got, exact)


def test_distinct_aircraft(spark, case):
    folder, df = case
    rows = df.dropna(subset=["TAIL_NUMBER"])
    exact = {(a if isinstance(a, str) else None, y, m): n for (a, y, m), n in
             rows.groupby(["AIRLINE", "YEAR", "MONTH"], dropna=False)["TAIL_NUMBER"].nunique().items()}
    got = {(r.AIRLINE, r.YEAR, r.MONTH): r.aircraft
           for r in estimates.run_approx_distinct_aircraft(spark, folder).collect()}
    _check_distinct(got, exact)


def test_heavy_hitters(spark, case):
    folder, df = case
    n = len(df)
    counts = df.dropna(subset=["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]).groupby(
        ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]).size()
    got = {(r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT): r.flights
           for r in estimates.run_heavy_hitter_routes(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if key in got:
            assert c >= 0.009 * n and c <= got[key] <= c + 0.001 * n


def test_sampled_share(spark, case):
    folder, df = case
    rows = df.dropna(subset=["ARRIVAL_DELAY"])
    got = estimates.run_sampled_on_time_share(spark, folder).collect()
    for r in got:
        pop = rows[rows.AIRLINE == r.AIRLINE]
        n = len(pop)
        assert abs(r.sampled - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 5
        exact = (pop.ARRIVAL_DELAY < 15).mean()
        assert abs(r.on_time_share - exact) <= 4 * math.sqrt(0.25 / r.sampled)
