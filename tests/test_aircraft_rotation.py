"""Aircraft rotations against an ordered walk over each tail's day in pandas."""

import os

import pandas as pd

from skyledger.plans import aircraft
from tests.support import data_dir

ORDER = ["SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def test_rotation_legs_match_ordered_walk(spark):
    folder = data_dir("odd")
    df = pd.read_parquet(os.path.join(folder, "flights.parquet")).drop_duplicates()
    df = df[df.TAIL_NUMBER.notna()]
    got = {(r.TAIL_NUMBER, r.YEAR, r.MONTH, r.DAY, r.leg): r
           for r in aircraft.run_aircraft_rotation_legs(spark, folder).collect()}
    assert len(got) == len(df)
    for key, day in df.groupby(["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]):
        day = day.sort_values(ORDER, na_position="first")
        prev = None
        for leg, row in enumerate(day.itertuples(), start=1):
            r = got[(*key, leg)]
            sched = [getattr(row, c) for c in ORDER]
            tied = (day[ORDER].fillna("~").astype(str) == pd.Series(sched).fillna("~").astype(str)
                    .values).all(axis=1).sum() > 1
            if not tied:
                assert r.SCHEDULED_DEPARTURE == row.SCHEDULED_DEPARTURE
                assert r.FLIGHT_NUMBER == row.FLIGHT_NUMBER
                if prev is None:
                    assert r.prev_destination is None and not r.chain_break
                else:
                    pd_dest = prev.DESTINATION_AIRPORT if isinstance(prev.DESTINATION_AIRPORT, str) else None
                    assert r.prev_destination == pd_dest
                    origin = row.ORIGIN_AIRPORT if isinstance(row.ORIGIN_AIRPORT, str) else None
                    assert r.chain_break == (pd_dest != origin)
            prev = row
