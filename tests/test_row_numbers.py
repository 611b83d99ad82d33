from skyledger.operators import picks


def test_equal_rows_get_consecutive_numbers_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(picks, "NUMBERS_PER_BLOCK", 3)
    rows = [("r", "b")] * 7 + [("r", None)] * 2 + [("r", "a")] + [("s", "z")]
    got = picks.row_number_by(spark.createDataFrame(rows, "route string, x string"), ["route"], ["x"]).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == [
        ("r", None, 1), ("r", None, 2), ("r", "a", 3), *(("r", "b", i) for i in range(4, 11)), ("s", "z", 1)]
