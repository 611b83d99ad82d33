from skyledger.sources.csv import csv_scan_path


def test_doubled_quotes_and_commas_stay_in_their_column(spark, scratch_dir):
    path = f"{scratch_dir}/airports.csv"
    with open(path, "w") as out:
        out.write('IATA_CODE,AIRPORT,CITY\nHUB,"Big ""Hub"", North",Town\n')
    assert tuple(csv_scan_path(spark, path).first()) == ("HUB", 'Big "Hub", North', "Town")
