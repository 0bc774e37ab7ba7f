"""Fixed-width parsing on made-up odd lines, and the CSV round trip of the metadata job."""

import decimal

from climalake.plans import jobs
from climalake.sources.metadata import parse_country_lines, parse_station_lines


def _line(sid, lat, lon, elev, state, name, gsn="", hcn="", wmo=""):
    return (sid.ljust(11) + " " + lat.rjust(8) + " " + lon.rjust(9) + " " + elev.rjust(6) + " "
            + state.ljust(2) + " " + name.ljust(30) + " " + gsn.ljust(3) + " " + hcn.ljust(3)
            + " " + wmo)


# Made-up station lines: commas, quotes, non-ASCII, tabs, CR, lower-case ids, blanks.
LINES = [
    _line("RSM00000001", "61.4183", "77.3052", "143.0", "", "VELIKO, \"OBS\"", "GSN", "", "00071"),
    _line("RSM00000001", "61.4183", "77.3052", "143.0", "", "VELIKO, \"OBS\"", "GSN", "", "00071"),
    _line("RSM00000002", "", "", "-999.9", "", "ÖSTRA MÅLA") + "\r",
    "RSM00000003  55.0000   37.0000  100.0    SHORT",
    _line("rsm00000004", "55.0", "37.0", "1.0", "", "LOWER"),
    _line("RSM00000005", "50.0", "30.0", "1.0", "", "TAB\tEND\t"),
    _line("USM00000006", "50.0", "30.0", "1.0", "", "OTHER"),
]


def test_station_lines_parse(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = {r.station_id + "|" + (r.name or ""): r for r in parse_station_lines(df).collect()}
    assert len(got) == 4
    a = got['RSM00000001|VELIKO, "OBS"']
    assert a.latitude == decimal.Decimal("61.4183") and a.wmo_id == 71 and a.gsn_flag == "GSN"
    b = got["RSM00000002|ÖSTRA MÅLA"]
    assert b.latitude is None and b.elevation == decimal.Decimal("-999.90") and b.wmo_id is None
    assert got["RSM00000003|SHORT"].gsn_flag is None
    assert "RSM00000005|TAB\tEND" in got


def test_country_lines_keep_inner_spaces(spark):
    df = spark.createDataFrame([("RS Severnaya Federation  ",), ("GG\tKavkazia",), ("XX",)],
                               "line string")
    got = [tuple(r) for r in parse_country_lines(df).collect()]
    assert got == [("RS", "Severnaya Federation"), ("GG", "Kavkazia"), ("XX", None)]


def test_metadata_job_round_trips_csv(spark, scratch):
    st = spark.createDataFrame([(x,) for x in LINES], "line string")
    inv = spark.createDataFrame([("RSM00000001  61.4183   77.3052 TMAX 1902 2025",),
                                 ("RSM00000001  61.4183   77.3052 TMAX 1902 2025\r",)],
                                "line string")
    cty = spark.createDataFrame([("RS Severnaya Federation",), ("XX",)], "line string")
    out = jobs.load_station_metadata_job(spark, st, inv, cty, scratch + "/meta")
    assert {r.table_name: r.row_count for r in out.collect()} == {
        "stations": 4, "inventory": 1, "countries": 2}
    from climalake.sources.sinks import read_typed_csv

    table = spark.read.parquet(scratch + "/meta/stations/table")
    back = read_typed_csv(spark, scratch + "/meta/stations/csv", table.schema)
    assert sorted(map(tuple, back.collect()), key=str) == \
        sorted(map(tuple, table.collect()), key=str)
