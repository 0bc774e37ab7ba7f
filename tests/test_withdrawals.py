"""Values that the supplier takes back."""

import datetime as dt

from climalake.operators.withdrawals import withdrawn_observations

RAW = "id string, date string, element string, data_value string, q_flag string, src_file string, landed_at timestamp"


def _raw(spark, rows):
    """Made up: station, element, value, flag and day of arrival."""
    return spark.createDataFrame(
        [(s, "20240105", e, v, q, "2024_202402{0:02}.csv".format(day), dt.datetime(2024, 2, day))
         for s, e, v, q, day in rows], RAW)


def test_only_the_last_delivery_decides(spark):
    rows = [("RS1", "TMAX", "10", None, 1), ("RS1", "TMAX", "30", "", 2), ("RS1", "TMAX", "x", "I", 3),
            ("RS2", "PRCP", "10", None, 1), ("RS2", "PRCP", "10", "I", 2), ("RS2", "PRCP", "?", None, 2),
            ("RS3", "TAVG", "1", None, 1), ("RS3", "TAVG", "2", None, 1), ("RS3", "TAVG", "2", " ", 4),
            ("RS4", "SNWD", "1", "I", 1), ("RS5", "SNWD", "1", "I", 1), ("RS5", "SNWD", "1", None, 2),
            ("XX1", "TMIN", "1", None, 1), ("XX1", "TMIN", "1", "I", 2), ("RS6", "SNOW", "1", None, 1),
            ("RS6", "SNOW", "1", "I", 2), ("RS7", "TMIN", "none", None, 1), ("RS7", "TMIN", "1", "I", 2)]
    got = withdrawn_observations(_raw(spark, rows * 2)).collect()
    assert sorted((r.station_id, r.element, r.withdrawn_by, r.old_value) for r in got) == [
        ("RS1", "TMAX", "2024_20240203.csv", 30.0), ("RS3", "TAVG", "2024_20240204.csv", 1.5)]
