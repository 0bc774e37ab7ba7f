"""Merge and refresh jobs on the stored station-by-day table."""

import datetime as dt
import glob
import os

import pytest

from climalake.operators.daily import merge_daily
from climalake.schemas import DAILY_SCHEMA

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_merge_replaces_all_measures_and_keeps_repeats(spark):
    target = _daily(spark, [
        ("RS1", D(2020, 1, 1), 1, 2, 1.5, 3, 4, 5),
        ("RS1", D(2020, 1, 1), 1, 2, 1.5, 3, 4, 5),      # stored twice, will be replaced
        ("RS2", D(2020, 1, 1), 7, 8, 7.5, 0, 0, 0),      # stored twice, untouched
        ("RS2", D(2020, 1, 1), 7, 8, 7.5, 0, 0, 0),
        ("US9", D(1999, 5, 5), None, None, None, None, None, None),
    ])
    source = _daily(spark, [
        ("RS1", D(2020, 1, 1), None, 9, None, None, None, None),
        ("RS3", D(2020, 1, 2), 1, 1, 1.0, 1, 1, 1),
    ])
    got = _rows(merge_daily(target, source))
    assert got == sorted([
        ("RS1", D(2020, 1, 1), None, 9, None, None, None, None),
        ("RS2", D(2020, 1, 1), 7, 8, 7.5, 0, 0, 0),
        ("RS2", D(2020, 1, 1), 7, 8, 7.5, 0, 0, 0),
        ("RS3", D(2020, 1, 2), 1, 1, 1.0, 1, 1, 1),
        ("US9", D(1999, 5, 5), None, None, None, None, None, None),
    ], key=str)


def _files(path, year):
    found = {os.path.relpath(p, path): os.path.getmtime(p) for p in glob.glob(
        os.path.join(path, "data", "version=*", "year=%d" % year, "*.parquet"))}
    assert found
    return found
