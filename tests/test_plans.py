"""Physical plans: filters reach the scans, partitions are pruned, no nested-loop joins."""

import contextlib
import datetime
import io
import os
import re

from climalake.operators import coverage
from climalake.operators.spatial import spatial_join_within
from climalake.plans import climate, inputs
from climalake.schemas import REGION_LAYER


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_spatial_join_is_an_equi_join(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    st = inputs.station_rows(spark, base)
    p = plan(spatial_join_within(st, inputs.boundary_vertices(spark, base), REGION_LAYER))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p


def test_summaries_stay_in_the_jvm(spark, data_root):
    # The query itself returns the stored result, whose plan is only a scan.
    p = plan(climate._monthly(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    # The only Python step is the boundary decoder.
    assert p.count("MapInPandas") >= 1
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_are_read_in_small_slices(spark):
    # A task holds the groups of a whole slice, so its memory follows the slice's size.
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def _coverage_rows(spark):
    """One station that is listed twice in a region, and one station without a region."""
    days = [("a", datetime.date(2020, 1, 1)), ("a", datetime.date(2020, 1, 2)),
            ("b", datetime.date(2020, 5, 1)), ("b", datetime.date(2021, 5, 1))]
    places = [("a", "North", 1.0, 2.0), ("a", "North", 1.0, 2.0), ("b", None, None, None)]
    return (spark.createDataFrame(days, "station_id string, obs_date date"), spark.createDataFrame(
        places, "station_id string, region string, region_lat double, region_lon double"))


def test_tenth_year_counts_remember_no_station_ids(spark):
    counts = coverage.decade_station_counts(*_coverage_rows(spark))
    assert "count(distinct" not in plan(counts)
    assert {tuple(r) for r in counts.collect()} == {("North", 2020, 1), (None, 2020, 1)}


def test_yearly_counts_remember_no_station_ids(spark):
    counts = coverage.region_year_station_counts(*_coverage_rows(spark), "Russia")
    assert "count(distinct" not in plan(counts)
    assert {(r.region, r.year, r.station_count) for r in counts.collect()} == {
        ("North", 2020, 1), (None, 2020, 1), (None, 2021, 1)}
