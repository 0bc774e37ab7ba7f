"""A store loaded from nothing: complete, repeatable and equal to the queries."""

import os

from pyspark.sql import functions as F

from climalake.operators import climate
from climalake.operators.cleaning import clean_observations, stage_observations
from climalake.operators.daily import pivot_daily
from climalake.plans import inputs
from climalake.plans.first_load import initial_load_job
from climalake.sources.tables import read_table
from tests.compare import assert_same


def test_load_and_reload(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    raw = inputs.raw_observations(spark, base).where(F.substring("src_file", 1, 4).isin("2010", "2020"))
    source = lambda name: raw if name == "obs_raw" else read_table(spark, base, name)
    first = {r.table_name: r.row_count for r in initial_load_job(spark, source, scratch, map_year=2020).collect()}
    assert len(first) == 15 and min(first.values()) > 0
    monthly = spark.read.parquet(scratch + "/monthly_climate")
    days = pivot_daily(stage_observations(clean_observations(raw)))
    assert_same(monthly, climate.monthly_climate(days, inputs.station_locations(spark, base)).toPandas())
    header = spark.read.text(scratch + "/locations-csv").first()[0]
    assert header == "station_id,region,region_lat,region_lon,city"
    quality = spark.read.parquet(scratch + "/quality")
    assert quality.count() == raw.select("src_file").distinct().count()

    again = {r.table_name: r.row_count for r in initial_load_job(spark, source, scratch, map_year=2020).collect()}
    assert again == first
    raw = raw.where("src_file = '2010.csv'")
    initial_load_job(spark, source, scratch, map_year=2020)
    years = spark.read.parquet(scratch + "/observations").select("year").distinct().collect()
    assert [r.year for r in years] == [2010]
