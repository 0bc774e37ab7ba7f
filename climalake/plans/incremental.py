"""The monthly climate table, kept current at the cost of the months that deliveries touch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.functions.dates import file_year, parse_compact_date
from climalake.operators import climate
from climalake.operators.cleaning import is_clean, stage_observations
from climalake.operators.daily import pivot_daily
from climalake.plans import inputs
from climalake.plans.stations import stored_locations
from climalake.schemas import DEFAULT_COUNTRY
from climalake.workspace import new_folder

FIRST_LOAD_UNTIL = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
STORED_ROWS = ("station_id string, obs_date date, element string, data_value bigint, "
               "landed_at timestamp, refresh string, year int, month int")


def _staged(raw: DataFrame, prefix: str) -> DataFrame:
    """Staged rows with their arrival time, and the month that they belong to."""
    lake = raw.where(is_clean(prefix)).withColumn("date", parse_compact_date("date"))
    values = stage_observations(lake.withColumn("year", file_year("src_file")), keep=["landed_at"])
    return values.select("station_id", "obs_date", "element", "data_value", "landed_at",
                         F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))


def _with_last_delivery(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly climate of staged rows, and when each district month last had a delivery."""
    days = pivot_daily(rows.withColumnRenamed("landed_at", "last_delivery"), ["last_delivery"])
    return climate.monthly_climate(days, locations, ["last_delivery"])


def _spread_by_month(rows: DataFrame) -> DataFrame:
    """Months dealt to many tasks: a few rows for each of many months are many small files."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "year", "month")


def refresh_monthly_climate(spark: SparkSession, raw: DataFrame, locations: DataFrame, store: str,
                            refresh: str, prefix: str = DEFAULT_COUNTRY,
                            history: bool = False) -> list[tuple[int, int]]:
    """Take newly delivered rows into the stored monthly table; returns the months rewritten.

    The staged rows are kept under the name of the refresh, by year and month.  The
    months that they touch are computed again from all rows kept for them, so a late
    value counts together with the earlier ones of its day, and are replaced as a
    whole.  Nothing else is read or written.  Repeating a refresh, also one that was
    interrupted, replaces its own rows and gives the same table.  With ``history``
    the rows are those of many years, and busy months are split over several tasks.
    """
    kept = "{0}/rows".format(store)
    new = _staged(raw, prefix)
    ((new.hint("rebalance", "year", "month") if history else _spread_by_month(new))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month").parquet("{0}/refresh={1}".format(kept, refresh)))
    rows = spark.read.schema(STORED_ROWS).parquet(kept)
    # Months of the calendar: their number is bounded whatever the size of the data.
    months = sorted(tuple(r) for r in rows.where(F.col("refresh") == refresh)
                    .select("year", "month").distinct().collect())
    if months:
        touched = (F.col("year") * 100 + F.col("month")).isin([100 * y + m for y, m in months])
        (_spread_by_month(_with_last_delivery(rows.where(touched), locations))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet("{0}/monthly_climate".format(store)))
    return months


def read_monthly_climate(spark: SparkSession, store: str) -> DataFrame:
    """The stored table as the refreshes so far left it."""
    table = spark.read.parquet("{0}/monthly_climate".format(store))
    keys = [*climate.LOCATION_KEYS, "year", "month"]
    return table.select(*keys, *(c for c in table.columns if c not in keys))


def incremental_monthly_climate(spark: SparkSession, base_dir: str,
                                until: _dt.datetime = FIRST_LOAD_UNTIL) -> DataFrame:
    """First load of what landed before ``until``, then a refresh for each month of arrival."""
    raw = inputs.raw_observations(spark, base_dir)
    store = new_folder(spark, "incremental")
    locations = stored_locations(spark, base_dir, store)
    later = F.col("landed_at") >= F.lit(until)
    arrival = F.date_format("landed_at", "yyyy-MM")
    refresh_monthly_climate(spark, raw.where(~later), locations, store, "first",
                            history=True)
    for row in raw.where(later).select(arrival.alias("m")).distinct().orderBy("m").collect():
        refresh_monthly_climate(spark, raw.where(later & (arrival == row.m)), locations, store, row.m)
    return read_monthly_climate(spark, store)
