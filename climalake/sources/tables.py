"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet("{0}/{1}.parquet".format(base_dir.rstrip("/"), name))
