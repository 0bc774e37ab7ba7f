"""Writing result tables: Parquet tables, CSV exports and named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def materialize(df: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` (dropped and rebuilt, never appended).

    With ``sort_by`` the table is stored globally sorted: range partitioning
    plus a sort within each task, so files hold contiguous key ranges.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return path


def publish_view(df: DataFrame, name: str) -> str:
    """Name a query as a temporary view, evaluated again on every read."""
    df.createOrReplaceTempView(name)
    return name


def write_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header that round-trips NULLs, empty text, commas and quotes.

    NULL is written as an empty unquoted field and empty text as ``""``, so a
    reader with the same settings tells them apart.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with a declared schema.

    The header is skipped and columns bind by position; blank fields read as
    NULL, and a subset of columns can be kept.
    """
    df = (spark.read.schema(schema).option("header", True)
          .option("quote", '"').option("escape", '"')
          .option("emptyValue", "").option("mode", "FAILFAST")
          .option("multiLine", True)
          .csv(path))
    return df.select(*columns) if columns else df
