"""Raw observation files: CSV drops with an all-text schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.schemas import NULL_MARK, RAW_OBSERVATION_COLUMNS, RAW_OBSERVATION_SCHEMA


def read_observations_csv(spark: SparkSession, paths: str | Sequence[str],
                          recursive: bool = True) -> DataFrame:
    """Read delivered observation CSVs as text, with the file name and arrival time.

    The schema is declared, never inferred, and ``enforceSchema`` is off so a
    header in another order fails instead of silently shifting columns.  Every
    field stays text; an empty unquoted field reads as NULL and a quoted empty
    field (``""``) as empty text, so both survive a round trip.  ``src_file`` is the file's
    name and ``landed_at`` its modification time, taken from the hidden
    ``_metadata`` column, so no extra listing pass is needed.
    """
    reader = (spark.read.schema(RAW_OBSERVATION_SCHEMA)
              .option("header", True)
              .option("enforceSchema", False)
              .option("escape", '"')
              .option("nullValue", NULL_MARK)
              .option("mode", "FAILFAST"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(
        *RAW_OBSERVATION_COLUMNS,
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
