"""climalake: weather-station observation pipeline on Spark.

Ingests raw daily station observations and fixed-width station metadata,
cleans them into a partitioned Parquet lake, keeps a station-by-day table
current through full and incremental upserts, places stations in regions and
districts with a distributed point-in-polygon join, and computes climate,
coverage and data-quality summaries with the DataFrame API.
"""

__version__ = "0.1.0"
