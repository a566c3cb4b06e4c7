"""Small shop tables built by the tests, written as Parquet under a temporary folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from vitrine.sources.schemas import SCHEMAS

D = dt.date


def write_tables(spark: SparkSession, folder: str, **rows: list[tuple]) -> str:
    """Write each given table (and every other one, empty) with its declared schema."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
