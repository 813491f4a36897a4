"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in data_dir (e.g. ad_facts, ad_rows_raw, landing_files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
