"""Reading the input tables of a run from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the daily jobs.
INPUT_TABLES = ("accounts", "call_log", "blacklist", "redemptions", "lifetime_topup",
                "roster", "source_mix", "bands", "source_aliases", "written_lists")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``{base_dir}/{name}.parquet`` as a DataFrame (schema from the Parquet footer)."""
    return spark.read.parquet(table_path(base_dir, name))


class Inputs:
    """Lazy access to the input tables under ``base_dir``: ``Inputs(spark, d).accounts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
