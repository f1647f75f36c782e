"""Readers for the raw tables.

Raw tables live as ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  They are read with their declared schema so that a drifted file
fails loudly instead of silently changing types; the scan keeps Parquet
column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskwise.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with a declared schema (no inference)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")
            .csv(path))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).fraud_transactions``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
