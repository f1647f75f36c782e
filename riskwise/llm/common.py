"""Text expressions and storage shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.session import checkpoint_root
from riskwise.sources.tables import table_path

#: What Spark and a Python worker exchange at once. Both hold a batch several times over, and keep the memory it took.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: ASCII white space, ``[\x20\x09-\x0D]``.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table, with whatever columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as written."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_id(text: Column) -> Column:
    """Tells apart rows that share a ``doc_id`` but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Cut what Spark hands to a worker at once, so that memory follows a few texts and not a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and a table used twice is computed once.  Python workers get its rows in
    small batches.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    usual = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)
