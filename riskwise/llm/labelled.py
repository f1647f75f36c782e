"""Bounded samples of labelled documents that models learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never learned from: ``crc32`` of the id modulo 3 is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` documents that are not held out.

    Which ones depends on a hash of the id alone.  Labels that are NULL or
    contradict each other are left out.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
             .filter(F.col("label") == F.col("_other")).select("doc_id", "label")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "label")


def per_batch(work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable:
    """A function for ``mapInPandas`` from one of a single batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield work(batch)
    return run
