import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` pairs."""
    def build(rows, lang="en", source="web"):
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t)) for i, t in rows], DOCUMENTS)
    return build
