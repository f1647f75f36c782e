"""Storage shared by the corpus operators."""

import pandas as pd

from riskwise.llm.common import written


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(setting)
    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    found = [r.n for r in written(texts.mapInPandas(sizes, "n long")).collect()]
    assert sum(found) == 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == usual
