"""Plan checks: batch queries run JVM-side, and windows without a partition key
only ever run over aggregated (small) inputs."""

import inspect

import pytest

from riskwise import entrypoints
from riskwise.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")
SMALL_INPUTS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                "GlobalLimit", "CollectLimit", "LocalTableScan", "Range", "Generate")
# jobs that write tables or train models are checked through their parts
WRITERS = {"build_fraud_marts", "build_chargeback_marts", "email_funnel_study", "train_signup_fraud_model",
           "feature_importance", "score_signups", "prepare_signups", "sync_activity_logs",
           "sync_activity_logs_to_event_store", "upsert_activity_logs", "managed_backfill", "backfill_history",
           "data_quality_checks", "lineage_enabled_etl", "table_lineage", "lineage_impact", "audit_export"}
QUERIES = sorted(n for n, f in inspect.getmembers(entrypoints, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == entrypoints.__name__
                 and list(inspect.signature(f).parameters) == ["spark", "data_dir"] and n not in WRITERS)


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, sf0001, name):
    df = getattr(entrypoints, name)(spark, sf0001)
    plan = df._jdf.queryExecution().sparkPlan()
    names = [n.nodeName() for n in _walk(plan)]
    assert not [n for n in names if n in PYTHON_NODES], f"{name} runs Python per row"
    for node in _walk(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            below = [n.nodeName() for n in _walk(node)][1:]
            assert any(b in SMALL_INPUTS for b in below), f"{name}: global window over raw rows"


def _moved_rows(df):
    """Rows that each exchange of the executed query wrote."""
    df.collect()
    plan, found = [df._jdf.queryExecution().executedPlan().executedPlan()], []
    while plan:
        node = plan.pop()
        plan += [node.plan()] if "QueryStage" in node.nodeName() else _children(node)
        written = node.metrics().get("shuffleRecordsWritten")
        found += [written.get().value()] if written.isDefined() else []
    return found


def test_small_answers_leave_the_large_table_early(spark, sf001):
    # payments and log rows outside the answer go before any join or aggregate of whole rows,
    # also where their keys are too many to broadcast
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        charged = read_table(spark, sf001, "chargebacks").count()
        assert 0 < max(_moved_rows(entrypoints.fct_chargebacks(spark, sf001))) < 1.1 * charged + 10
        log = read_table(spark, sf001, "activity_logs")
        recent = log.filter("created_at >= '2024-12-01'").count()
        assert 0 < max(_moved_rows(entrypoints.event_counts_daily(spark, sf001))) < 1.5 * recent < log.count() / 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    summary = entrypoints.chargeback_daily_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert summary.count("Relation") == 2
