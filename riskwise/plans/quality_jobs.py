"""Scheduled quality suite: run every rule, store results with the verdict,
and raise an alert record when the verdict is ``failed``."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators import quality as Q
from riskwise.sources.sinks import publish_table, read_published, write_text


def run_quality_suite(tables: dict[str, DataFrame], root: str, rules=Q.DEFAULT_RULES,
                      as_of=Q.DEFAULT_AS_OF,
                      stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Results are written once, then summarised from the written table."""
    spark = next(iter(tables.values())).sparkSession
    publish_table(Q.quality_suite(tables, rules, as_of, stored), root, "quality_results")
    results = read_published(spark, root, "quality_results")
    summary = Q.quality_summary(results)
    s = summary.first()
    publish_table(summary, root, "quality_summary")
    # the run's verdict travels with every result row
    publish_table(results.withColumn("verdict", F.lit(s["verdict"]))
                  .withColumn("run_as_of", F.lit(str(as_of))), root, "quality_results_with_verdict")
    if s["verdict"] == "failed":
        alert = {"severity": "critical", "verdict": s["verdict"], "failed": s["failed"],
                 "warnings": s["warnings"], "failed_checks": list(s["failed_checks"]),
                 "as_of": str(as_of),
                 "raised_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        write_text(spark, f"{root}/alerts/quality_{stamp}.json", json.dumps(alert))
    return results
