"""Daily usage per shop."""

import datetime as dt

from riskwise.operators import rollups

DAY = dt.timedelta(days=1)
FIRST = dt.datetime(2024, 3, 1)


def usage(spark):
    shops = spark.createDataFrame(
        [(1, 7, "shopify", True, None, FIRST + DAY), (1, 7, "shopify", True, None, FIRST + 2 * DAY),
         (2, 7, "woo", True, None, FIRST - 9 * DAY), (3, 7, "woo", False, None, FIRST), (4, None, "woo", True, None, FIRST)],
        "shop_id long, account_id long, platform string, enabled boolean, deleted_at timestamp_ntz, created_at timestamp_ntz")
    orders = spark.createDataFrame(
        [(1, 1, 7, FIRST), (2, 1, 7, FIRST + 2 * DAY), (3, 1, 7, FIRST + 2 * DAY), (4, 1, 8, FIRST), (5, 3, 7, FIRST), (6, 2, 7, FIRST + 3 * DAY)],
        "id long, shop_id long, account_id long, created_at timestamp_ntz")
    return rollups.integration_usage_daily(shops, orders, "2024-03-01", "2024-03-04 05:00:00")


def test_days_without_orders_count_zero(spark):
    got = sorted((r.shop_id, r.integration_created_at, (r.day - FIRST.date()).days, r.orders_count) for r in usage(spark).collect())
    assert got == [(1, FIRST + DAY, 0, 1), (1, FIRST + DAY, 1, 0), (1, FIRST + DAY, 2, 2),
                   (1, FIRST + 2 * DAY, 0, 1), (1, FIRST + 2 * DAY, 1, 0), (1, FIRST + 2 * DAY, 2, 2),
                   (2, FIRST - 9 * DAY, 0, 0), (2, FIRST - 9 * DAY, 1, 0), (2, FIRST - 9 * DAY, 2, 0)]


def test_days_are_spread_out_after_all_joins(spark, capsys):
    usage(spark).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and plan.index("Generate") < plan.index("Join")


def test_top_shops_count_days_and_orders(spark):
    top = rollups.top_shops(usage(spark), "2024-03-04 05:00:00").collect()
    assert [tuple(r) for r in top] == [(1, 1, "shopify", 6, 3), (2, 2, "woo", 0, 3)]


def test_days_are_told_apart_for_top_shops_only(spark):
    days = spark.createDataFrame([(FIRST.date(), 1, None, 2), (FIRST.date(), 1, None, 1), (FIRST.date() + DAY, 2, "woo", 1)],
                                 "day date, shop_id long, platform string, orders_count long")
    top = rollups.top_shops(days, "2024-03-04 05:00:00", k=1)
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and plan.index("count(distinct") < plan.index("Join")
    assert [tuple(r) for r in top.collect()] == [(1, 1, None, 3, 1)]
