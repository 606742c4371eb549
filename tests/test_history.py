"""Jobs that are fed their history in the order of arrival, late rows included. The small feeds are made up for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orchard.plans.sales import ITEM_RUNNING_SUM_SQL
from orchard.sources.tables import SCHEMAS, table_path
from orchard.streaming import history, incremental, jobs, sinks, violations
from tests.conftest import assert_same_rows, tables_dir

NOON = datetime(2026, 11, 8, 12, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def store(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))


def test_running_sums_equal_the_batch_query(spark):
    d = tables_dir("sf0.001")
    assert assert_same_rows(history.item_running_sum(spark, d), ITEM_RUNNING_SUM_SQL, d) > 0


def test_a_late_sale_rewrites_its_own_span_only(spark, scratch_dir):
    sale = lambda i, hours, arrival, qty: (i, at(3600 * hours), at(3600 * arrival), "GN1", "apple", Decimal("1.00"), "CNY", qty)
    names = SCHEMAS["goods_sales"].fieldNames()
    assert names == ["sale_id", "ts", "arrival_ts", "goods_no", "category", "unit_price", "currency", "qty"]
    landing, base = f"{scratch_dir}/in", f"{scratch_dir}/job"
    run = lambda: history.jobs.finish(incremental.run_item_running_sum(spark, landing, base, f"{base}/ck"))
    files = lambda: {r[0] for r in spark.read.parquet(f"{base}/out").select("_metadata.file_path").distinct().collect()}
    store(spark, landing, "goods_sales", [sale(1, 0, 0, 2), sale(2, 7, 7, 3), sale(3, 14, 14, 4)])
    run()
    before = files()
    spark.createDataFrame([sale(4, 7.5, 20, 10)], SCHEMAS["goods_sales"]).write.mode("append").parquet(table_path(landing, "goods_sales"))
    run()
    assert len(before - files()) == 1
    assert {r.sale_id: r.running_qty for r in incremental.read_running_sums(spark, base).collect()} == {1: 2, 2: 5, 4: 15, 3: 19}


@pytest.mark.parametrize("turns", [1, 4])
def test_alerts_do_not_depend_on_the_batches(spark, turns):
    d = tables_dir("sf0.001")
    assert assert_same_rows(history.coin_violation_alerts(spark, d, turns), violations.MARKED_ALERTS_SQL, d) > 0


def test_late_violations_are_marked_and_forgotten(spark, scratch_dir):
    assert SCHEMAS["coin_changes"].fieldNames() == ["change_seq", "user_name", "ts", "arrival_ts", "day", "coin_limit", "coins"]
    report = lambda i, user, ts, arrival, coins: (i, user, at(ts), at(arrival), 20261108, 100, coins)
    rows = [
        report(1, "ann", 0, 0, 101), report(2, "ann", 30, 30, 102), report(3, "bob", 50, 50, 90),
        report(4, "ann", 39.9, 60, 103),  # 10.1 seconds behind bob's report
        report(5, "ann", 40, 61, 104),  # exactly ten seconds behind
        report(6, "ann", 29, 62, 105), report(7, "ann", 70, 70, 106), report(7, "ann", 70, 70, 106),
    ]
    store(spark, scratch_dir, "coin_changes", rows)
    want = {1: ("first", None), 2: ("repeat", 1), 4: ("late", None), 5: ("repeat", 2), 6: ("late", None), 7: ("repeat", 5)}
    for turns in (1, 5):
        got = history.coin_violation_alerts(spark, scratch_dir, turns).collect()
        assert len(got) == len(want) and {r.change_seq: (r.alert_kind, r.prev_change_seq) for r in got} == want


def test_a_late_order_is_dropped(spark, scratch_dir):
    """Order 2 arrives after the watermark has passed it; order 1, of the same moment, was in time."""
    assert SCHEMAS["shop_orders"].fieldNames() == ["order_seq", "order_id", "ts", "arrival_ts", "channel", "currency", "goods"]
    assert SCHEMAS["rate_ticks"].fieldNames() == ["rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts", "arrival_ts"]
    line = [("GN1", "apple", Decimal("2.00"), "CNY", 3)]
    order = lambda i, ts, arrival: (i, str(i), at(ts), at(arrival), "feed_a", "CNY", line)
    tick = lambda i, ts: (i, "cny-usd", "CNY", "USD", Decimal("6.00"), at(ts), at(ts))
    store(spark, scratch_dir, "shop_orders", [order(1, 0.2, 1), order(2, 0.2, 500), order(3, 300.2, 300.2), order(4, 400.2, 499)])
    store(spark, scratch_dir, "rate_ticks", [tick(1, 0), tick(2, 300), tick(3, 400)])
    found = {(r.order_seq, r.rate_seq) for r in history.interval_join_with_late_drop(spark, scratch_dir, 4).collect()}
    assert (1, 1) in found and not any(order == 2 for order, _ in found)


def test_running_sums_store_only_what_they_need(spark, scratch_dir):
    jobs.finish(incremental.run_item_running_sum(spark, tables_dir("sf0.001"), scratch_dir, f"{scratch_dir}/checkpoint", None))
    stored = sinks.read_table(spark, f"{scratch_dir}/store/goods_sales")
    assert sorted(stored.columns) == ["category", "qty", "sale_id", "ts"]


def test_a_merge_finds_the_spans_of_its_batch_without_a_shuffle_of_the_rows(spark, scratch_dir, monkeypatch):
    frame, plans = type(spark.range(0)), []
    collect = frame.collect
    sold = lambda low, high: spark.range(low, high).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("ts"))
    first = sold(0, 4)
    sinks.insert_new_keys(first, 0, f"{scratch_dir}/table", "id", "ts")
    monkeypatch.setattr(frame, "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
    more = first.union(sold(3, 6)).union(spark.range(9, 10).select("id", F.lit(None).cast("timestamp")))
    sinks.insert_new_keys(more, 1, f"{scratch_dir}/table", "id", "ts")
    assert plans and not any("Repartition" in plan for plan in plans)
    assert sorted(r.id for r in sinks.read_table(spark, f"{scratch_dir}/table").collect()) == [0, 1, 2, 3, 4, 5, 9]


def test_running_sums_read_the_stored_sales_twice(spark, scratch_dir):
    """Once for the sales and once for their summary."""
    jobs.finish(incremental.run_item_running_sum(spark, tables_dir("sf0.001"), scratch_dir, f"{scratch_dir}/checkpoint", None))
    stored = spark.read.parquet(f"{scratch_dir}/store/goods_sales")
    hours = [r[0] for r in stored.select(sinks.HOUR_COL).distinct().collect()]
    out = incremental._qty_within_spans({"goods_sales": stored}, hours)
    assert len(out.collect()) == spark.read.parquet(f"{scratch_dir}/out").count()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2
