"""Hand-worked cases on small tables built here: exact bounds, ties, tails and expiry.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from orchard.functions.events import decode_event
from orchard.plans import app_events, coins, conversions, orders, sales, sales_windows, screen
from orchard.sources.tables import APP_EVENT_LINES, COIN_CHANGES, GOODS_SALES, GOODS_TYPES, RATE_TICKS, SHOP_ORDERS
from orchard.streaming import incremental, jobs

T0 = datetime(2026, 11, 11, 0, 0, 0, tzinfo=timezone.utc)


def at(ms: int) -> datetime:
    return T0 + timedelta(milliseconds=ms)


def D(x: str) -> Decimal:
    return Decimal(x)


def write(spark, path, name, schema, rows):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")


def sale(i, ms, category, price="1.00", qty=1, currency="CNY", goods_no=None):
    return (i, at(ms), at(ms), goods_no or f"GN{i:010d}", category, D(price) if price else None, currency, qty)


def order(seq, ms, currency, lines, channel="feed_a"):
    return (seq, f"{seq:017d}", at(ms), at(ms), channel, currency, lines)


def rate(seq, ms, frm, to, value):
    return (seq, f"{frm.lower()}-{to.lower()}", frm, to, D(value) if value is not None else None, at(ms), at(ms))


@pytest.fixture()
def tables(spark, scratch_dir):
    write(spark, scratch_dir, "goods_types", GOODS_TYPES, [("a", "A", "A")])
    return scratch_dir


def test_interval_join_bounds_are_exclusive(spark, tables):
    line = [("G", "a", D("10.00"), "CNY", 1)]
    write(spark, tables, "shop_orders", SHOP_ORDERS, [order(1, 1000, "CNY", line)])
    write(spark, tables, "rate_ticks", RATE_TICKS, [
        rate(10, 500, "CNY", "USD", "6.00"), rate(11, 501, "CNY", "USD", "6.00"),
        rate(12, 1499, "CNY", "USD", "6.00"), rate(13, 1500, "CNY", "USD", "6.00"),
    ])
    got = conversions.order_conversion_interval_join(spark, tables).collect()
    assert sorted((r.rate_seq, r.gap_ms) for r in got) == [(11, 499), (12, -499)]


def test_usd_left_join_takes_the_window_last_usd_rate(spark, tables):
    line = [("G", "a", D("100.00"), "CNY", 1)]
    write(spark, tables, "shop_orders", SHOP_ORDERS, [
        order(1, 1000, "CNY", line), order(2, 20_000, "CNY", line), order(3, 40_000, None, line),
    ])
    write(spark, tables, "rate_ticks", RATE_TICKS, [
        rate(10, 2000, "CNY", "USD", "6.25"), rate(11, 8000, "CNY", "USD", "6.50"),
        rate(12, 9000, "CNY", "EUR", "7.50"), rate(13, 21_000, "CNY", "EUR", "7.50"),
        rate(14, 3000, "CNY", "USD", "0.00"), rate(15, 9500, "CNY", "USD", None),
    ])
    got = {r.order_seq: (r.rate_seq, r.coefficient, r.exchange)
           for r in conversions.order_usd_left_join(spark, tables).collect()}
    assert got == {1: (11, D("6.50"), "$15.38"), 2: (None, None, "￥100.00"), 3: (None, None, "￥100.00")}


def test_conversion_rounds_half_up(spark, tables):
    lines = {1: [("G", "a", D("0.15"), "CNY", 1)], 2: [("G", "a", D("0.21"), "CNY", 1)], 3: []}
    write(spark, tables, "shop_orders", SHOP_ORDERS, [order(k, 1000 * k, "CNY", v) for k, v in lines.items()])
    write(spark, tables, "rate_ticks", RATE_TICKS, [rate(10, 500, "CNY", "USD", "6.00")])
    got = {r.order_seq: r.converted for r in conversions.order_conversion_window_join(spark, tables).collect()}
    assert got == {1: "0.03", 2: "0.04", 3: "0.00"}


def test_decode_defaults_and_bad_kinds(spark):
    # Made-up event lines: a minimal one, a quoted number, a fraction, an overflow and a truncated line.
    lines = [
        '{"event_id":102}', '{"event_id":"102"}', '{"event_id":1.5}', '{"app_id":3000000000}',
        '{"event_id": 1, "role_id": "x"', '  {"event_id": 7, "role_id": "é"}  ', '[1]', '   ',
        '{"event_id": null, "open_id": null, "extra": [1, 2]}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string").select(decode_event("line").alias("d"))
    got = [r.d for r in df.collect()]
    assert (got[0].is_bad, got[0].event_id, got[0].app_id, got[0].event_time_client, got[0].role_id) == (
        False, 102, 0, 0, "null")
    assert got[0].defaulted
    assert [g.is_bad for g in got] == [False, True, True, True, True, False, True, True, False]
    assert got[5].role_id == "é" and got[5].event_id == 7
    assert got[1].event_id is None and got[8].event_id == 0 and got[8].open_id == "null"


def test_running_counts_decode_only_lines_with_the_counted_id(spark, tables):
    # Made-up event lines: the id in other spellings and places, none at all, a copy, and empty lines.
    lines = [
        '{"event_id":102, "app_id":1}', '{"app_id":1,"event_id" : 102 }', '{"event_id":"102", "app_id":1}', '{"event_id":102.0}',
        '{"event_id":1.02e2}', '{"event_id":101, "open_id":"102"}', '{"open_id":"102"}', '{"event_id":102', "", None,
        '{"event\\u005fid":102, "app_id":1}', '{"event_id":102, "platform_id":null}',
    ]
    rows = [(i, "s", at(1000 * i), line) for i, line in enumerate(lines)]
    write(spark, tables, "app_event_lines", APP_EVENT_LINES, [*rows, rows[0]])
    out = app_events.app_event_running_counts(spark, tables)
    one, none = "appId:1 platformId:0 ", "appId:0 platformId:0 "
    assert sorted(tuple(r) for r in out.collect()) == [(0, one, 1), (1, one, 2), (10, one, 3), (11, none, 1)]
    assert "StringContains(line,102)" in out._jdf.queryExecution().executedPlan().toString()


def test_each_field_is_decoded_once(spark):
    lines = spark.createDataFrame([(1, "s", at(0), '{"event_id":102}')], APP_EVENT_LINES)
    plan = app_events.good_events(lines).where("event_id = 102")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant(") == len(app_events.FIELD_NAMES)


def test_count_windows_tails_and_firings(spark, tables):
    write(spark, tables, "goods_sales", GOODS_SALES, [sale(i, 1000 * i, "a" if i % 2 else "b", qty=1) for i in range(27)])
    tumbling = sales_windows.tumbling_count_window(spark, tables).orderBy("window_no").collect()
    assert [r.window_no for r in tumbling] == [0, 1]
    assert sum(tumbling[0].qty_by_category.values()) == 10
    sliding = sales_windows.sliding_count_window(spark, tables).orderBy("firing_no").collect()
    assert [(r.firing_no, r.rows_covered) for r in sliding] == [(1, 5), (2, 10), (3, 15), (4, 20), (5, 20)]
    assert sliding[4].qty_by_category == {"a": 10, "b": 10}


def test_sliding_and_tumbling_window_edges(spark, tables):
    write(spark, tables, "goods_sales", GOODS_SALES, [
        sale(1, 60_000, "a", qty=2), sale(2, 9_999 + 120_000, "b", qty=4), sale(3, 10_000 + 120_000, "b", qty=1),
    ])
    starts = sorted(r.window_start for r in sales_windows.sliding_window_sum(spark, tables).where("category = 'a'").collect())
    assert [int((s.replace(tzinfo=timezone.utc) - T0).total_seconds()) for s in starts] == [10, 20, 30, 40, 50, 60]
    maxes = {int((r.window_start.replace(tzinfo=timezone.utc) - T0).total_seconds()): r.max_qty
             for r in sales_windows.tumbling_window_max(spark, tables).where("category = 'b'").collect()}
    assert maxes == {120: 4, 130: 1}


def test_min_by_first_wins_a_tie(spark, tables):
    write(spark, tables, "goods_sales", GOODS_SALES, [sale(1, 1000, "a", qty=4), sale(2, 2000, "a", qty=2),
                                                      sale(3, 3000, "a", qty=2)])
    got = {r.sale_id for r in sales_windows.sliding_window_min_by(spark, tables).collect()}
    assert got == {2}


def test_alerts_with_and_without_expiry(spark, tables):
    reports = [(i + 1, "p", at(ms), at(ms), 20261111, 100, c)
               for i, (ms, c) in enumerate([(0, 101), (1000, 100), (2000, 110), (4000, 99), (5000, 105)])]
    reports.append((9, "q", at(0), at(0), None, None, 500))
    write(spark, tables, "coin_changes", COIN_CHANGES, reports)
    plain = {r.change_seq: (r.alert_kind, r.prev_coins) for r in coins.coin_violation_alerts(spark, tables).collect()}
    assert plain == {1: ("first", None), 3: ("repeat", 101), 5: ("repeat", 110)}
    ttl = {r.change_seq: (r.alert_kind, r.prev_coins) for r in coins.coin_violation_alerts_ttl(spark, tables).collect()}
    assert ttl == {1: ("first", None), 3: ("repeat", 101), 5: ("first", None)}


def test_assemble_orders_totals_and_last_line(spark, tables):
    write(spark, tables, "shop_orders", SHOP_ORDERS, [
        order(1, 0, "CNY", [("G1", "a", D("10.00"), "CNY", 2), ("G2", "a", D("0.50"), "CNY", 3)]),
        order(2, 0, "CNY", []), order(3, 0, "CNY", None),
        order(4, 0, "CNY", [("G1", "a", None, "CNY", 2), ("G2", "a", D("1.00"), "CNY", None)]),
    ])
    got = {r.order_seq: (r.line_count, r.total_amt, r.last_line_qty) for r in orders.assemble_orders(spark, tables).collect()}
    assert got == {1: (2, D("21.50"), 3), 2: (0, D("0.00"), None), 3: (0, D("0.00"), None), 4: (2, D("0.00"), None)}


def test_changelog_withdraws_then_adds(spark, tables):
    write(spark, tables, "goods_sales", GOODS_SALES, [sale(1, 0, "a", price="1.00"), sale(2, 1000, "a", price="2.00")])
    got = sorted((r.step, r.is_add, r.total) for r in sales.category_total_changelog(spark, tables).collect())
    assert got == [(1, True, D("1.00")), (2, False, D("1.00")), (2, True, D("3.00"))]


def test_leaderboard_ties_and_grand_total(spark, tables):
    write(spark, tables, "goods_sales", GOODS_SALES, [
        sale(1, 0, "a", "10.00"), sale(2, 0, "b", "10.00"), sale(3, 0, "c", "30.00"), sale(4, 0, "d", "40.00"),
    ])
    first = screen.day_sales_leaderboard(spark, tables).where("tick_start = timestamp'2026-11-11 00:00:00'")
    got = [(r.rank, r.category, r.grand_total) for r in first.orderBy("rank").collect()]
    assert got == [(1, "d", D("90.00")), (2, "c", D("90.00")), (3, "a", D("90.00"))]


def test_route_split_keeps_every_row_once(spark, tables):
    write(spark, tables, "shop_orders", SHOP_ORDERS, [order(1, 0, "CNY", [])])
    write(spark, tables, "rate_ticks", RATE_TICKS, [rate(10, 0, "CNY", "USD", "6.50"), rate(11, 0, "USD", "CNY", "6.50")])
    got = {(r.route, r.source) for r in orders.record_route_split(spark, tables).collect()}
    assert got == {("orders", "order"), ("rates", "rate")}
    text = orders.render_records(spark, tables).where("source = 'order'").collect()[0].record_text
    assert text == "OrderInfo [orderId=00000000000000001, timeStamp=2026-11-11 00:00:00.000, totalAmt=0.00, goods=[], currencyType=CNY]"


def test_only_single_json_objects_are_good(spark):
    from orchard.functions.events import with_decoded

    # Lines made up for the test.
    good = ['{"event_id":1}', '  {"event_id":1, "x":[{"a":"]"}]} ', "{}"]
    bad = ['{"event_id":1}{"event_id":2}', '{"event_id":1} x}', '{"event_id":1},{"event_id":2}', "[1]", '{"event_id":1}]}', "", '{"event_id":1', '{"a":1}],["end of line"],{}']
    rows = with_decoded(spark.createDataFrame([(x,) for x in good + bad], "line string")).collect()
    assert [r.line for r in rows if not r.is_bad] == good


def test_pairs_come_in_order_of_their_spans_without_being_sorted(spark, tables):
    span_s, end = 6 * 3600, 6 * 3600 * 1000
    line = [("G", "a", D("10.00"), "CNY", 1)]
    write(spark, tables, "shop_orders", SHOP_ORDERS, [order(1, 1000, "CNY", line), order(2, end - 1, "CNY", line), order(3, end, "CNY", line)])
    write(spark, tables, "rate_ticks", RATE_TICKS, [rate(10, 1200, "CNY", "USD", "6.00"), rate(11, end + 100, "CNY", "USD", "5.00")])
    orders_, rates_ = conversions.orders_with_totals(spark, tables), spark.read.parquet(f"{tables}/rate_ticks.parquet")
    start = int(T0.timestamp())
    for pair_up, want in (
        (conversions.window_join_pairs, {(1, 10, start), (3, 11, start + span_s)}),
        (conversions.interval_join_pairs, {(1, 10, start), (2, 11, start), (3, 11, start + span_s)}),
    ):
        pairs = pair_up(orders_, rates_, span_s).sortWithinPartitions("span_start")
        above_join, join, _ = pairs._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")
        assert join and "Sort [" not in above_join and "Exchange" not in above_join
        assert {(r.order_seq, r.rate_seq, r.span_start) for r in pairs.collect()} == want


def test_window_join_stream_stores_order_totals_only(spark, tables):
    line = [("G", "a", D("10.00"), "CNY", 1)]
    write(spark, tables, "shop_orders", SHOP_ORDERS, [order(1, 1000, "CNY", line)] * 2)
    write(spark, tables, "rate_ticks", RATE_TICKS, [rate(10, 1200, "CNY", "USD", "6.00")])
    base = f"{tables}/job"
    jobs.finish(incremental.run_order_conversion_window_join(spark, tables, base, f"{tables}/ck"))
    assert [(r.order_seq, r.rate_seq, r.converted) for r in incremental.read_output(spark, base).collect()] == [(1, 10, "1.67")]
    stored = spark.read.parquet(f"{base}/store/shop_orders")
    assert "goods" not in stored.columns and [r.total_amt for r in stored.collect()] == [D("10.00")]
