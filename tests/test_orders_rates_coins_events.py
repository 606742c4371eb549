"""Order, conversion, rate, coin and app-event queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from orchard.plans import app_events, coins, conversions, orders, rates
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (orders.assemble_orders, orders.ASSEMBLE_ORDERS_SQL),
    (orders.order_lines_flat, orders.ORDER_LINES_FLAT_SQL),
    (orders.order_id_collisions, orders.ORDER_ID_COLLISIONS_SQL),
    (orders.order_sql_filter, orders.ORDER_SQL_FILTER_SQL),
    (orders.order_table_select, orders.ORDER_TABLE_SELECT_SQL),
    (orders.order_retract_changelog, orders.ORDER_RETRACT_CHANGELOG_SQL),
    (orders.order_sql_union_all, orders.ORDER_SQL_UNION_ALL_SQL),
    (orders.order_dedup_upsert, orders.ORDER_DEDUP_UPSERT_SQL),
    (orders.typed_stream_source, orders.TYPED_STREAM_SOURCE_SQL),
    (orders.render_records, orders.RENDER_RECORDS_SQL),
    (orders.order_rate_connect_text, orders.ORDER_RATE_CONNECT_TEXT_SQL),
    (orders.record_route_split, orders.RECORD_ROUTE_SPLIT_SQL),
    (conversions.order_conversion_window_join, conversions.ORDER_CONVERSION_WINDOW_JOIN_SQL),
    (conversions.order_conversion_interval_join, conversions.ORDER_CONVERSION_INTERVAL_JOIN_SQL),
    (conversions.window_cogroup, conversions.WINDOW_COGROUP_SQL),
    (conversions.order_usd_left_join, conversions.ORDER_USD_LEFT_JOIN_SQL),
    (conversions.daily_usd_order_revenue, conversions.DAILY_USD_ORDER_REVENUE_SQL),
    (conversions.daily_exchange_gain, conversions.DAILY_EXCHANGE_GAIN_SQL),
    (conversions.convert_sale_amounts, conversions.CONVERT_SALE_AMOUNTS_SQL),
    (rates.rate_window_last, rates.RATE_WINDOW_LAST_SQL),
    (rates.rate_feed_union, rates.RATE_FEED_UNION_SQL),
    (rates.custom_sink, rates.CUSTOM_SINK_SQL),
    (rates.rate_feed_health, rates.RATE_FEED_HEALTH_SQL),
    (orders.categories_bought_together, orders.CATEGORIES_BOUGHT_TOGETHER_SQL),
    (orders.order_channel_daily, orders.ORDER_CHANNEL_DAILY_SQL),
    (coins.bounded_table_scan, coins.BOUNDED_TABLE_SCAN_SQL),
    (coins.coin_daily_violations, coins.COIN_DAILY_VIOLATIONS_SQL),
    (coins.coin_violation_alerts, coins.COIN_VIOLATION_ALERTS_SQL),
    (coins.coin_violation_alerts_ttl, coins.COIN_VIOLATION_ALERTS_TTL_SQL),
    (coins.player_retention, coins.PLAYER_RETENTION_SQL),
    (coins.coin_violation_cases, coins.COIN_VIOLATION_CASES_SQL),
    (coins.keyed_count_window, coins.KEYED_COUNT_WINDOW_SQL),
    (coins.latest_violation_upsert, coins.LATEST_VIOLATION_UPSERT_SQL),
    (app_events.decode_json_events, app_events.DECODE_JSON_EVENTS_SQL),
    (app_events.app_event_ingest, app_events.APP_EVENT_INGEST_SQL),
    (app_events.app_event_platform_counts, app_events.APP_EVENT_PLATFORM_COUNTS_SQL),
    (app_events.app_event_running_counts, app_events.APP_EVENT_RUNNING_COUNTS_SQL),
    (app_events.app_daily_players, app_events.APP_DAILY_PLAYERS_SQL),
    (app_events.app_event_quality_report, app_events.APP_EVENT_QUALITY_REPORT_SQL),
    (app_events.raw_record_ingest, app_events.RAW_RECORD_INGEST_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    d = tables_dir(sf)
    rows = assert_same_rows(query(spark, d), sql, d)
    # Collisions depend on the data; every other query returns rows on these tables.
    assert rows > 0 or query is orders.order_id_collisions
