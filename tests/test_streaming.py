"""Stream jobs replayed over several micro-batches give the batch results.

Tables are cut into arrival-ordered files; jobs read one file per batch.
Restart tests stop a job part-way, let more files land and resume from the
same checkpoint.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orchard.plans import app_events, coins, conversions, orders, rates, sales, screen
from orchard.streaming import jobs, sinks
from tests.conftest import assert_same_rows, tables_dir
from tests.replay import copy_table, hold_back, release, replay_tables

SF = "sf0.001"


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """The small tables cut into 6 arrival-ordered files each."""
    out = str(tmp_path_factory.mktemp("replayed"))
    files = replay_tables(
        spark, tables_dir(SF), out, ["goods_sales", "shop_orders", "rate_ticks", "coin_changes", "app_event_lines"], 6
    )
    copy_table(tables_dir(SF), out, "goods_types")
    return out, files


def _run(q):
    jobs.finish(q)


def _run_live(q, timeout_s: float = 120.0):
    """Run a processing-time query until a batch has run at a far-future watermark, then stop.

    A live query runs a batch without new data once its event-time watermark
    moves, which fires the timers of everything the watermark passed.
    """
    try:
        q.processAllAvailable()
        deadline = time.time() + timeout_s
        while time.time() < deadline:
            marks = [p.get("eventTime", {}).get("watermark", "") for p in q.recentProgress]
            if any(m.startswith(("2029", "203")) for m in marks):
                break
            time.sleep(0.5)
        else:
            raise AssertionError("the watermark never passed the end marker")
        if q.exception() is not None:
            raise q.exception()
    finally:
        q.stop()


def test_sales_dedup_upsert_is_idempotent(spark, replayed, scratch_dir):
    out, _ = replayed
    target, ck = f"{scratch_dir}/t", f"{scratch_dir}/ck"
    _run(jobs.run_dedup_upsert(spark, out, "goods_sales", "sale_id", target, ck))
    first = sinks.read_table(spark, target)
    assert_same_rows(first.select("sale_id", "ts", "category", "qty"),
                     "SELECT DISTINCT sale_id, ts, category, qty FROM goods_sales", tables_dir(SF))
    n = first.count()
    # Rerunning the same input with a new checkpoint into the same table adds nothing.
    _run(jobs.run_dedup_upsert(spark, out, "goods_sales", "sale_id", target, f"{scratch_dir}/ck2"))
    assert sinks.read_table(spark, target).count() == n


def test_merge_keeps_every_sale_whatever_the_batches(spark, tmp_path, scratch_dir):
    src = str(tmp_path / "tables")
    files = replay_tables(spark, tables_dir(SF), src, ["goods_sales"], 4)["goods_sales"]
    target = f"{scratch_dir}/t"

    def merged(checkpoint: str, per_batch: int | None) -> tuple[int, int]:
        _run(jobs.run_dedup_upsert(spark, src, "goods_sales", "sale_id", target, f"{scratch_dir}/{checkpoint}", per_batch))
        ids = sinks.read_table(spark, target).select("sale_id")
        return ids.count(), ids.distinct().count()

    n = spark.read.parquet(f"{tables_dir(SF)}/goods_sales.parquet").select("sale_id").distinct().count()
    assert merged("four", 1) == (n, n)
    assert merged("one", None) == (n, n)
    hold_back(files, 1)
    assert merged("some", None) == (n, n)


def test_order_dedup_upsert_keeps_nested_lines(spark, replayed, scratch_dir):
    out, _ = replayed
    target = f"{scratch_dir}/t"
    _run(jobs.run_dedup_upsert(spark, out, "shop_orders", "order_seq", target, f"{scratch_dir}/ck"))
    got = sinks.read_table(spark, target).select("order_seq", "order_id", "ts", "arrival_ts", "channel", "currency", "goods")
    assert_same_rows(got, orders.ORDER_DEDUP_UPSERT_SQL, tables_dir(SF))


def test_category_day_totals_stream(spark, replayed, scratch_dir):
    out, _ = replayed
    _run(jobs.run_category_day_totals(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = sinks.read_latest(spark, f"{scratch_dir}/t", ["day", "category"]).select(
        "day", "category", "revenue", "qty_sum", "sales", "last_ts"
    )
    assert_same_rows(got, jobs.CATEGORY_DAY_TOTALS_SQL, tables_dir(SF))


def test_resumable_day_totals_survive_a_restart(spark, tmp_path, scratch_dir):
    src = str(tmp_path / "tables")
    files = replay_tables(spark, tables_dir(SF), src, ["goods_sales"], 6)["goods_sales"]
    held = hold_back(files, 2)
    target, ck = f"{scratch_dir}/t", f"{scratch_dir}/ck"
    _run(jobs.run_resumable_day_totals(spark, src, target, ck))
    part = sinks.read_latest(spark, target, ["day", "category"])
    assert part.count() > 0
    release(held)
    _run(jobs.run_resumable_day_totals(spark, src, target, ck))
    got = sinks.read_latest(spark, target, ["day", "category"]).select("day", "category", "total_price", "sales")
    assert_same_rows(got, screen.RESUMABLE_DAY_TOTALS_SQL, tables_dir(SF))


def test_latest_violation_stream(spark, replayed, scratch_dir):
    out, _ = replayed
    _run(jobs.run_latest_violation(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = sinks.read_latest(spark, f"{scratch_dir}/t", ["user_name"]).select(
        "user_name", "v.change_seq", "v.ts", "v.coins", "v.coin_limit", "violations"
    )
    assert_same_rows(got, coins.LATEST_VIOLATION_UPSERT_SQL, tables_dir(SF))


def test_typed_stream_source_loses_nothing(spark, replayed, scratch_dir):
    out, _ = replayed
    _run(jobs.run_typed_stream_source(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck", max_files_per_trigger=2))
    got = spark.read.parquet(f"{scratch_dir}/t")
    assert_same_rows(got, orders.TYPED_STREAM_SOURCE_SQL, tables_dir(SF))


def test_custom_sink_calls_user_code_once_per_tick_across_restarts(spark, tmp_path, scratch_dir):
    src = str(tmp_path / "tables")
    files = replay_tables(spark, tables_dir(SF), src, ["rate_ticks"], 4)["rate_ticks"]
    held = hold_back(files, 1)
    received, calls = f"{scratch_dir}/received", spark.sparkContext.accumulator(0)

    def count(tick: dict) -> dict:
        calls.add(1)
        return tick

    _run(jobs.run_custom_sink(spark, src, count, received, f"{scratch_dir}/ck"))
    before = calls.value
    assert before == spark.read.parquet(received).count() > 0
    release(held)
    # A restart with a fresh checkpoint reads every file again; delivered ticks are skipped.
    _run(jobs.run_custom_sink(spark, src, count, received, f"{scratch_dir}/ck2"))
    got = spark.read.parquet(received).select("rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts")
    assert_same_rows(got, rates.CUSTOM_SINK_SQL, tables_dir(SF))
    assert before < calls.value == got.count()
    _run(jobs.run_custom_sink(spark, src, count, received, f"{scratch_dir}/ck3"))
    assert calls.value == got.count()


@pytest.mark.parametrize("ttl", [None, coins.ALERT_TTL_MS])
def test_recomputed_alerts_need_no_later_event(spark, replayed, scratch_dir, ttl):
    from orchard.streaming import incremental

    out, _ = replayed
    _run(incremental.run_coin_violation_alerts(spark, out, f"{scratch_dir}/a", f"{scratch_dir}/ck", ttl_ms=ttl))
    got = incremental.read_output(spark, f"{scratch_dir}/a")
    if ttl is None:
        assert_same_rows(got, coins.COIN_VIOLATION_ALERTS_SQL, tables_dir(SF))
    else:
        assert_same_rows(got.drop("day", "coin_limit"), coins.COIN_VIOLATION_ALERTS_TTL_SQL, tables_dir(SF))


def test_labelled_sink_writes_one_location_per_label(spark, replayed, scratch_dir):
    out, _ = replayed
    base = f"{scratch_dir}/out"
    _run(jobs.run_labelled_min_max(spark, out, base, f"{scratch_dir}/ck"))
    assert sorted(os.listdir(base)) == ["_SUCCESS", "label=max", "label=min"] or sorted(
        d for d in os.listdir(base) if d.startswith("label=")
    ) == ["label=max", "label=min"]
    got = sinks.read_latest(spark, base, ["label", "window_start", "category"]).select(
        "label", "window_start", "category", F.col("value").cast("int").alias("value")
    )
    from orchard.plans.sales_windows import LABELLED_SINK_SQL

    assert_same_rows(got, LABELLED_SINK_SQL, tables_dir(SF))


def test_sales_ingest_parts_clean_from_faulty(spark, replayed, scratch_dir):
    out, _ = replayed
    clean, faulty = f"{scratch_dir}/clean", f"{scratch_dir}/faulty"
    # The second run has a new checkpoint and larger batches; it must add nothing.
    for run, files in (("a", 1), ("b", None)):
        _run(jobs.run_sales_clean_ingest(spark, out, clean, faulty, f"{scratch_dir}/{run}", files))
        good, bad = sinks.read_table(spark, clean), sinks.read_table(spark, faulty)
        assert good.where(F.size("faults") > 0).count() == 0 and bad.where(F.size("faults") == 0).count() == 0
        assert assert_same_rows(good.unionByName(bad), sales.SALES_CLEAN_INGEST_SQL, tables_dir(SF)) > 0


def test_app_event_ingest_with_quarantine_and_start_position(spark, replayed, scratch_dir):
    out, _ = replayed
    ev, qu, ck = f"{scratch_dir}/ev", f"{scratch_dir}/qu", f"{scratch_dir}/ck"
    _run(jobs.run_app_event_ingest(spark, out, "earliest", ev, qu, ck))
    got = sinks.read_table(spark, ev).select("line_id", "arrival_ts", *app_events.FIELD_NAMES)
    assert_same_rows(got, app_events.APP_EVENT_INGEST_SQL, tables_dir(SF))
    bad = sinks.read_table(spark, qu)
    want_bad = app_events.app_event_ingest(spark, tables_dir(SF))
    total = spark.read.parquet(f"{tables_dir(SF)}/app_event_lines.parquet").select("line_id").distinct().count()
    assert bad.count() + want_bad.count() == total
    # A timestamp start position keeps only lines arriving at or after it.
    start = datetime(2026, 11, 10, tzinfo=timezone.utc)
    _run(jobs.run_app_event_ingest(spark, out, start, f"{scratch_dir}/ev2", f"{scratch_dir}/qu2", f"{scratch_dir}/ck2"))
    later = sinks.read_table(spark, f"{scratch_dir}/ev2")
    assert later.count() > 0 and later.where(F.col("arrival_ts") < F.lit(start)).count() == 0


def test_raw_record_ingest_from_timestamp(spark, replayed, scratch_dir):
    out, _ = replayed
    _run(jobs.run_raw_record_ingest(spark, out, app_events.INGEST_START, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = spark.read.parquet(f"{scratch_dir}/t").select("line_id", "shard", "value", "arrival_ts")
    assert_same_rows(got, app_events.RAW_RECORD_INGEST_SQL, tables_dir(SF))


def test_raw_record_ingest_latest_skips_landed_files(spark, tmp_path, scratch_dir):
    src = str(tmp_path / "tables")
    files = replay_tables(spark, tables_dir(SF), src, ["app_event_lines"], 3)["app_event_lines"]
    held = hold_back(files, 2)
    target, ck = f"{scratch_dir}/t", f"{scratch_dir}/ck"
    _run(jobs.run_raw_record_ingest(spark, src, "latest", target, ck))
    release(held)
    _run(jobs.run_raw_record_ingest(spark, src, "latest", target, ck))
    got = spark.read.parquet(target)
    want = spark.read.parquet(held[0][1])
    assert got.count() == want.count() and got.join(want, "line_id", "left_anti").count() == 0


def test_interval_join_with_late_drop_finds_only_true_pairs(spark, replayed, scratch_dir):
    out, _ = replayed
    _run(jobs.run_interval_join_with_late_drop(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = spark.read.parquet(f"{scratch_dir}/t")
    batch = conversions.order_conversion_interval_join(spark, tables_dir(SF))
    assert got.join(batch, ["order_seq", "rate_seq"], "left_anti").count() == 0


def test_streaming_leaderboard_equals_batch(spark, replayed, scratch_dir):
    out, _ = replayed
    base = f"{scratch_dir}/lb"
    _run(jobs.run_day_sales_leaderboard(spark, out, base, f"{scratch_dir}/ck", max_files_per_trigger=2))
    got = spark.read.parquet(f"{base}/board").select(
        "day", "tick_start", "rank", "category", "category_total", "grand_total"
    )
    assert_same_rows(got, screen.DAY_SALES_LEADERBOARD_SQL, tables_dir(SF))


@pytest.mark.parametrize("ttl", [None, coins.ALERT_TTL_MS])
def test_streaming_alerts_equal_batch(spark, tmp_path, scratch_dir, ttl):
    from orchard.sources.tables import COIN_CHANGES

    src = str(tmp_path / "tables")
    replay_tables(spark, tables_dir(SF), src, ["coin_changes"], 5)
    # Made-up far-future violations by a made-up player (filters act before the watermark, so
    # they must pass them): the first one's batch moves the watermark past every real report;
    # the second one's batch runs at that watermark, firing every buffered report's timer.
    # A made-up far-future violation by a made-up player moves the event-time watermark past
    # every real report (filters act before the watermark, so it must pass them).
    end = datetime(2030, 1, 1, tzinfo=timezone.utc)
    _add_end_marker(spark, src, "coin_changes", COIN_CHANGES, (-1, "end-marker", end, end, None, 100, 101), 0)
    _run_live(jobs.run_violation_alerts(
        spark, src, f"{scratch_dir}/t", f"{scratch_dir}/ck", ttl_ms=ttl, trigger={"processingTime": "200 milliseconds"}
    ))
    got = spark.read.parquet(f"{scratch_dir}/t").where(F.col("user_name") != "end-marker")
    if ttl is None:
        assert_same_rows(got, coins.COIN_VIOLATION_ALERTS_SQL, tables_dir(SF))
    else:
        cols = ["change_seq", "user_name", "ts", "coins", "alert_kind", "prev_change_seq", "prev_ts", "prev_coins"]
        assert_same_rows(got.select(*cols), coins.COIN_VIOLATION_ALERTS_TTL_SQL, tables_dir(SF))


@pytest.mark.parametrize(
    "runner, sql",
    [
        ("run_order_conversion_window_join", "ORDER_CONVERSION_WINDOW_JOIN_SQL"),
        ("run_order_conversion_interval_join", "ORDER_CONVERSION_INTERVAL_JOIN_SQL"),
        ("run_order_usd_left_join", "ORDER_USD_LEFT_JOIN_SQL"),
        ("run_window_cogroup", "WINDOW_COGROUP_SQL"),
        ("run_daily_usd_order_revenue", "DAILY_USD_ORDER_REVENUE_SQL"),
    ],
)
def test_recomputed_joins_equal_batch(spark, replayed, scratch_dir, runner, sql):
    from orchard.streaming import incremental

    out, _ = replayed
    base = f"{scratch_dir}/job"
    _run(getattr(incremental, runner)(spark, out, base, f"{scratch_dir}/ck"))
    assert_same_rows(incremental.read_output(spark, base), getattr(conversions, sql), tables_dir(SF))


def test_recomputed_running_sum_survives_restart_and_late_rows(spark, tmp_path, scratch_dir):
    from orchard.plans.sales import ITEM_RUNNING_SUM_SQL
    from orchard.streaming import incremental

    src = str(tmp_path / "tables")
    files = replay_tables(spark, tables_dir(SF), src, ["goods_sales"], 5)["goods_sales"]
    held = hold_back(files, 3)
    base, ck = f"{scratch_dir}/job", f"{scratch_dir}/ck"
    _run(incremental.run_item_running_sum(spark, src, base, ck))
    release(held)
    _run(incremental.run_item_running_sum(spark, src, base, ck))
    assert_same_rows(incremental.read_running_sums(spark, base), ITEM_RUNNING_SUM_SQL, tables_dir(SF))


@pytest.mark.parametrize(
    "runner, sql",
    [("run_keyed_running_reduce", "KEYED_RUNNING_REDUCE_SQL"), ("run_category_total_changelog", "CATEGORY_TOTAL_CHANGELOG_SQL")],
)
def test_recomputed_running_work_equals_batch(spark, replayed, scratch_dir, runner, sql):
    from orchard.plans import sales
    from orchard.streaming import incremental

    out, _ = replayed
    base = f"{scratch_dir}/job"
    _run(getattr(incremental, runner)(spark, out, base, f"{scratch_dir}/ck"))
    assert_same_rows(incremental.read_output(spark, base), getattr(sales, sql), tables_dir(SF))


def _add_end_marker(spark, src, name, schema, row, i):
    """A made-up far-future row in a later file of table ``name``."""
    staging = f"{src}/end_{name}_{i}"
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    dest = f"{src}/{name}.parquet/zz-end-{i}.parquet"
    os.rename(f"{staging}/{part}", dest)
    # In the past (a file source may skip files stamped in the future), after every replayed file.
    stamp = time.time() - 5 + i
    os.utime(dest, (stamp, stamp))


def test_value_state_window_max_stream_equals_batch(spark, tmp_path, scratch_dir):
    from orchard.plans.sales_windows import VALUE_STATE_WINDOW_MAX_SQL
    from orchard.sources.tables import GOODS_SALES

    src = str(tmp_path / "tables")
    replay_tables(spark, tables_dir(SF), src, ["goods_sales"], 4)
    target, ck = f"{scratch_dir}/t", f"{scratch_dir}/ck"
    # The first marker's batch moves the event-time watermark past every real row; the second
    # marker's batch runs at that watermark and fires every pending window timer.
    # A made-up far-future sale moves the event-time watermark past every real row.
    end = datetime(2030, 1, 1, tzinfo=timezone.utc)
    _add_end_marker(spark, src, "goods_sales", GOODS_SALES, (-1, end, end, "GN-END", "end-marker", D("1.00"), "CNY", 1), 0)
    _run_live(jobs.run_value_state_window_max(spark, src, target, ck, trigger={"processingTime": "200 milliseconds"}))
    got = spark.read.parquet(target).where(F.col("category") != "end-marker")
    assert_same_rows(got, VALUE_STATE_WINDOW_MAX_SQL, tables_dir(SF))


def test_recomputed_interval_join_on_larger_tables(spark, tmp_path, scratch_dir):
    from orchard.streaming import incremental

    src = str(tmp_path / "tables")
    replay_tables(spark, tables_dir("sf0.01"), src, ["shop_orders", "rate_ticks"], 3)
    base = f"{scratch_dir}/job"
    _run(incremental.run_order_conversion_interval_join(spark, src, base, f"{scratch_dir}/ck"))
    n = assert_same_rows(
        incremental.read_output(spark, base), conversions.ORDER_CONVERSION_INTERVAL_JOIN_SQL, tables_dir("sf0.01")
    )
    assert n > 0


@pytest.mark.parametrize(
    "runner, sql, cols, partitioned",
    [
        ("run_order_sql_filter", "orders.ORDER_SQL_FILTER_SQL", None, False),
        ("run_order_sql_union_all", "orders.ORDER_SQL_UNION_ALL_SQL", None, False),
        ("run_record_route_split", "orders.RECORD_ROUTE_SPLIT_SQL", ["route", "source", "src_id", "record_text"], True),
        ("run_rate_feed_union", "rates.RATE_FEED_UNION_SQL",
         ["label", "rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts"], True),
        ("run_global_window_apply", "sales.GLOBAL_WINDOW_APPLY_SQL", None, False),
    ],
)
def test_append_streams_equal_batch(spark, replayed, scratch_dir, runner, sql, cols, partitioned):
    from orchard.plans import sales
    from orchard.streaming import appends

    out, _ = replayed
    _run(getattr(appends, runner)(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = spark.read.parquet(f"{scratch_dir}/t")
    if cols:
        got = got.select(*cols)
    module, name = sql.split(".")
    statement = getattr({"orders": orders, "rates": rates, "sales": sales}[module], name)
    assert_same_rows(got, statement, tables_dir(SF))
    if partitioned:
        assert any(d.startswith(("route=", "label=")) for d in os.listdir(f"{scratch_dir}/t"))


@pytest.mark.parametrize(
    "runner, sql, keys",
    [
        ("run_sliding_window_sum", "SLIDING_WINDOW_SUM_SQL", ["window_start", "category"]),
        ("run_tumbling_window_max", "TUMBLING_WINDOW_MAX_SQL", ["window_start", "category"]),
    ],
)
def test_windowed_upserts_equal_batch(spark, replayed, scratch_dir, runner, sql, keys):
    from orchard.plans import sales_windows
    from orchard.streaming import appends

    out, _ = replayed
    _run(getattr(appends, runner)(spark, out, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = sinks.read_latest(spark, f"{scratch_dir}/t", keys)
    assert_same_rows(got, getattr(sales_windows, sql), tables_dir(SF))
