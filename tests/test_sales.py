"""Sales-feed queries against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from orchard.plans import sales, sales_windows
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (sales.category_hourly_revenue, sales.CATEGORY_HOURLY_REVENUE_SQL),
    (sales.mispriced_sales, sales.MISPRICED_SALES_SQL),
    (sales.goods_project_positions, sales.GOODS_PROJECT_POSITIONS_SQL),
    (sales.word_upper_map, sales.WORD_UPPER_MAP_SQL),
    (sales.word_flat_map, sales.WORD_FLAT_MAP_SQL),
    (sales.word_long_filter, sales.WORD_LONG_FILTER_SQL),
    (sales.bounded_watermark_late_rows, sales.BOUNDED_WATERMARK_LATE_ROWS_SQL),
    (sales.late_sales_report, sales.LATE_SALES_REPORT_SQL),
    (sales.item_running_sum, sales.ITEM_RUNNING_SUM_SQL),
    (sales.keyed_running_reduce, sales.KEYED_RUNNING_REDUCE_SQL),
    (sales.category_total_changelog, sales.CATEGORY_TOTAL_CHANGELOG_SQL),
    (sales.global_window_apply, sales.GLOBAL_WINDOW_APPLY_SQL),
    (sales_windows.sliding_window_sum, sales_windows.SLIDING_WINDOW_SUM_SQL),
    (sales_windows.goods_sliding_window_sum, sales_windows.GOODS_SLIDING_WINDOW_SUM_SQL),
    (sales_windows.sliding_window_min_max, sales_windows.SLIDING_WINDOW_MIN_MAX_SQL),
    (sales_windows.labelled_sink, sales_windows.LABELLED_SINK_SQL),
    (sales_windows.sliding_window_min_by, sales_windows.SLIDING_WINDOW_MIN_BY_SQL),
    (sales_windows.sliding_window_count_map, sales_windows.SLIDING_WINDOW_COUNT_MAP_SQL),
    (sales_windows.tumbling_window_max, sales_windows.TUMBLING_WINDOW_MAX_SQL),
    (sales_windows.value_state_window_max, sales_windows.VALUE_STATE_WINDOW_MAX_SQL),
    (sales_windows.tumbling_count_window, sales_windows.TUMBLING_COUNT_WINDOW_SQL),
    (sales_windows.sliding_count_window, sales_windows.SLIDING_COUNT_WINDOW_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    d = tables_dir(sf)
    assert assert_same_rows(query(spark, d), sql, d) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_day_before(spark, sf):
    d = tables_dir(sf)
    found = sales.hourly_demand_forecast(spark, d).toPandas()
    assert len(found) == 48 * 24 and not found.duplicated(["hour_start", "category"]).any()
    assert (found["forecast"] >= 0).all()
    trial = found[found["actual"].notna()]
    assert len(trial) == 24 * 24
    before = duck_for(d).execute(f"""
        WITH s AS (SELECT * FROM ({sales.SALES_CLEAN_INGEST_SQL}) WHERE len(faults) = 0),
        d AS (SELECT date_trunc('day', max(ts)) AS last FROM s)
        SELECT epoch_us(date_trunc('hour', ts)) // 3600000000 % 24 AS hour, category, sum(qty) AS qty FROM s, d
        WHERE arrival_ts < last AND ts >= last - INTERVAL 1 DAY AND ts < last GROUP BY ALL""").df()
    trial = trial.assign(hour=trial["hour_start"].dt.hour).merge(before, "left", ["hour", "category"]).fillna({"qty": 0})
    error, simple = ((trial[c].astype(float) - trial["actual"].astype(float)).pow(2).sum() for c in ("forecast", "qty"))
    assert error < simple
