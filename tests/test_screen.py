"""Sales screen queries against their DuckDB statements and hand-made cases (rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from orchard.plans import screen
from orchard.streaming import queries
from tests.conftest import assert_same_rows, tables_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_cumulative_day_window_matches_sql(spark, sf):
    d = tables_dir(sf)
    assert assert_same_rows(screen.cumulative_day_window(spark, d), screen.CUMULATIVE_DAY_WINDOW_SQL, d) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_leaderboard_matches_sql(spark, sf):
    d = tables_dir(sf)
    assert assert_same_rows(screen.day_sales_leaderboard(spark, d), screen.DAY_SALES_LEADERBOARD_SQL, d) > 0


@pytest.mark.parametrize(
    "query, sql",
    [
        (screen.category_display_totals, screen.CATEGORY_DISPLAY_TOTALS_SQL),
        (screen.day_top_goods, screen.DAY_TOP_GOODS_SQL),
        (screen.day_close_restatement, screen.DAY_CLOSE_RESTATEMENT_SQL),
        (screen.resumable_day_totals, screen.RESUMABLE_DAY_TOTALS_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_screens_match_sql(spark, sf, query, sql):
    d = tables_dir(sf)
    assert assert_same_rows(query(spark, d), sql, d) > 0


def _sales_table(spark, path, rows):
    from orchard.sources.tables import GOODS_SALES

    spark.createDataFrame(rows, GOODS_SALES).write.parquet(f"{path}/goods_sales.parquet")
    spark.createDataFrame([("a", "A", "A")], "category string, display_name string, name_en string").write.parquet(
        f"{path}/goods_types.parquet"
    )


def test_live_leaderboard(spark, scratch_dir):
    d = tables_dir("sf0.001")
    board = queries.day_sales_leaderboard(spark, d)
    assert board.columns == screen.day_sales_leaderboard(spark, d).columns
    assert assert_same_rows(board, screen.DAY_SALES_LEADERBOARD_SQL, d) > 0
    for name in ("goods_sales", "goods_types"):
        spark.read.parquet(f"{d}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert queries.day_sales_leaderboard(spark, scratch_dir).count() == 0


def test_leaderboard_hand_case(spark, scratch_dir):
    t0 = datetime(2026, 11, 11, 0, 0, 0, tzinfo=timezone.utc)
    t2 = datetime(2026, 11, 11, 0, 0, 2, 500000, tzinfo=timezone.utc)
    rows = [
        (1, t0, t0, "G1", "a", Decimal("5.00"), "CNY", 1),
        (1, t0, t0, "G1", "a", Decimal("5.00"), "CNY", 1),  # a redelivered copy
        (2, t2, t2, "G2", "b", Decimal("2.00"), "CNY", 1),
        (3, t2, t2, "G3", "c", Decimal("2.00"), "CNY", 1),
        (4, t2, t2, "G4", "d", Decimal("1.00"), "CNY", 1),
        (5, t2, t2, "G5", None, Decimal("9.00"), "CNY", 1),
        (6, t2, t2, "G6", "e", None, "CNY", 1),
    ]
    _sales_table(spark, scratch_dir, rows)
    board = screen.day_sales_leaderboard(spark, scratch_dir)
    got = {(r.tick_start.second, r.rank): (r.category, r.category_total, r.grand_total)
           for r in board.where("tick_start < '2026-11-11 00:00:04'").collect()}
    assert got[(0, 1)] == ("a", Decimal("5.00"), Decimal("5.00"))
    assert got[(1, 1)] == ("a", Decimal("5.00"), Decimal("5.00"))
    assert (1, 2) not in got
    assert got[(2, 2)] == ("b", Decimal("2.00"), Decimal("10.00"))
    assert got[(2, 3)] == ("c", Decimal("2.00"), Decimal("10.00"))
    assert board.count() == 86400 * 1 + 2 * (86400 - 2)
    cum = screen.cumulative_day_window(spark, scratch_dir)
    assert cum.where("category = 'a'").count() == 86400
    assert cum.where("category = 'a'").select("display_name").distinct().collect()[0][0] == "A"
