"""Sliding windows against plain loops, on rows made up here."""

from __future__ import annotations

from collections import defaultdict
from operator import add

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators import windows
from orchard.plans import sales_windows
from tests.conftest import tables_dir

#: Seconds around the epoch and around the edge of a block of ten-second panes.
SECONDS = [-25, -1, 0, 3, 59, 61, 200, 81_905, 81_915, 81_925, 81_999]


def _aggregates_first(df: DataFrame) -> bool:
    """Whether rows are summed up before any step that copies them."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Expand" not in plan and -1 < plan.find("Generate") < plan.find("Aggregate")


@pytest.mark.parametrize("size, slide", [(60, 10), (60, 25), (10, 30), (10, 10)])
def test_sliding_windows_merge_their_panes(spark, size, slide):
    rows = [(s, k, i + 1) for i, s in enumerate(SECONDS) for k in ("a", None)[: 1 + i % 2]]
    df = spark.createDataFrame(rows, "s long, k string, v long").withColumn("ts", F.timestamp_seconds("s"))
    got = windows.sliding_agg(df, "ts", ["k"], {"total": (F.sum("v"), add)}, size, slide)
    want = defaultdict(int)
    for s, k, v in rows:
        for start in range(s // slide * slide, s - size, -slide):
            want[start, k] += v
    found = got.select(F.unix_seconds("window_start"), F.unix_seconds("window_end") - F.unix_seconds("window_start"), "k", "total").collect()
    assert len(found) == len(want) and {(s, k): v for s, _, k, v in found} == want and {n for _, n, _, _ in found} == {size}


@pytest.mark.parametrize("size, slide", [(20, 5), (7, 3), (3, 5), (4, 4)])
def test_count_windows_merge_their_panes(spark, size, slide):
    rows = [(i, "abc"[i * i % 3], i) for i in range(43)]
    df = spark.createDataFrame(rows, "i long, k string, v long").withColumn("ts", F.timestamp_seconds(F.col("i")))
    got = {r.firing_no: (r.rows_covered, r.by_key) for r in windows.sliding_count_windows(df, ["ts", "i"], "k", "v", size, slide).collect()}
    want = {}
    for f in range(1, len(rows) // slide + 1):
        some, sums = rows[max(0, slide * f - size) : slide * f], defaultdict(int)
        for _, k, v in some:
            sums[k] += v
        want[f] = len(some), dict(sums)
    assert got == want


@pytest.mark.parametrize("query", [sales_windows.goods_sliding_window_sum, sales_windows.sliding_window_min_by, sales_windows.sliding_count_window])
def test_sales_are_summed_up_before_they_are_copied(spark, query):
    assert _aggregates_first(query(spark, tables_dir("sf0.001")))
