"""Two-level ordered operators against a plain sorted-loop computation.

Rows are made up: random keys (one hot, some null), tied timestamps and
negative values. A small fan-out forces the second prefix level.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from orchard.operators import ordered

T0 = datetime(2026, 11, 11, tzinfo=timezone.utc)


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    out = []
    for i in range(n):
        out.append((i, rnd.choice(keys), T0 + timedelta(milliseconds=rnd.randrange(0, 40_000, 250)), rnd.randint(-3, 9)))
    return out


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_running_sums_previous_and_max(spark, monkeypatch, fan_out):
    monkeypatch.setattr(ordered, "FAN_OUT", fan_out)
    rows = _rows(400, 7)
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v int")

    got_sum = {r.id: (r.total, r.pos) for r in ordered.running_sums(
        df, ["k"], ["ts", "id"], {"total": "v", "pos": ordered.F.lit(1)}, bucket_seconds=1).collect()}
    got_prev = {r.id: r.prev_id for r in ordered.previous_row(df, ["k"], ["ts", "id"], ["id"], bucket_seconds=1).collect()}
    got_max = {r.id: r.m for r in ordered.running_max_before(df, ["ts", "id"], "v", "m", bucket_seconds=1).collect()}

    ordered_rows = sorted(rows, key=lambda r: (r[2], r[0]))
    totals, counts, last, best = {}, {}, {}, None
    for i, k, _ts, v in ordered_rows:
        totals[k] = totals.get(k, 0) + v
        counts[k] = counts.get(k, 0) + 1
        assert got_sum[i] == (totals[k], counts[k])
        assert got_prev[i] == last.get(k)
        last[k] = i
        assert got_max[i] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("bucket_seconds", [1, 60])
def test_running_sums_of_odd_rows(spark, bucket_seconds):
    """Keys, times and values may be null and rows may be equal; a row without a value repeats the total before it."""
    second = lambda s: T0 + timedelta(seconds=s)
    rows = [
        ("a", None, 1, 5), ("a", second(0), 2, None), ("a", second(5), 3, 2), ("a", second(70), 4, None), ("a", second(70), 5, -3),
        (None, second(1), 6, 4), (None, second(90), 7, 1), ("b", second(2), 8, None), ("c", second(3), 9, 7), ("c", second(3), 9, 7),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v int")
    sums = lambda rows: ordered.running_sums(rows, ["k"], ["ts", "id"], {"total": "v", "pos": ordered.F.lit(1)}, bucket_seconds)
    got = sorted((r.id, r.total, r.pos) for r in sums(df).collect())
    assert got == [(1, 5, 1), (2, 5, 2), (3, 7, 3), (4, 7, 4), (5, 4, 5), (6, 4, 1), (7, 5, 2), (8, None, 1), (9, 7, 1), (9, 14, 2)]
    assert sums(df.limit(0)).collect() == []


def test_running_sums_share_one_small_summary(spark, scratch_dir):
    """The input is read for the rows and for one summary, whatever the number of sums."""
    rows = [(i, "ab"[i % 2], T0 + timedelta(seconds=i), i) for i in range(240)]
    spark.createDataFrame(rows, "id long, k string, ts timestamp, v int").write.parquet(f"{scratch_dir}/rows")
    df = spark.read.parquet(f"{scratch_dir}/rows").where("k IS NOT NULL")
    out = ordered.running_sums(df, ["k"], ["ts", "id"], {"total": "v", "pos": ordered.F.lit(1)}, keys_present=True)
    assert out.where("id = 239").select("total", "pos").collect() == [(sum(range(1, 240, 2)), 120)]
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 2


def test_running_reduce_with_user_combiners(spark):
    rows = _rows(300, 11)
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v int")
    summed = {r.id: r.reduced for r in ordered.running_reduce(
        df, ["k"], ["ts", "id"], "v", lambda a, b: a + b, "long", bucket_seconds=2).collect()}
    biggest = {r.id: r.reduced for r in ordered.running_reduce(
        df, ["k"], ["ts", "id"], "v", max, "long", bucket_seconds=3).collect()}
    totals, best = {}, {}
    for i, k, _ts, v in sorted(rows, key=lambda r: (r[2], r[0])):
        totals[k] = v if k not in totals else totals[k] + v
        best[k] = v if k not in best else max(best[k], v)
        assert summed[i] == totals[k]
        assert biggest[i] == best[k]
