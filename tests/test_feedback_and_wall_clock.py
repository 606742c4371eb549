"""The feedback loop against a plain Python loop, and the processing-time leaderboard."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orchard.operators.iterate import iterate_until
from orchard.plans import sales
from orchard.sources.tables import SCHEMAS
from orchard.streaming import jobs
from tests.conftest import tables_dir


def _python_loop(qty: int, limit: int) -> tuple[int, int, bool]:
    prev, value, r = 0, qty, 0
    while True:
        r += 1
        prev, value = value, prev + value
        if value >= limit:
            return r, value, True
        if value <= 0 and prev <= 0:
            return r, value, False


def test_feedback_matches_python_loop(spark):
    got = sales.stream_iterate_feedback(spark, tables_dir("odd"))
    rows = got.collect()
    seeds = spark.read.parquet(f"{tables_dir('odd')}/goods_sales.parquet").where("qty IS NOT NULL")
    assert len(rows) == seeds.select("sale_id").distinct().count()
    for r in rows:
        assert (r.rounds, r.value, r.reached) == _python_loop(r.qty, sales.FEEDBACK_LIMIT)


def test_iterate_stops_at_round_limit(spark, scratch_dir):
    # Made-up seeds: one converges in two rounds, one never moves.
    seeds = spark.createDataFrame([(1, 30), (2, 7)], "id int, value int")
    out = iterate_until(
        seeds,
        lambda df: df.withColumn("value", F.when(F.col("value") >= 10, F.col("value") * 2).otherwise(F.col("value"))),
        lambda df: F.col("value") >= 100,
        f"{scratch_dir}/out",
        max_rounds=3,
    )
    got = {r.id: (r.rounds, r.value, r.reached) for r in out.collect()}
    assert got == {1: (2, 120, True), 2: (3, 7, False)}


def test_wall_clock_board_ranks_the_processing_day(spark, scratch_dir):
    d = tables_dir("sf0.001")
    base = f"{scratch_dir}/wc"
    jobs.finish(jobs.run_wall_clock_leaderboard(spark, d, base, f"{scratch_dir}/ck", max_files_per_trigger=None))
    board = spark.read.parquet(f"{base}/board").orderBy("batch_id", "rank").collect()
    last = [r for r in board if r.batch_id == board[-1].batch_id]
    # Every sale is processed on the same (processing-time) day, so the final refresh
    # ranks the whole input's per-category totals.
    totals = (
        spark.read.parquet(f"{d}/goods_sales.parquet")
        .where("category IS NOT NULL AND unit_price IS NOT NULL")
        .dropDuplicates(["sale_id"])
        .groupBy("category")
        .agg(F.sum("unit_price").alias("t"))
        .collect()
    )
    ordered = sorted(totals, key=lambda r: (-r.t, r.category))[:3]
    assert [(r.category, r.category_total) for r in last] == [(r.category, r.t) for r in ordered]
    assert last[0].grand_total == sum((r.t for r in totals), Decimal(0))


def _batches(monkeypatch, query, spark, tables: str) -> int:
    """How many batches with rows the stream behind ``query`` takes."""
    ended, finish = [], jobs.finish
    monkeypatch.setattr(jobs, "finish", lambda q: (finish(q), ended.append(q)))
    assert query(spark, tables).count() > 0
    return sum(p["numInputRows"] > 0 for q in ended for p in q.recentProgress)


def test_wall_clock_board_takes_waiting_files_together(spark, scratch_dir, monkeypatch):
    """Sales that wait in several files are one refresh, however many files there are."""
    rows = [(i, "plum" if i % 3 else "fig", i) for i in range(12)]
    sales = spark.createDataFrame(rows, "sale_id long, category string, unit_price int")
    full = sales.select(*[F.col(f.name).cast(f.dataType) if f.name in sales.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["goods_sales"]])
    full.repartition(6).write.parquet(f"{scratch_dir}/goods_sales.parquet")
    assert _batches(monkeypatch, jobs.leaderboard_wall_clock_refresh_query, spark, scratch_dir) == 1


def test_event_ingest_takes_waiting_files_together(spark, scratch_dir, monkeypatch):
    """Lines made up for the test, in several files, are ingested in one batch and come back as the decoded fields only."""
    lines = spark.range(12).select(F.col("id").alias("line_id"), F.lit("s").alias("shard"), F.timestamp_seconds(F.col("id") + 1_794_268_800).alias("arrival_ts"), F.lit('{"event_id": 102}').alias("line"))
    lines.select(*SCHEMAS["app_event_lines"].names).repartition(6).write.parquet(f"{scratch_dir}/app_event_lines.parquet")
    assert _batches(monkeypatch, jobs.app_event_ingest_query, spark, scratch_dir) == 1
    assert _batches(monkeypatch, jobs.raw_record_ingest_query, spark, scratch_dir) == 1
    assert "batch_id" not in jobs.app_event_ingest_query(spark, scratch_dir).columns
