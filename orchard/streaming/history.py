"""Feed stored tables to a stream job again in the order in which their rows once arrived.

A job that is rebuilt from history should see late rows late. The tables are
cut into turns of equal size by arrival time. Each turn's rows land in a folder
of files, and the job runs until it has read them, then goes on from its
checkpoint with the next turn. Arrival times are never null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.session import run_dir
from orchard.sources.tables import read_table, table_path
from orchard.streaming import incremental, jobs, sinks, violations

PAIRS = (
    "order_seq long, order_id string, rate_seq long, gap_ms long, to_ccy string, rate decimal(10,2), total_amt decimal(38,2), converted string"
)


def replay(spark: SparkSession, tables_dir: str, names: list[str], landing: str, run: Callable[[str], StreamingQuery], turns: int) -> None:
    """Let ``run(landing)`` read the tables ``names`` in ``turns`` turns; the first table's arrival times set the cuts."""
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    arrival = F.unix_micros("arrival_ts")
    cuts = tables[names[0]].agg(F.percentile_approx(arrival, [i / turns for i in range(1, turns)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        for name, rows in tables.items():
            if low is not None:
                rows = rows.where(F.col("arrival_ts") > F.timestamp_micros(F.lit(low)))
            if high is not None:
                rows = rows.where(F.col("arrival_ts") <= F.timestamp_micros(F.lit(high)))
            rows.write.mode("append").parquet(table_path(landing, name))
        jobs.finish(run(landing))


def item_running_sum(spark: SparkSession, tables_dir: str, turns: int = 3) -> DataFrame:
    """Running category totals kept in a table while sales arrive; late sales correct the totals after them."""
    base = run_dir(spark, "item_running_sum_stream")
    run = lambda landing: incremental.run_item_running_sum(spark, landing, base, f"{base}/checkpoint", jobs.FILES_PER_BATCH)
    replay(spark, tables_dir, ["goods_sales"], f"{base}/landing", run, turns)
    return incremental.read_running_sums(spark, base)


def coin_violation_alerts(spark: SparkSession, tables_dir: str, turns: int = 3) -> DataFrame:
    """Violation alerts of the live feed; violations more than ten seconds late are marked."""
    base = run_dir(spark, "coin_violation_alerts_stream")
    run = lambda landing: violations.run_marked_alerts(spark, landing, base, f"{base}/checkpoint", jobs.FILES_PER_BATCH)
    replay(spark, tables_dir, ["coin_changes"], f"{base}/landing", run, turns)
    return violations.read_marked_alerts(spark, base)


def interval_join_with_late_drop(spark: SparkSession, tables_dir: str, turns: int = 4) -> DataFrame:
    """The live interval join's pairs; rows that arrive a turn late and behind the watermark find no partner."""
    base = run_dir(spark, "interval_join_late_drop")
    run = lambda landing: jobs.run_interval_join_with_late_drop(spark, landing, f"{base}/table", f"{base}/checkpoint", jobs.FILES_PER_BATCH)
    replay(spark, tables_dir, ["shop_orders", "rate_ticks"], f"{base}/landing", run, turns)
    return sinks.read_written(spark, f"{base}/table", PAIRS)
