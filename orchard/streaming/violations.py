"""Live violation alerts that tolerate a stated disorder and mark what comes later.

A report is late if its event time lies more than ``TOLERANCE_S`` before the
greatest event time among the reports that arrived before it. This depends on
the arrival times alone, not on how the stream is cut into batches. Late
violations raise an alert marked ``late`` and are no other alert's previous
violation.

Three small tables carry what a batch needs from the past, so that it reads
only the six-hour spans that its rows can change: the greatest event time per
span of arrival, the last violation per player and span of event time, and
the violations with their marks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.operators import ordered
from orchard.operators.alerts import is_violation, violation_alerts
from orchard.sources.tables import SCHEMAS
from orchard.streaming import sinks
from orchard.streaming.incremental import OUT_HOUR, hour_of
from orchard.streaming.sources import stream_table

TOLERANCE_S = 10
FACTS = "change_seq long, user_name string, ts timestamp, day int, coin_limit int, coins int"
MARKED = f"{FACTS}, is_late boolean, {OUT_HOUR} long, {sinks.HOUR_COL} long"
ALERTS = f"{FACTS}, alert_kind string, prev_change_seq long, prev_ts timestamp, prev_coins int"
COLUMNS = [c.split()[0] for c in ALERTS.split(", ")]


def marked_violations(reports: DataFrame, before: datetime | None = None) -> DataFrame:
    """The violations among ``reports`` with ``is_late``; ``before`` is the greatest event time of earlier arrivals."""
    at = reports.groupBy("arrival_ts").agg(F.max("ts").alias("_max"))
    seen = ordered.running_max_before(at, ["arrival_ts"], "_max", "_greatest").select("arrival_ts", "_greatest")
    greatest = F.greatest("_greatest", F.lit(before).cast("timestamp"))
    late = F.coalesce(F.col("ts") < greatest - F.expr(f"INTERVAL {TOLERANCE_S} SECONDS"), F.lit(False))
    return reports.where(is_violation("coins", "coin_limit")).join(seen, "arrival_ts").withColumn("is_late", late).drop("_greatest")


def run_marked_alerts(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the alerts below ``base`` up to date; read them with :func:`read_marked_alerts`."""

    def replace(rows: DataFrame, name: str, by: str) -> None:
        rows.hint("rebalance", F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(f"{base}/{name}")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        read = lambda name, schema: sinks.read_written(session, f"{base}/{name}", schema)
        fresh = sinks.insert_new_keys(batch, batch_id, f"{base}/store", "change_seq", "arrival_ts", return_fresh=True)
        first = fresh.agg(F.min(sinks.HOUR_COL)).first()[0]
        if first is None:
            return
        recent = F.col(sinks.HOUR_COL) >= first
        before = read("greatest", f"greatest timestamp, {sinks.HOUR_COL} long").where(~recent).agg(F.max("greatest")).first()[0]
        reports = read("store", sinks.stored(SCHEMAS["coin_changes"])).where(recent)
        on_time = lambda: [r[0] for r in read("marked", MARKED).where(recent & ~F.col("is_late")).select(OUT_HOUR).distinct().collect()]
        spans = set(on_time())
        marked = marked_violations(reports, before).withColumn(OUT_HOUR, hour_of("ts"))
        replace(marked.select(*[c.split()[0] for c in MARKED.split(", ")]), "marked", sinks.HOUR_COL)
        replace(reports.groupBy(sinks.HOUR_COL).agg(F.max("ts").alias("greatest")), "greatest", sinks.HOUR_COL)
        spans |= set(on_time())
        if not spans:
            return
        start = min(spans)
        rows = read("marked", MARKED).where(~F.col("is_late") & (F.col(OUT_HOUR) >= start)).select(*COLUMNS[:6])
        last = read("last", f"{FACTS}, {OUT_HOUR} long").where((F.col(OUT_HOUR) < start) & F.col("change_seq").isNotNull())
        last = _last_of(last, ["user_name"]).select(*COLUMNS[:6])
        alerts = violation_alerts(rows.unionByName(last), "user_name", "ts", "change_seq", "coins", "coin_limit")
        alerts = alerts.select(*COLUMNS, hour_of("ts").alias(OUT_HOUR)).where(F.col(OUT_HOUR) >= start)
        # A row without values per span, so that a span whose violations have all become late is replaced too.
        marks = session.createDataFrame([(s,) for s in sorted(spans)], f"{OUT_HOUR} long")
        replace(alerts.unionByName(marks, allowMissingColumns=True), "alerts", OUT_HOUR)
        now = read("alerts", f"{ALERTS}, {OUT_HOUR} long").where(F.col(OUT_HOUR) >= start)
        replace(_last_of(now, [OUT_HOUR, "user_name"]), "last", OUT_HOUR)

    source = stream_table(spark, tables_dir, "coin_changes", max_files_per_trigger)
    return source.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def _last_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest violation per key."""
    values = [c for c in COLUMNS[:6] if c not in keys]
    latest = F.max_by(F.struct(*values), F.struct(F.coalesce("ts", F.timestamp_seconds(F.lit(0))), F.coalesce("change_seq", F.lit(-1))))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def read_marked_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All alerts so far, late ones included."""
    alerts = sinks.read_written(spark, f"{base}/alerts", f"{ALERTS}, {OUT_HOUR} long").where("change_seq IS NOT NULL").select(*COLUMNS)
    late = sinks.read_written(spark, f"{base}/marked", MARKED).where("is_late").select(*COLUMNS[:6], F.lit("late").alias("alert_kind"))
    return alerts.unionByName(late, allowMissingColumns=True)


#: The same alerts over the stored table.
MARKED_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM coin_changes),
a AS (SELECT arrival_ts, max(max(ts)) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c GROUP BY arrival_ts),
v AS (SELECT c.*, coalesce(c.ts < a.seen - INTERVAL 10 SECONDS, false) AS is_late FROM c JOIN a USING (arrival_ts) WHERE coins > coin_limit)
SELECT change_seq, user_name, ts, day, coin_limit, coins,
       CASE WHEN is_late THEN 'late' WHEN lag(change_seq) OVER w IS NULL THEN 'first' ELSE 'repeat' END AS alert_kind,
       CASE WHEN NOT is_late THEN lag(change_seq) OVER w END AS prev_change_seq,
       CASE WHEN NOT is_late THEN lag(ts) OVER w END AS prev_ts,
       CASE WHEN NOT is_late THEN lag(coins) OVER w END AS prev_coins
FROM v WINDOW w AS (PARTITION BY user_name, is_late ORDER BY ts, change_seq)
"""
