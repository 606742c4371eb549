"""Gold-coin balance reports: daily violation summaries, first-time and
repeat violation alerts (with and without expiry), per-player count windows
and the latest-violation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions import times
from orchard.operators.alerts import is_violation, violation_alerts
from orchard.operators.ordered import running_sums
from orchard.operators.windows import keyed_count_windows
from orchard.plans.inputs import distinct_records, raw

# A remembered violation is forgotten this long after it was written.
ALERT_TTL_MS = 3_000
# Violations of a player closer together than this belong to one case.
CASE_GAP_MS = 3_000
# Reports per player count window: every report fires its own window.
REPORTS_PER_WINDOW = 1


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coin reports (all report columns but the arrival time)."""
    return distinct_records(
        spark, tables_dir, "coin_changes", ["change_seq", "user_name", "ts", "day", "coin_limit", "coins"]
    )


def bounded_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin reports read once as a finite table: every stored row, unchanged."""
    return raw(spark, tables_dir, "coin_changes")


def coin_daily_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and reported day: reports, violations and the largest excess over the limit."""
    r = reports(spark, tables_dir).where(F.col("day").isNotNull())
    violating = is_violation("coins", "coin_limit")
    return r.groupBy("user_name", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(violating, 1)).alias("violations"),
        F.max(F.when(violating, F.col("coins") - F.col("coin_limit"))).alias("max_excess"),
    )


def coin_violation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time and repeat alerts; a repeat carries the player's previous violation."""
    alerts = violation_alerts(reports(spark, tables_dir), "user_name", "ts", "change_seq", "coins", "coin_limit")
    return alerts.select(
        "change_seq", "user_name", "ts", "day", "coin_limit", "coins",
        "alert_kind", "prev_change_seq", "prev_ts", "prev_coins",
    )


def coin_violation_alerts_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation alerts where a remembered violation expires 3 s (event time) after it was written."""
    alerts = violation_alerts(
        reports(spark, tables_dir), "user_name", "ts", "change_seq", "coins", "coin_limit", ttl_ms=ALERT_TTL_MS
    )
    return alerts.select(
        "change_seq", "user_name", "ts", "coins", "alert_kind", "prev_change_seq", "prev_ts", "prev_coins"
    )


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the players first seen on each UTC day, how many were active again one, two or more days later.

    Any report makes its player active on the day of its event time. Each
    player's days are gathered in one array, which never holds more entries
    than there are days.
    """
    seen = raw(spark, tables_dir, "coin_changes").where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
    players = seen.groupBy("user_name").agg(F.collect_set(times.utc_date("ts")).alias("days"))
    active = players.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("active_players"))
    # All of a group are active on its first day, and never more of them later.
    group = F.max("active_players").over(Window.partitionBy("first_day"))
    return counts.withColumn("new_players", group).select(
        "first_day", "days_later", "new_players", "active_players", (F.col("active_players") / F.col("new_players")).alias("share")
    )


def coin_violation_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of a player that follow each other within 3 s, gathered into one case for review.

    A violation without a predecessor that recent starts a case; counting the
    starts numbers the cases, so a very active player is never one group.
    """
    alerts = violation_alerts(
        reports(spark, tables_dir), "user_name", "ts", "change_seq", "coins", "coin_limit", ttl_ms=CASE_GAP_MS
    )
    starts = F.when(F.col("alert_kind") == "first", 1).otherwise(0).cast("long")
    cases = running_sums(alerts, ["user_name"], ["ts", "change_seq"], {"case_no": starts}, 60, keys_present=True)
    return (
        cases.groupBy("user_name", "case_no")
        .agg(
            F.min("ts").alias("case_start"),
            F.max("ts").alias("case_end"),
            F.count(F.lit(1)).alias("violations"),
            F.max(F.col("coins").cast("long") - F.col("coin_limit")).alias("max_excess"),
        )
        .drop("case_no")
    )


def keyed_count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, a count window of one report: each report fires its own window, numbered from 1."""
    r = reports(spark, tables_dir).select("user_name", "ts", "change_seq", "coins", "coin_limit")
    windows = keyed_count_windows(r, ["user_name"], ["ts", "change_seq"], REPORTS_PER_WINDOW)
    return windows.select("user_name", "window_no", "change_seq", "coins", "coin_limit")


def latest_violations(violations: DataFrame) -> DataFrame:
    """Per player, the violation with the greatest ``(ts, change_seq)`` and the violation count."""
    latest = F.max_by(F.struct("change_seq", "ts", "coins", "coin_limit"), F.struct("ts", "change_seq"))
    return violations.groupBy("user_name").agg(latest.alias("_v"), F.count(F.lit(1)).alias("violations")).select(
        "user_name", "_v.change_seq", "_v.ts", "_v.coins", "_v.coin_limit", "violations"
    )


def latest_violation_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of each player's latest violation and violation count."""
    return latest_violations(reports(spark, tables_dir).where(is_violation("coins", "coin_limit")))


BOUNDED_TABLE_SCAN_SQL = "SELECT change_seq, user_name, ts, arrival_ts, day, coin_limit, coins FROM coin_changes"

COIN_DAILY_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (change_seq) * FROM coin_changes WHERE day IS NOT NULL)
SELECT user_name, day, count(*) AS reports, count(*) FILTER (WHERE coins > coin_limit) AS violations,
       max(coins - coin_limit) FILTER (WHERE coins > coin_limit) AS max_excess
FROM r GROUP BY ALL
"""

_VIOLATIONS = """
WITH v AS (SELECT DISTINCT ON (change_seq) * FROM coin_changes WHERE coins > coin_limit),
p AS (
    SELECT *, lag(change_seq) OVER w AS p_seq, lag(ts) OVER w AS p_ts, lag(coins) OVER w AS p_coins
    FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts, change_seq)
)
"""

COIN_VIOLATION_ALERTS_SQL = (
    _VIOLATIONS
    + """
SELECT change_seq, user_name, ts, day, coin_limit, coins,
       CASE WHEN p_seq IS NULL THEN 'first' ELSE 'repeat' END AS alert_kind,
       p_seq AS prev_change_seq, p_ts AS prev_ts, p_coins AS prev_coins
FROM p
"""
)

COIN_VIOLATION_ALERTS_TTL_SQL = (
    _VIOLATIONS
    + """
, k AS (SELECT *, p_seq IS NOT NULL AND epoch_us(ts) - epoch_us(p_ts) < 3000000 AS kept FROM p)
SELECT change_seq, user_name, ts, coins, CASE WHEN kept THEN 'repeat' ELSE 'first' END AS alert_kind,
       CASE WHEN kept THEN p_seq END AS prev_change_seq, CASE WHEN kept THEN p_ts END AS prev_ts,
       CASE WHEN kept THEN p_coins END AS prev_coins
FROM k
"""
)

COIN_VIOLATION_CASES_SQL = (
    _VIOLATIONS
    + """
, c AS (
    SELECT *, count(*) FILTER (WHERE p_ts IS NULL OR epoch_us(ts) - epoch_us(p_ts) >= 3000000)
              OVER (PARTITION BY user_name ORDER BY ts, change_seq) AS case_no
    FROM p
)
SELECT user_name, min(ts) AS case_start, max(ts) AS case_end, count(*) AS violations,
       max(CAST(coins AS BIGINT) - coin_limit) AS max_excess
FROM c GROUP BY user_name, case_no
"""
)

KEYED_COUNT_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT ON (change_seq) * FROM coin_changes)
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY ts, change_seq) AS window_no,
       change_seq, coins, coin_limit
FROM r
"""

LATEST_VIOLATION_UPSERT_SQL = """
WITH v AS (SELECT DISTINCT ON (change_seq) * FROM coin_changes WHERE coins > coin_limit)
SELECT user_name, arg_max(change_seq, (epoch_us(ts), change_seq)) AS change_seq,
       arg_max(ts, (epoch_us(ts), change_seq)) AS ts, arg_max(coins, (epoch_us(ts), change_seq)) AS coins,
       arg_max(coin_limit, (epoch_us(ts), change_seq)) AS coin_limit, count(*) AS violations
FROM v GROUP BY user_name
"""

PLAYER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_name, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM coin_changes WHERE user_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_name, min(day) AS first_day FROM a GROUP BY 1),
n AS (SELECT first_day, count(*) AS new_players FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, new_players, count(*) AS active_players,
       CAST(count(*) AS DOUBLE) / new_players AS share
FROM a JOIN f USING (user_name) JOIN n USING (first_day) GROUP BY first_day, day, new_players
"""
