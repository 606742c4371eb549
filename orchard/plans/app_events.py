"""Mobile-game event feed: raw ingest from a start position, strict JSON
decoding with defaults and quarantine, quality report, and event counts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions import times
from orchard.functions.events import EVENT_FIELDS, event_map_key, with_decoded
from orchard.operators.ordered import running_sums
from orchard.plans.inputs import distinct_records, raw

# The event id whose occurrences are counted per app and platform.
COUNTED_EVENT_ID = 102
# Start position used by the registered raw-ingest query ("at timestamp").
INGEST_START = datetime(2026, 11, 10, 0, 0, 0, tzinfo=timezone.utc)

FIELD_NAMES = [name for name, _ in EVENT_FIELDS]


def decoded(lines: DataFrame) -> DataFrame:
    """Lines with ``is_bad``, ``defaulted`` and the seven decoded fields (one parse per line)."""
    return with_decoded(lines, "line")


def decode_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line decoded: ``is_bad`` and the seven fields (all null for bad lines)."""
    d = decoded(raw(spark, tables_dir, "app_event_lines"))
    return d.select("line_id", "is_bad", *FIELD_NAMES)


def good_events(lines: DataFrame) -> DataFrame:
    """Decoded good lines: ``line_id, arrival_ts`` and the seven fields."""
    return decoded(lines).where(~F.col("is_bad")).select("line_id", "arrival_ts", *FIELD_NAMES)


def quarantined(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, with their id and text."""
    return decoded(lines).where(F.col("is_bad")).select("line_id", "arrival_ts", "line")


def app_event_ingest(spark: SparkSession, tables_dir: str, containing: str | None = None) -> DataFrame:
    """Each distinct line decoded into typed rows; bad lines are left to the quarantine.

    With ``containing``, only lines that hold this text are shuffled and decoded.
    The streaming job :func:`orchard.streaming.jobs.run_app_event_ingest`
    writes these rows and the quarantine from a chosen start position.
    """
    lines = distinct_records(spark, tables_dir, "app_event_lines", ["line_id", "shard", "arrival_ts", "line"])
    return good_events(lines if containing is None else lines.where(F.col("line").contains(containing)))


def counted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good distinct events with the counted event id.

    A good line spells its id as a plain integer, so only lines with these digits are decoded.
    """
    return app_event_ingest(spark, tables_dir, str(COUNTED_EVENT_ID)).where(F.col("event_id") == COUNTED_EVENT_ID)


def app_event_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and platform, the number of counted events, keyed by the count map's text key."""
    counts = counted_events(spark, tables_dir).groupBy("app_id", "platform_id").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return counts.select(event_map_key("app_id", "platform_id").alias("map_key"), "app_id", "platform_id", "event_count")


def app_event_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each counted event, in arrival order, the new count of its app and platform.

    One app holds a large share of the events, so the count runs as a
    two-level running sum rather than one window per key.
    """
    events = counted_events(spark, tables_dir).select("line_id", "arrival_ts", "app_id", "platform_id")
    counted = running_sums(
        events, ["app_id", "platform_id"], ["arrival_ts", "line_id"], {"running_count": F.lit(1).cast("long")},
        keys_present=True,
    )
    return counted.select("line_id", event_map_key("app_id", "platform_id").alias("map_key"), "running_count")


def app_daily_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day and app: events, distinct players and players never seen in the app before.

    Events are first counted per player and day, so neither a busy app nor
    the events without a player (``open_id`` decoded as ``null``) form a large group.
    """
    events = app_event_ingest(spark, tables_dir).select(times.utc_date("arrival_ts").alias("day"), "app_id", "open_id")
    daily = events.groupBy("app_id", "open_id", "day").agg(F.count(F.lit(1)).alias("_events"))
    first_day = F.min("day").over(Window.partitionBy("app_id", "open_id"))
    player = F.col("open_id") != "null"
    return (
        daily.withColumn("_first_day", first_day)
        .groupBy("day", "app_id")
        .agg(
            F.sum("_events").alias("events"),
            F.count_if(player).alias("players"),
            F.count_if(player & (F.col("day") == F.col("_first_day"))).alias("new_players"),
        )
    )


def app_event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and UTC arrival hour: raw, distinct, bad and defaulted line counts.

    Copies of a line share its shard and arrival time, so counting distinct
    ids is a two-step aggregate: first per line id, then per group.
    """
    d = decoded(raw(spark, tables_dir, "app_event_lines"))
    per_line = d.groupBy("shard", times.utc_hour("arrival_ts").alias("arrival_hour"), "line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("is_bad").cast("int")).alias("_bad"),
        F.max((~F.col("is_bad") & F.col("defaulted")).cast("int")).alias("_defaulted"),
    )
    return per_line.groupBy("shard", "arrival_hour").agg(
        F.sum("_copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("_bad").cast("long").alias("bad_lines"),
        F.sum("_defaulted").cast("long").alias("defaulted_lines"),
    )


def raw_records_from(lines: DataFrame, start: datetime | None) -> DataFrame:
    """Raw records as ``(line_id, shard, value, arrival_ts)`` arriving at or after ``start``."""
    out = lines.select("line_id", "shard", F.col("line").alias("value"), "arrival_ts")
    if start is not None:
        out = out.where(F.col("arrival_ts") >= F.lit(start))
    return out


def raw_record_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines from the start position 2026-11-10 00:00 UTC, text exactly as stored."""
    return raw_records_from(raw(spark, tables_dir, "app_event_lines"), INGEST_START)


_DECODE = """
d0 AS (SELECT *, TRY_CAST(trim(line, ' \t\n\r') AS JSON) AS j FROM {source}),
d AS (
    SELECT *,
        regexp_matches(line, '^\\s*\\{{.*\\}}\\s*$', 's') AND j IS NOT NULL AND json_type(j) = 'OBJECT' AS shape_ok
    FROM d0
),
k AS (
    SELECT *,
        coalesce(json_type(j, '$.event_id'), 'NULL') AS k_event_id,
        coalesce(json_type(j, '$.app_id'), 'NULL') AS k_app_id,
        coalesce(json_type(j, '$.platform_id'), 'NULL') AS k_platform_id,
        coalesce(json_type(j, '$.event_time_client'), 'NULL') AS k_event_time_client,
        coalesce(json_type(j, '$.role_id'), 'NULL') AS k_role_id,
        coalesce(json_type(j, '$.open_id'), 'NULL') AS k_open_id,
        coalesce(json_type(j, '$.cp_open_id'), 'NULL') AS k_cp_open_id
    FROM d
),
e AS (
    SELECT *,
        coalesce(shape_ok
          AND (k_event_id = 'NULL' OR (k_event_id IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.event_id') AS INTEGER) IS NOT NULL))
          AND (k_app_id = 'NULL' OR (k_app_id IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.app_id') AS INTEGER) IS NOT NULL))
          AND (k_platform_id = 'NULL' OR (k_platform_id IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.platform_id') AS INTEGER) IS NOT NULL))
          AND (k_event_time_client = 'NULL' OR (k_event_time_client IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.event_time_client') AS BIGINT) IS NOT NULL))
          AND k_role_id IN ('NULL', 'VARCHAR') AND k_open_id IN ('NULL', 'VARCHAR')
          AND k_cp_open_id IN ('NULL', 'VARCHAR'), false) AS good
    FROM k
),
f AS (
    SELECT *, NOT good AS is_bad,
        good AND 'NULL' IN (k_event_id, k_app_id, k_platform_id, k_event_time_client,
                            k_role_id, k_open_id, k_cp_open_id) AS defaulted,
        CASE WHEN good THEN coalesce(TRY_CAST(json_extract_string(j, '$.event_id') AS INTEGER), 0) END AS event_id,
        CASE WHEN good THEN coalesce(TRY_CAST(json_extract_string(j, '$.app_id') AS INTEGER), 0) END AS app_id,
        CASE WHEN good THEN coalesce(TRY_CAST(json_extract_string(j, '$.platform_id') AS INTEGER), 0) END AS platform_id,
        CASE WHEN good THEN coalesce(TRY_CAST(json_extract_string(j, '$.event_time_client') AS BIGINT), 0)
             END AS event_time_client,
        CASE WHEN good THEN coalesce(json_extract_string(j, '$.role_id'), 'null') END AS role_id,
        CASE WHEN good THEN coalesce(json_extract_string(j, '$.open_id'), 'null') END AS open_id,
        CASE WHEN good THEN coalesce(json_extract_string(j, '$.cp_open_id'), 'null') END AS cp_open_id
    FROM e
)
"""

DECODE_JSON_EVENTS_SQL = (
    "WITH " + _DECODE.format(source="app_event_lines") + """
SELECT line_id, is_bad, event_id, app_id, platform_id, event_time_client, role_id, open_id, cp_open_id FROM f
"""
)

APP_EVENT_INGEST_SQL = (
    "WITH " + _DECODE.format(source="(SELECT DISTINCT ON (line_id) * FROM app_event_lines)") + """
SELECT line_id, arrival_ts, event_id, app_id, platform_id, event_time_client, role_id, open_id, cp_open_id
FROM f WHERE good
"""
)

APP_EVENT_PLATFORM_COUNTS_SQL = f"""
SELECT 'appId:' || app_id || ' platformId:' || platform_id || ' ' AS map_key, app_id, platform_id,
       count(*) AS event_count
FROM ({APP_EVENT_INGEST_SQL}) WHERE event_id = 102 GROUP BY app_id, platform_id
"""

APP_EVENT_RUNNING_COUNTS_SQL = f"""
SELECT line_id, 'appId:' || app_id || ' platformId:' || platform_id || ' ' AS map_key,
       count(*) OVER (PARTITION BY app_id, platform_id ORDER BY arrival_ts, line_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ({APP_EVENT_INGEST_SQL}) WHERE event_id = 102
"""

APP_DAILY_PLAYERS_SQL = f"""
WITH e AS (SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, app_id, open_id FROM ({APP_EVENT_INGEST_SQL})),
f AS (SELECT *, min(day) OVER (PARTITION BY app_id, open_id) AS first_day FROM e)
SELECT day, app_id, count(*) AS events, count(DISTINCT open_id) FILTER (WHERE open_id <> 'null') AS players,
       count(DISTINCT open_id) FILTER (WHERE open_id <> 'null' AND day = first_day) AS new_players
FROM f GROUP BY day, app_id
"""

APP_EVENT_QUALITY_REPORT_SQL = (
    "WITH " + _DECODE.format(source="app_event_lines") + """
SELECT shard, to_timestamp(CAST((epoch_us(arrival_ts) // 3600000000) * 3600 AS DOUBLE)) AS arrival_hour,
       count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
       count(DISTINCT line_id) FILTER (WHERE is_bad) AS bad_lines,
       count(DISTINCT line_id) FILTER (WHERE defaulted) AS defaulted_lines
FROM f GROUP BY 1, 2
"""
)

RAW_RECORD_INGEST_SQL = """
SELECT line_id, shard, line AS value, arrival_ts FROM app_event_lines
WHERE arrival_ts >= TIMESTAMPTZ '2026-11-10 00:00:00+00'
"""
