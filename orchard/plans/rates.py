"""Exchange-rate feed queries: per-window rate statistics, the merged
"into yuan" feed and the record-by-record handoff to user code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import times
from orchard.operators import joins, rows
from orchard.plans.inputs import raw

WINDOW_S = 10
# The three feeds quoting a currency into yuan, merged into one output.
FEEDS_TO_CNY = ["usd-cny", "eur-cny", "aud-cny"]
FEEDS_TO_CNY_LABEL = "rates_to_cny"


def rate_window_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency pair and 10-second window: last, lowest and highest usable rate and tick count."""
    rates = raw(spark, tables_dir, "rate_ticks").where(joins.nonzero_rate("rate"))
    w = joins.add_window_start(rates, "ts", WINDOW_S)
    return w.groupBy("from_ccy", "to_ccy", "window_start").agg(
        F.max_by(F.struct("rate_seq", "rate"), F.struct("ts", "rate_seq")).alias("_last"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count(F.lit(1)).alias("ticks"),
    ).select(
        "from_ccy",
        "to_ccy",
        "window_start",
        F.col("_last.rate_seq").alias("last_rate_seq"),
        F.col("_last.rate").alias("last_rate"),
        "min_rate",
        "max_rate",
        "ticks",
    )


def merge_feeds(rates: DataFrame, feeds: list[str], label: str) -> DataFrame:
    """Union of one source per feed, every tick kept, tagged with one output label."""
    sources = [rates.where(F.col("feed") == f) for f in feeds]
    merged = rows.union_all(sources).select("rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts")
    return rows.labelled(merged, label)


def rate_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The USD, EUR and AUD into-yuan feeds merged into one labelled output."""
    return merge_feeds(raw(spark, tables_dir, "rate_ticks"), FEEDS_TO_CNY, FEEDS_TO_CNY_LABEL)


def custom_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate ticks a per-record callback receives: every tick once, columns as stored.

    The streaming delivery itself is :func:`orchard.streaming.sinks.deliver_each`.
    """
    return raw(spark, tables_dir, "rate_ticks").select("rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts")


# A tick arriving more than this after its own time counts as delayed.
DELAYED_TICK_MS = 1_000


def rate_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC hour of the tick time: ticks, unusable rates and delivery delays.

    ``unusable`` counts null or zero rates (the joins skip them);
    ``delayed`` counts ticks arriving more than a second after their own
    time, and ``max_delay_ms`` is the longest delay. A feed's health over
    time shows gaps, bad values and slow delivery before they skew the
    conversions.
    """
    ticks = raw(spark, tables_dir, "rate_ticks")
    delay = times.whole_millis_between("arrival_ts", "ts")
    return ticks.groupBy("feed", times.utc_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(~joins.nonzero_rate("rate"), 1)).alias("unusable"),
        F.count(F.when(delay > DELAYED_TICK_MS, 1)).alias("delayed"),
        F.max(delay).alias("max_delay_ms"),
    )


RATE_FEED_HEALTH_SQL = """
SELECT feed, to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS hour_start,
       count(*) AS ticks, count(*) FILTER (WHERE rate IS NULL OR rate = 0) AS unusable,
       count(*) FILTER (WHERE (epoch_us(arrival_ts) - epoch_us(ts)) // 1000 > 1000) AS delayed,
       max((epoch_us(arrival_ts) - epoch_us(ts)) // 1000) AS max_delay_ms
FROM rate_ticks GROUP BY 1, 2
"""

RATE_WINDOW_LAST_SQL = """
WITH r AS (SELECT * FROM rate_ticks WHERE rate IS NOT NULL AND rate <> 0)
SELECT from_ccy, to_ccy, to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 AS DOUBLE)) AS window_start,
       arg_max(rate_seq, (epoch_us(ts), rate_seq)) AS last_rate_seq, arg_max(rate, (epoch_us(ts), rate_seq)) AS last_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS ticks
FROM r GROUP BY from_ccy, to_ccy, epoch_us(ts) // 10000000
"""

RATE_FEED_UNION_SQL = """
SELECT 'rates_to_cny' AS label, rate_seq, feed, from_ccy, to_ccy, rate, ts FROM rate_ticks
WHERE feed IN ('usd-cny', 'eur-cny', 'aud-cny')
"""

CUSTOM_SINK_SQL = "SELECT rate_seq, feed, from_ccy, to_ccy, rate, ts FROM rate_ticks"
