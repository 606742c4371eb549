"""Stream readers: typed record streams over arriving files and raw text
records from a chosen start position.

A table is a folder that files land in; a stream reads the files it has not
read yet, a bounded number per micro-batch, with the declared schema (never
inferred). A single-file table is read through its folder with a name
filter, so the same call serves both layouts.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.sources.tables import SCHEMAS, table_path

EARLIEST = "earliest"
LATEST = "latest"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = 1,
    event_time: str | None = None,
    delay: str | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as an unbounded stream of typed records.

    ``event_time`` with ``delay`` declares the event-time column and the
    disorder tolerated before rows count as late for stateful operators.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    if event_time:
        df = df.withWatermark(event_time, delay or "0 seconds")
    return df


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = 1,
    event_time: str | None = None,
    delay: str | None = None,
) -> DataFrame:
    """One of the shop's raw tables as a stream, with its declared schema."""
    return stream_files(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger, event_time, delay)


def resolve_start(spark: SparkSession, start: str | datetime, state_dir: str) -> datetime | None:
    """The read cut-off for a start position, fixed at the first run and kept across restarts.

    ``earliest`` has no cut-off; ``latest`` is the moment the job first
    started; a timestamp is itself. The resolved cut-off is stored as a
    one-row marker under ``state_dir`` (written through Spark, so any shared
    file system works) and a restarted job reads it back instead.
    """
    marker = f"{state_dir.rstrip('/')}/start_position"
    try:
        saved = spark.read.schema("cutoff_us long").json(marker).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = []
    if saved:
        us = saved[0]["cutoff_us"]
        return None if us is None else datetime.fromtimestamp(us / 1e6, tz=timezone.utc)
    if start == EARLIEST:
        cutoff = None
    elif start == LATEST:
        cutoff = datetime.now(tz=timezone.utc)
    elif isinstance(start, datetime):
        cutoff = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    else:
        raise ValueError(f"start position must be earliest, latest or a timestamp, not {start!r}")
    us = None if cutoff is None else int(cutoff.timestamp() * 1_000_000)
    spark.createDataFrame([(us,)], "cutoff_us long").coalesce(1).write.mode("overwrite").json(marker)
    return cutoff


def raw_records(
    spark: SparkSession,
    tables_dir: str,
    start: str | datetime,
    state_dir: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Raw app-event lines as ``(line_id, shard, value, arrival_ts)`` from a start position.

    At a timestamp, records arriving at or after it are kept. At ``latest``,
    records in files that land after the job first started are kept (the
    file's modification time is the landing time). The text is kept exactly.
    """
    cutoff = resolve_start(spark, start, state_dir)
    lines = stream_table(spark, tables_dir, "app_event_lines", max_files_per_trigger)
    out = lines.select("line_id", "shard", F.col("line").alias("value"), "arrival_ts", "_metadata.file_modification_time")
    if cutoff is not None:
        if start == LATEST:
            out = out.where(F.col("file_modification_time") >= F.lit(cutoff))
        else:
            out = out.where(F.col("arrival_ts") >= F.lit(cutoff))
    return out.drop("file_modification_time")
