"""Idempotent stream outputs built on ``foreachBatch``.

Spark re-runs a micro-batch with the same id and the same input after a
failure. Every sink here writes a batch's output into a partition named by
that id and replaces the partition on a re-run (dynamic partition
overwrite), so a retried batch changes nothing and a stopped job resumes
from its checkpoint without gaps or repeats.

* :func:`insert_new_keys` - merge keeping the first row per key (redeliveries
  and reruns add nothing).
* :func:`write_changed` / :func:`read_latest` - upsert: each batch writes the
  new values of the keys it changed; the table is the latest value per key.
* :func:`write_labelled` - one output location per label.
* :func:`deliver_each` - hand each record to user code once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COL = "batch_id"
RUN_COL = "run_id"


def run_of(spark: SparkSession) -> str:
    """The stream whose ``foreachBatch`` is running: one id per checkpoint, the same after a restart."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def _is_missing(e: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet, rather than because the table is damaged."""
    return e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batch partitions written to ``path`` (with ``batch_id``), or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if not _is_missing(e):
            raise
        return None


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table that a job writes to ``path``, with its declared schema; empty before the first row."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not _is_missing(e):
            raise
        return spark.createDataFrame([], schema)


#: Stores are partitioned by the start of six-hour spans of event time: few enough for small feeds to write quickly.
HOUR_COL = "ts_hour"
SPAN_SECONDS = 6 * 3600


def stored(schema: StructType) -> StructType:
    """Schema of a store of such rows, as :func:`insert_new_keys` writes it with a time column."""
    return StructType([*schema, StructField(HOUR_COL, LongType()), StructField(RUN_COL, StringType()), StructField(BATCH_COL, LongType())])


def insert_new_keys(
    batch: DataFrame,
    batch_id: int,
    path: str,
    key: str,
    time_col: str | None = None,
    return_fresh: bool = False,
) -> DataFrame | None:
    """Merge a batch into the table at ``path``, inserting only keys not yet present.

    Rows already in the table are left unchanged; copies within the batch
    collapse to one. Everything stored is compared by an anti join on the key,
    but for what an earlier attempt at this same batch of this same stream has
    left, which the write replaces. A stream with a new checkpoint has a run
    id of its own, so it adds to the table and never overwrites it.

    With ``time_col`` (an event time that copies share) the table is also
    partitioned by the six-hour span of that time, and a batch is only compared
    with the spans it touches: partition pruning keeps the anti join to recent
    data instead of the whole table, and rows are shuffled by span before
    the write so each span gets one file per batch, or several if it is busy,
    rather than one per task.
    With ``return_fresh`` the rows this batch inserted are returned.
    """
    spark = batch.sparkSession
    run = run_of(spark)
    attempt = (F.col(RUN_COL) == run) & (F.col(BATCH_COL) == batch_id)
    # Shuffled first: else each task sorts all that it has read, and input splits can be much larger than partitions.
    fresh = batch.repartition(F.col(key)).dropDuplicates([key])
    parts = [RUN_COL, BATCH_COL]
    if time_col is not None:
        hour = F.unix_seconds(time_col) - F.pmod(F.unix_seconds(time_col), F.lit(SPAN_SECONDS))
        fresh = fresh.withColumn(HOUR_COL, hour)
        parts = [HOUR_COL, RUN_COL, BATCH_COL]
    existing = read_batches(spark, path)
    if existing is not None:
        seen = existing.where(~attempt)
        if time_col is not None:
            hours = [r[0] for r in batch.select(hour.alias(HOUR_COL)).distinct().collect()]
            seen = seen.where(F.col(HOUR_COL).isin(hours))
            fresh = fresh.join(seen.select(HOUR_COL, key), [HOUR_COL, key], "left_anti")
        else:
            fresh = fresh.join(seen.select(key), key, "left_anti")
    out = fresh.withColumn(RUN_COL, F.lit(run)).withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    if time_col is not None:
        out = out.hint("rebalance", F.col(HOUR_COL))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    if not return_fresh:
        return None
    return read_written(spark, path, out.schema).where(attempt).drop(RUN_COL, BATCH_COL)


def write_changed(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the new values of the keys a batch changed (update-mode output)."""
    _write_batch(batch, batch_id, path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The upserted table: for each key, the row from the highest batch id. With its ``schema`` it may have no rows yet."""
    df = read_written(spark, path, f"{schema}, {BATCH_COL} long") if schema else spark.read.parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return df.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", BATCH_COL)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """An insert-only table written by :func:`insert_new_keys` or :func:`append_batch`, once it has rows."""
    return spark.read.parquet(path).drop(RUN_COL, BATCH_COL, HOUR_COL)


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch's rows, replacing them if the batch is re-run."""
    _write_batch(batch, batch_id, path)


def write_labelled(df: DataFrame, base: str, label_col: str = "label", batch_id: int | None = None) -> None:
    """Write each label's rows to its own location ``base/<label_col>=<label>``.

    One pass over the input; with a ``batch_id`` (inside ``foreachBatch``)
    the write is idempotent per batch.
    """
    out = df
    parts = [label_col]
    if batch_id is not None:
        out = out.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        parts.append(BATCH_COL)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(base)


def deliver_each(batch: DataFrame, batch_id: int, received: str, key: str, callback: Callable[[dict], dict]) -> None:
    """Call ``callback(record)`` on the executors for each record not yet delivered, and store what it returns.

    The table at ``received`` is also the ledger: records whose key it holds,
    from earlier batches or other runs, are skipped. A record is handed over
    again only if its task fails before the batch is stored.
    """
    spark = batch.sparkSession
    run = run_of(spark)
    todo = batch
    done = read_batches(spark, received)
    if done is not None:
        before = done.where((F.col(RUN_COL) != run) | (F.col(BATCH_COL) != batch_id))
        todo = todo.join(before.select(key), key, "left_anti").select(*batch.columns)

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_pylist([callback(row) for row in rows.to_pylist()], rows.schema)

    out = todo.mapInArrow(call, todo.schema).withColumn(RUN_COL, F.lit(run)).withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN_COL, BATCH_COL).parquet(received)
