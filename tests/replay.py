"""Replay a stored table as arriving files, for stream tests.

A table is cut into ``n`` files in arrival order, each file's modification
time later than the one before, so a file stream reads them in order across
several micro-batches.
"""

from __future__ import annotations

import glob
import os
import shutil
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import ARRIVAL_IDS, SCHEMAS, table_path


def split_into_files(df: DataFrame, order: list[str], out_dir: str, n: int) -> list[str]:
    """Write ``df`` as ``n`` Parquet files holding consecutive ranges of ``order``.

    Returns the files in order, with increasing modification times.
    """
    staging = out_dir + "_staging"
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(staging)
    parts = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    os.makedirs(out_dir, exist_ok=True)
    placed = []
    base = time.time() - 60 - 10 * len(parts)
    for i, p in enumerate(parts):
        dest = os.path.join(out_dir, f"part-{i:05d}.parquet")
        shutil.copyfile(p, dest)
        os.utime(dest, (base + i, base + i))
        placed.append(dest)
    return placed


def replay_tables(
    spark: SparkSession, src_tables: str, out_tables: str, names: list[str], n: int
) -> dict[str, list[str]]:
    """Copy tables ``names`` into ``out_tables`` as folders of ``n`` arrival-ordered files each."""
    files = {}
    for name in names:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(src_tables, name))
        order = ["arrival_ts", ARRIVAL_IDS[name]] if name in ARRIVAL_IDS else list(df.columns[:1])
        files[name] = split_into_files(df, order, table_path(out_tables, name), n)
    return files


def hold_back(files: list[str], keep: int) -> list[tuple[str, str]]:
    """Move all but the first ``keep`` files to a side folder, as if not landed yet."""
    held = []
    for f in files[keep:]:
        side = os.path.dirname(f) + "_held"
        os.makedirs(side, exist_ok=True)
        aside = os.path.join(side, os.path.basename(f))
        os.rename(f, aside)
        held.append((aside, f))
    return held


def release(held: list[tuple[str, str]]) -> None:
    """Let held-back files land, with modification times after every earlier file."""
    # Just before now: after every earlier file and any job start, yet not in the future.
    now = time.time() - 1
    for i, (aside, dest) in enumerate(held):
        os.rename(aside, dest)
        os.utime(dest, (now + i * 0.01, now + i * 0.01))


def copy_table(src_tables: str, out_tables: str, name: str) -> None:
    """Copy one table unchanged (for dimension tables next to replayed ones)."""
    shutil.copyfile(table_path(src_tables, name), table_path(out_tables, name))


def by_column(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in cols])
