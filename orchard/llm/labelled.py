"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import portions


def id_fold(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """Remainder of the CRC-32 of an id written as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def sample_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, label`` of at most ``max_rows`` ids, those of lowest hash; an id labelled twice gets its smallest label."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.min(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def per_batch(column: str, score: Callable[[pa.RecordBatch], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that passes ``column`` through ``score`` a few megabytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, column):
            yield pa.RecordBatch.from_pydict(score(batch))

    return run
