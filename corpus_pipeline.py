"""Prepare documents for training: drop poor texts, keep one of each group of near copies, pack the rest.

Each stage takes ``(spark, docs, tables_dir)``, works on every document that
the stage before it kept, and returns a DataFrame; all but the last return the
columns of ``docs``. ``run`` writes each stage's result below
``spark.checkpoint.dir`` and reads it back, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orchard.llm import packing, quality_attention, quality_rules, simhash
from orchard.llm.labelled import sample_labels
from orchard.session import run_dir


def _labelled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Texts and labels to learn from: the whole tables, as earlier stages have removed most bad examples from ``docs``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned decision list rejects."""
    stats = quality_rules.labelled_statistics(*_labelled(spark, tables_dir))
    return quality_rules.kept_documents(docs, quality_rules.learn_rules(stats))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the passage classifier finds more like poor ones."""
    texts, labels = _labelled(spark, tables_dir)
    model = quality_attention.train(texts, sample_labels(labels, "quality", 6_000))
    return quality_attention.kept_documents(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    return simhash.one_of_each(docs, width=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row per piece; the tokenizer's folder is ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, max_segments=4096)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near copies", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
