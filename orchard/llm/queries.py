"""The operators of this package applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import alignment, bloom_lm, hnsw, language, main_text, merges, packing, pieces, quality_attention, quality_rules, simhash
from orchard.llm.labelled import id_fold, sample_labels


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether the learned decision list keeps it."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, _table(spark, tables_dir, "labels")))
    return quality_rules.judge(docs, rules)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document, learned from two thirds of the ids; ``held_out`` marks the rest."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality_attention.train(docs, sample_labels(labels.where(id_fold() != 1), "quality", 6_000))
    scored = quality_attention.score_documents(docs, model)
    return scored.select("doc_id", (id_fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language per document, learned from two thirds of the ids; ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(id_fold() != 1))
    return language.identify(docs, model).select("doc_id", (id_fold() == 1).alias("held_out"), "lang_pred", "score", "accepted")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash per document and the smallest id among its near copies, in steps of two bits at most."""
    rows = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, tables_dir, "documents"), path, end_id=2, max_segments=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each text under a model of the other ids; ``held_out`` marks ids left out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = bloom_lm.train(docs.where(id_fold(folds=7) != 2))
    scored = bloom_lm.score(docs, model)
    return scored.select("doc_id", (id_fold(folds=7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return main_text.extract(pages, main_text.learn_scores(pages)).withColumn("n_chars", F.length("text").cast("long"))


def vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links with a cosine of 0.9 or more per vector, and the smallest id that they reach."""
    rows = hnsw.near_duplicates(_table(spark, tables_dir, "embeddings"))
    return rows.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best segmentations of each text with their piece ids; the model's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_table(spark, tables_dir, "documents"), path, n=3)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each text's token ids and of what they decode to; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = merges.decode(merges.encode(_table(spark, tables_dir, "documents"), path), path)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Linked tokens of a byte-level and a SentencePiece tokenizer per text, rated by the documents in which the pairs occur."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rows, _ = alignment.align(_table(spark, tables_dir, "documents"), *paths)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
