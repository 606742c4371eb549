"""Language-model scores from a log-frequency Bloom filter of word pairs.

The counts of all word pairs of the training texts are quantised on a
logarithmic scale (base 1.5), and a pair of level q enters the filter q times,
once with each level up to q. A count is read back by probing level after
level until one is missing. The smoothed probability of a word w after h is
``(c(h w) + prior * p(w)) / (c(h) + prior)``, with ``p(w)`` the word's share
among all words. Counts are read as the lower end of their level, so that
probabilities never add up to more than one but for false positives (about
two in a hundred unseen pairs).

Counting is a Spark aggregation: tasks pre-aggregate the pairs of their texts
and send them to segments by hash, and each segment builds its own part of
the filter, next to the exact counts of its words. The number of segments
grows with the text. Segments are sent to the workers in shards of at most
``shard_bytes``. If the model needs more than one shard, the texts pass each
shard in turn and carry along what has been found, so a broadcast stays small
however large the corpus is.

White space separates words, A-Z count as a-z, and each text ends with an end
mark, which counts as a word. Null texts are empty: they have the mark alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import LOWER, find_words, hash_spans, mix, portions, utf8
from orchard.session import run_dir

BEGIN, END = np.uint64(1), np.uint64(2)
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100)))  # the smallest count of each level
PROBES = 5
BITS_PER_KEY = 8
PART = "segment int, words binary, counts binary, pairs binary, pair_counts binary"
SEGMENT = "segment int, words binary, counts binary, filter binary, n_words long, n_tokens long, size long"


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and end marks, the hash before each, and the number of tokens per text."""
    data, offsets = utf8(column)
    words = find_words(LOWER[data], offsets)
    n = np.bincount(words.doc, minlength=len(column)) + 1
    now = np.full(n.sum(), END)
    now[np.arange(len(words.doc)) + words.doc] = hash_spans(words.data, words.start, words.end)
    before = np.append(BEGIN, now[:-1])
    before[np.cumsum(n)[:-1]] = BEGIN
    return now, before, n


def _pair(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + now)


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """Segments follow the order of keys, so that segments side by side are sorted as a whole."""
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts


def _count(segments: int, tokens_at_once: int = 600_000):
    """A ``mapInArrow`` function: counts of words and pairs by segment, summed over many texts first."""

    def parts(words: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        columns = {"segment": range(segments)}
        for name, keys in (("words", words), ("pairs", pairs)):
            keys, counts = np.unique(keys, return_counts=True)
            cut = np.searchsorted(_segment(keys, segments), np.arange(segments + 1))
            columns[name] = [keys[a:b].tobytes() for a, b in zip(cut, cut[1:])]
            columns["counts" if name == "words" else "pair_counts"] = [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cut, cut[1:])]
        fields = [x.split() for x in PART.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(columns[k], pa.int32() if t == "int" else pa.binary()) for k, t in fields], [k for k, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, n = [], [], 0
        for batch in portions(batches, "text"):
            now, before, _ = _tokens(batch.column("text"))
            words.append(now)
            pairs.append(_pair(before, now))
            n += len(now)
            if n >= tokens_at_once:
                yield parts(np.concatenate(words), np.concatenate(pairs))
                words, pairs, n = [], [], 0
        if n:
            yield parts(np.concatenate(words), np.concatenate(pairs))

    return run


def _at_level(pairs: np.ndarray, level: int) -> np.ndarray:
    return mix(pairs + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))


def _place(keys: np.ndarray, probe: int, size: np.ndarray | int) -> np.ndarray:
    """The bit that a key sets or tests in a filter of ``size`` bits with one of its probes."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return ((keys + np.uint64(probe) * step) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def _build(group: pa.Table) -> pa.Table:
    """One segment: exact counts of its words and the filter of its pairs."""
    join = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
    words, counts = _summed(join("words", np.uint64), join("counts", np.uint32).astype(np.int64))
    pairs, n = _summed(join("pairs", np.uint64), join("pair_counts", np.uint32).astype(np.int64))
    top = np.searchsorted(LEVELS, n, side="right")
    size = -(-max(64, int(top.sum()) * BITS_PER_KEY) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(top.max(initial=0)) + 1):
        keys = _at_level(pairs[top >= level], level)
        for probe in range(PROBES):
            bits[_place(keys, probe, size)] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    row = [int(group.column("segment")[0].as_py()), words.tobytes(), counts.tobytes(), packed, len(words), int(counts.sum()), 16 * len(words) + len(packed)]
    kinds = [pa.int32(), *[pa.binary()] * 3, *[pa.int64()] * 3]
    return pa.table([pa.array([x], k) for x, k in zip(row, kinds)], names=[x.split()[0] for x in SEGMENT.split(", ")])


@dataclass
class Shard:
    """Neighbouring segments, from ``first`` on."""

    first: int
    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    at: np.ndarray
    size: np.ndarray


@dataclass
class BloomModel:
    """``table`` has a row per segment; ``bounds`` are the first segments of the shards, and the end."""

    table: DataFrame
    segments: int
    bounds: list[int]
    texts: int
    tokens: int
    vocabulary: int
    prior: float

    def shard(self, k: int) -> Shard:
        a, b = self.bounds[k], self.bounds[k + 1]
        rows = self.table.where((F.col("segment") >= a) & (F.col("segment") < b)).orderBy("segment")

        def column(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
            """One column at a time, as the driver holds little besides the shard itself."""
            found = rows.select("segment", name).toArrow()
            size = np.zeros(b - a, np.int64)
            size[np.asarray(found.column("segment")) - a] = [len(x.as_buffer()) for x in found.column(name)]
            return np.frombuffer(b"".join(x.as_buffer() for x in found.column(name)), kind), size

        counts = column("counts", np.int64)[0]
        if counts.max(initial=0) < 1 << 32:
            counts = counts.astype(np.uint32)
        bits, size = column("filter", np.uint8)
        return Shard(a, column("words", np.uint64)[0], counts, bits, np.cumsum(size) - size, size * 8)

    def look_up(self, shard: Shard, now: np.ndarray, before: np.ndarray, counts: np.ndarray, levels: np.ndarray) -> None:
        """Fill in the counts of words and the levels of pairs that are in ``shard``."""
        if len(shard.words):
            unique, which = np.unique(now, return_inverse=True)
            at = np.minimum(np.searchsorted(shard.words, unique), len(shard.words) - 1)
            counts += np.where(shard.words[at] == unique, shard.counts[at], 0)[which]
        pairs = _pair(before, now)
        segment = _segment(pairs, self.segments) - shard.first
        mine = np.flatnonzero((segment >= 0) & (segment < len(shard.size)))
        mine = mine[shard.size[segment[mine]] > 0]
        level = 0
        while len(mine):
            level += 1
            keys, own = _at_level(pairs[mine], level), segment[mine]
            for probe in range(PROBES):
                at = _place(keys, probe, shard.size[own])
                found = (shard.bits[shard.at[own] + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1
                mine, keys, own = mine[found], keys[found], own[found]
            levels[mine] = level

    def scores(self, counts: np.ndarray, levels: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        """Per text, from what all shards have told about its tokens."""
        at = np.cumsum(n) - n
        share = (counts + 1) / (self.tokens + self.vocabulary + 1)
        history = np.append(self.texts, counts[:-1])
        history[at] = self.texts
        pairs = np.where(levels > 0, LEVELS[np.maximum(levels, 1).astype(int) - 1], 0)
        # A pair cannot be more frequent than its words: what says otherwise is a false positive.
        pairs = np.minimum(pairs, np.minimum(history, counts))
        smooth = (pairs + self.prior * share) / (history + self.prior)
        add = lambda x: np.add.reduceat(x, at)
        return {"n_tokens": n, "n_known": add((counts > 0).astype(np.int64)), "base_score": add(np.log10(share)), "score": add(np.log10(smooth))}


def train(docs: DataFrame, prior: float = 200.0, shard_bytes: int = 160 << 20) -> BloomModel:
    """Count the words and pairs of all ``docs`` and build the filter's segments in the shared work folder."""
    spark = docs.sparkSession
    texts, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    segments = max(64, size >> 24)
    parts = docs.select("text").mapInArrow(_count(segments), PART)
    path = run_dir(spark, "bloom-lm")
    parts.groupBy("segment").applyInArrow(_build, SEGMENT).write.parquet(path)
    table = spark.read.parquet(path)
    sizes = table.select("segment", "n_words", "n_tokens", "size").orderBy("segment").collect()
    bounds, total = [0], 0
    for row in sizes:
        if total and total + row["size"] > shard_bytes:
            bounds.append(row["segment"])
            total = 0
        total += row["size"]
    return BloomModel(table, segments, [*bounds, segments], texts, sum(r["n_tokens"] for r in sizes), sum(r["n_words"] for r in sizes), prior)


def score(docs: DataFrame, model: BloomModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` per row; both scores are log10 probabilities of the whole text.

    ``base_score`` uses single words with one added to each count.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), F.lit(None).cast("binary").alias("counts"), F.lit(None).cast("binary").alias("levels"))
    shards, folder = len(model.bounds) - 1, run_dir(spark, "bloom-lm-passes")
    small = BloomModel(None, model.segments, model.bounds, model.texts, model.tokens, model.vocabulary, model.prior)
    for k in range(shards):
        sent = spark.sparkContext.broadcast(model.shard(k))

        def run(batches: Iterator[pa.RecordBatch], k: int = k, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, "text"):
                now, before, n = _tokens(batch.column("text"))
                known = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).copy() if k else np.zeros(len(now), kind)
                counts, levels = known("counts", np.int64), known("levels", np.uint8)
                small.look_up(sent.value, now, before, counts, levels)
                if k == shards - 1:
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **small.scores(counts, levels, n)})
                else:
                    ends = np.cumsum(n)
                    cut = lambda x: pa.array([x[b - a : b].tobytes() for a, b in zip(n, ends)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), cut(counts), cut(levels)], ["doc_id", "text", "counts", "levels"])

        if k == shards - 1:
            return rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        rows.mapInArrow(run, rows.schema).write.parquet(f"{folder}/{k}")
        rows = spark.read.parquet(f"{folder}/{k}")
        sent.unpersist()
    raise AssertionError("a model has at least one shard")
