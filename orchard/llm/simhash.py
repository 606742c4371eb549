"""Near-duplicate texts by SimHash, searched with a Gray-order hierarchical index.

A text's fingerprint has a bit set if over half of its shingle hashes have it
set. Equal fingerprints are first reduced to one row. Two fingerprints that
differ in at most ``max_bits`` bits agree on at least one of ``max_bits + 1``
bands of bits, so each fingerprint is sent to one group per band; a group that
is still too large is divided again by bands of its remaining bits.

Inside a group the fingerprints are sorted by their rank in Gray order, where
neighbours share most bits. Runs of eight become a node that holds the bits on
which all of them agree, runs of eight nodes the next node, up to one root. A
search goes down from the root; the bits factored out so far already count as
differences, and a node above the limit is dropped with all that is below it.
Only a spanning tree of the links found leaves a task, never all pairs.

Null texts count as empty. Texts without words have fingerprint zero and link
like any other. Rows with equal ids are treated by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.text import LOWER, find_words, portions, utf8

RUN = 8
SEED = 42


def fingerprints(column: pa.Array, width: int = 3) -> np.ndarray:
    """SimHash of each text over its ``width``-word shingles, as unsigned 64-bit numbers."""
    data, offsets = utf8(column)
    words = find_words(LOWER[data], offsets)
    n = np.bincount(words.doc, minlength=len(column))
    out = np.zeros(len(column), np.uint64)
    if not len(words.doc):
        return out
    # All words again with one space after each, so that a shingle is one span of bytes.
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1
    start = end - size
    joined = np.full(end[-1] + 1, 32, np.uint8)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    joined[np.repeat(start, size) + within] = words.data[np.repeat(words.start, size) + within]
    first = np.cumsum(n) - n
    place = np.arange(len(words.doc)) - first[words.doc]
    begins = np.flatnonzero((place <= n[words.doc] - width) | (place == 0))
    ends = np.minimum(begins + width, (first + n)[words.doc[begins]]) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    h = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(start[begins].tolist(), end[ends].tolist())), np.uint64, len(begins))
    held = np.flatnonzero(n)
    at = np.searchsorted(words.doc[begins], held)
    count = np.diff(np.append(at, len(begins)))
    # One byte of the hashes at a time: the sums need eight times the room of the bits.
    columns = np.ascontiguousarray(h.astype(">u8").view(np.uint8).reshape(-1, 8).T)
    votes = np.hstack([np.add.reduceat(np.unpackbits(c[:, None], axis=1), at, axis=0, dtype=np.int64) for c in columns])
    out[held] = np.packbits(2 * votes > count[:, None], axis=1).view(">u8").ravel()
    return out


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the sequence where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Fingerprints of one or more groups, each under a root of its own; a search stays in its group."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), group))
        self.prints = prints[self.order]
        group = group[self.order]
        low, high = self.prints, self.prints
        self.levels = [(low, high, None, None)]
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            place = np.arange(len(group)) - np.repeat(new, np.diff(np.append(new, len(group))))
            at = np.flatnonzero(place % RUN == 0)
            low, high, group = np.bitwise_and.reduceat(low, at), np.bitwise_or.reduceat(high, at), group[at]
            self.levels.append((low, high, at, np.diff(np.append(at, len(self.levels[-1][0])))))
        self.root = np.arange(len(group))
        for _, _, _, n in reversed(self.levels[1:]):
            self.root = np.repeat(self.root, n)

    def links(self, max_bits: int, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (in sorted order) of linked fingerprints, each link once, in blocks of bounded size."""
        todo = [(len(self.levels) - 1, np.arange(len(self.prints)), self.root)]
        while todo:
            level, query, node = todo.pop()
            if len(query) > at_once:
                half = len(query) // 2
                todo += [(level, query[:half], node[:half]), (level, query[half:], node[half:])]
                continue
            low, high, first, n = self.levels[level]
            shared = ~(low[node] ^ high[node])
            near = np.bitwise_count((self.prints[query] ^ low[node]) & shared) <= max_bits
            query, node = query[near], node[near]
            if not level:
                yield query[query < node], node[query < node]
            elif len(query):
                below = n[node]
                child = np.repeat(first[node] - (np.cumsum(below) - below), below) + np.arange(below.sum())
                todo.append((level - 1, np.repeat(query, below), child))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label, the smallest position among them."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _spanning_links(max_bits: int, at_once: int = 1 << 16):
    """A ``mapInArrow`` function over rows sorted by ``part``: one link per fingerprint that has a smaller neighbour."""

    def links(prints: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(prints, part)
        label = np.arange(len(prints))
        for a, b in index.links(max_bits):
            join_labels(label, a, b)
        some = label != np.arange(len(label))
        return pa.RecordBatch.from_pydict({"a": index.prints[some].view(np.int64), "b": index.prints[label[some]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, part = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            prints = np.append(prints, np.asarray(batch.column("print")).view(np.uint64))
            part = np.append(part, np.asarray(batch.column("part")))
            # The last group may go on in the next batch.
            whole = len(part) - int(np.argmax(part[::-1] != part[-1])) if len(part) and part[0] != part[-1] else 0
            if whole >= at_once:
                yield links(prints[:whole], part[:whole])
                prints, part = prints[whole:], part[whole:]
        if len(part):
            yield links(prints, part)

    return run


def _bands(free: int, count: int) -> list[int]:
    """Masks that divide the set bits of ``free`` into ``count`` bands."""
    bits = [i for i in range(64) if free >> i & 1]
    cut = [len(bits) * k // count for k in range(count + 1)]
    return [sum(1 << i for i in bits[a:b]) for a, b in zip(cut, cut[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masked(masks: list[int]) -> Column:
    """One row for each mask: the fingerprint's bits under it, told apart by the mask."""
    return F.explode(F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits")) for m in masks]))


def link_fingerprints(prints: DataFrame, max_bits: int = 2, max_group: int = 50_000) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (distinct, column ``print``) within ``max_bits`` bits, directly or in steps."""
    everything = (1 << 64) - 1
    bands = _bands(everything, max_bits + 1)
    keyed = prints.select("print", _masked(bands).alias("key")).select("print", "key.*")
    large = keyed.groupBy("mask", "bits").count().where(F.col("count") > max_group).select("mask", "bits", F.lit(True).alias("large"))
    finer = F.lit(None)
    for band in bands:
        masks = [band | m for m in _bands(everything ^ band, max_bits + 1)]
        finer = F.when(F.col("mask") == _signed(band), F.array(*[F.lit(_signed(m)) for m in masks])).otherwise(finer)
    masks = F.when(F.col("large"), finer).otherwise(F.array("mask"))
    parts = keyed.join(large, ["mask", "bits"], "left").select("print", F.explode(masks).alias("mask"))
    parts = parts.select("print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("part"))
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(n, "part").sortWithinPartitions("part").mapInArrow(_spanning_links(max_bits), "a long, b long")


def _with_prints(docs: DataFrame, width: int) -> DataFrame:
    """``doc`` (the whole input row) and its ``print``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(fingerprints(batch.column("text"), width).view(np.int64))], ["doc", "print"])

    return rows.mapInArrow(add, f"doc {kind}, print long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, print, component_id, keeper_print`` per row.

    ``component_id`` is the smallest id that links reach from the row, and
    ``keeper_print`` the fingerprint of that document.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = _with_prints(ids, width).select("doc.doc_id", "print").checkpoint()
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(firsts.select("print"), max_bits)).withColumnRenamed("node", "print")
    firsts = firsts.join(groups, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    # An id that is null is no smaller than any other.
    least = firsts.groupBy("component").agg(F.min(F.struct(F.col("first").isNull().alias("missing"), "first", "print")).alias("least"))
    named = firsts.join(least, "component").select("print", F.col("least.first").alias("component_id"), F.col("least.print").alias("keeper_print"))
    return rows.join(named, "print").select("doc_id", "print", "component_id", "keeper_print")


def one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, with all its columns."""
    keepers = near_duplicates(docs, width, max_bits).select(F.col("component_id").alias("id"), F.col("keeper_print").alias("print")).distinct()
    missing = F.lit(-(1 << 63))
    keepers = keepers.select(F.coalesce("id", missing).alias("id"), "print")
    rows = _with_prints(docs, width).select("doc", "print", F.coalesce(F.col("doc.doc_id").cast("long"), missing).alias("id"))
    return rows.join(keepers, ["id", "print"], "left_semi").dropDuplicates(["id", "print"]).select("doc.*")
