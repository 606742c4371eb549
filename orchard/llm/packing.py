"""Pack tokenised examples into training sequences under several limits at once.

A sequence may hold at most ``length`` tokens, ``max_segments`` pieces and
``max_loss`` tokens that bear loss (those after an example's prompt). That is
vector bin packing. The dot-product heuristic fills one sequence at a time:
of the waiting examples that fit, it takes the one whose sizes point most in
the direction of the room that is left, so that no limit runs out early.

Every task packs the rows of its own partition from a bounded window, without
a shuffle. Texts longer than a sequence first give up whole sequences. With
``cut`` the last gap of a sequence is filled with the head of a waiting
example, and what is left at the end goes to sequences whose lengths are
powers of two, which need no padding. Without ``cut`` only examples too long
for any sequence are cut.

Null and empty texts have one token, the end mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import LOWER, find_words, hash_spans, portions, utf8

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long, ids binary"


_KIND = np.zeros(256, np.int8)  # 0: neither of the following
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2


class WordTokens:
    """Token ids of texts, for tokenizers that lower-case, drop white space and never join letters to symbols.

    Under these rules a text's ids are those of its parts: words, cut between
    ASCII letters and symbols other than the apostrophe. Each part is encoded
    once and then looked up. Texts in which a special token is spelt out are
    cut at white space only.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[int, bytes] = {}
        self.most_words = most_words

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, offsets = utf8(column)
        low = LOWER[data]
        spelt = low.tobytes()
        if any(t in spelt for t in self.special):
            words = find_words(data, offsets)
        else:
            kind = _KIND[low]
            cuts = np.zeros(len(low), bool)
            cuts[1:] = kind[1:] + kind[:-1] == 3
            cuts[1:] &= (kind[1:] > 0) & (kind[:-1] > 0)
            words = find_words(low, offsets, cuts)
        unique, first, which = np.unique(hash_spans(words.data, words.start, words.end), return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if len(self.known) + len(new) > self.most_words:
            self.known, new = {}, list(range(len(keys)))
        raw = words.data.tobytes()
        self._learn({keys[i]: raw[words.start[j] : words.end[j]].decode() for i, j in zip(new, first[new])})
        coded = [self.known[k] for k in keys]
        size = np.array([len(x) // 4 for x in coded], np.int64)
        begin = np.cumsum(size) - size
        n = size[which]
        at = np.repeat(begin[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        ids = np.frombuffer(b"".join(coded), np.uint32)[at]
        return ids, np.bincount(words.doc, n, minlength=len(column)).astype(np.int64)

    def _learn(self, words: dict[int, str], together: int = 500) -> None:
        encode = lambda texts: self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        # A word of letters alone ends with its only word-final piece, so many can be encoded as one text.
        plain = [(k, w) for k, w in words.items() if w.isalpha()]
        rest = [(k, w) for k, w in words.items() if not w.isalpha()]
        for i in range(0, len(plain), together):
            some = plain[i : i + together]
            ids = np.array(encode([" ".join(w for _, w in some)])[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(some):
                rest += some
                continue
            coded, ends = ids.tobytes(), (4 * ends).tolist()
            self.known.update((k, coded[a:b]) for (k, _), a, b in zip(some, [0, *ends], ends))
        self.known.update((k, np.array(e.ids, np.uint32).tobytes()) for (k, _), e in zip(rest, encode([w for _, w in rest])))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One per Python worker, so that its tasks share what has been encoded."""
    return WordTokens(path)


@dataclass
class Packer:
    """Places examples ``(doc_id, ids, prompt)``; pieces of finished sequences gather in ``done``."""

    length: int
    max_segments: int
    max_loss: int
    cut: bool
    window: int
    sequence: int
    doc: list = field(default_factory=list)
    ids: list = field(default_factory=list)
    done: list = field(default_factory=list)

    def __post_init__(self):
        self.start, self.size, self.prompt = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: list, ids: list, prompts: np.ndarray) -> None:
        """Take in examples, and write sequences while more than ``window`` of them wait."""
        self.doc, self.ids = self.doc + docs, self.ids + ids
        self.start = np.append(self.start, np.zeros(len(docs), np.int64))
        self.size = np.append(self.size, [len(x) for x in ids])
        self.prompt = np.append(self.prompt, prompts)
        whole = min(self.length, self.max_loss)
        for i in np.flatnonzero(self.size - self.start > whole):
            while self.size[i] - self.start[i] > whole:
                self._put(i, whole, 0)
                self.sequence += 1
        while (self.start < self.size).sum() > self.window:
            self._fill(self.length)
        left = np.flatnonzero(self.start < self.size)
        self.doc, self.ids = [self.doc[i] for i in left], [self.ids[i] for i in left]
        self.start, self.size, self.prompt = self.start[left], self.size[left], self.prompt[left]

    def finish(self) -> None:
        while left := int((self.size - self.start).sum()):
            self._fill(self.length if not self.cut or left >= self.length else 1 << (left.bit_length() - 1))

    def _put(self, i: int, n: int, offset: int) -> int:
        a, b = int(self.start[i]), int(self.start[i]) + n
        loss = max(0, b - self.prompt[i]) - max(0, a - self.prompt[i])
        self.done.append((self.doc[i], a, n, int(self.size[i]), self.sequence, offset, int(loss), self.ids[i][a:b].tobytes()))
        self.start[i] = b
        return int(loss)

    def _fill(self, length: int) -> None:
        """Write one sequence."""
        limits = np.array([length, self.max_segments, self.max_loss], float)
        room = limits.copy()
        tokens = self.size - self.start
        sizes = np.stack([tokens, np.ones(len(tokens)), self.size - np.maximum(self.start, np.minimum(self.prompt, self.size))], 1)
        waiting = tokens > 0
        scaled = sizes / limits
        while room[0] and room[1]:
            fits = np.flatnonzero(waiting & (sizes <= room).all(1))
            if not len(fits):
                break
            i = fits[np.argmax(scaled[fits] @ (room / limits))]
            self._put(i, int(tokens[i]), int(length - room[0]))
            room -= sizes[i]
            waiting[i] = False
        some = np.flatnonzero(waiting)
        if self.cut and room[0] and room[1] and len(some):
            i = some[np.argmin(tokens[some])]
            n = int(min(room[0], max(0, self.prompt[i] - self.start[i]) + room[2]))
            if n:
                self._put(i, n, int(length - room[0]))
        self.sequence += 1


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, max_segments: int = 1024, max_loss: int | None = None,
    cut: bool = True, prompt: str | None = None, window: int = 1024,
) -> DataFrame:
    """One row per piece: whose tokens it holds, from where, and where it stands in which sequence.

    ``tokenizer`` is the path of a word-level tokenizer file on every worker.
    ``prompt`` names a column whose text comes before ``text`` and bears no
    loss. ``ids`` holds the piece's tokens as little-endian 32-bit numbers.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    limit = max_loss or length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer)
        # Sequence numbers of different tasks cannot meet.
        packer = Packer(length, max_segments, limit, cut, window, TaskContext.get().partitionId() << 36)
        for batch in portions(batches, "text"):
            ids, n = encode(batch.column("text"))
            asked, m = encode(batch.column("prompt")) if prompt else (np.zeros(0, np.uint32), np.zeros(len(n), np.int64))
            ends, asked_ends = np.cumsum(n), np.cumsum(m)
            mark = np.array([end_id], np.uint32)
            texts = [np.concatenate([asked[d - c : d], ids[b - a : b], mark]) for a, b, c, d in zip(n, ends, m, asked_ends)]
            packer.add(batch.column("doc_id").to_pylist(), texts, m)
            yield from _written(packer)
        packer.finish()
        yield from _written(packer)

    return rows.mapInArrow(run, PIECES)


def _written(packer: Packer) -> Iterator[pa.RecordBatch]:
    if packer.done:
        kinds = [pa.int64()] * 7 + [pa.binary()]
        names = [x.split()[0] for x in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*packer.done), kinds)], names)
        packer.done = []
