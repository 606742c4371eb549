"""Which tokens of two tokenizers cover the same text, and in how many documents each pair meets.

Tokenizer A is byte-level, tokenizer B works on pieces that begin with a
space; both see a text with one space before it. Where a token of A and one of
B end at the same byte, the text is cut into groups, and every A token of a
group is linked with every B token of it.

An inverted index holds, for each linked pair, the documents in which it
occurs. Documents are numbered within chunks of bounded size. A chunk has one
compressed bitmap per pair and binary digit of the number of links: plane 0
holds documents with an odd number, plane 1 those whose number has a two in
it, and so on. The planes OR-merged give the documents of the pair, and the
set bits counted over all chunks its document count. The counts then return
to the documents along the same bitmaps.

Both tokenizers keep a space together with the word after it, so texts are cut
before such spaces. Each part is aligned once per worker and then looked up.

Null and empty texts have no tokens, nor has a text that either tokenizer does
not spell back byte for byte. A repeated row counts as a document of its own.
Special tokens spelt out in a text are plain text, and columns other than
``doc_id`` and ``text`` are ignored. A long text adds one number per pair and
plane, whatever its length.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.merges import spans
from orchard.llm.text import hash_spans, portions, utf8
from orchard.session import run_dir

SPACE = "▁"
FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX = f"chunk long, at int, {FACTS}, a int, b int, docs int, planes array<binary>"
MOST_DOCS = 1 << 16
MOST_LINKS = 1 << 22


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text of the parts: a space that follows a visible character begins one."""
    begins = np.zeros(len(data) + 1, bool)
    before = data[:-1]
    begins[1:-1] = (data[1:] == 0x20) & (before > 0x20) & (before != 0x7F)
    # Characters of these lead bytes may be white space beyond ASCII.
    begins[2:-1] &= ~((data[1:-1] >= 0x80) & (data[:-2] == 0xC2))
    begins[3:-1] &= ~((data[2:-1] >= 0x80) & (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    begins[offsets[:-1]] = True
    begins[len(data)] = False
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(data)), np.searchsorted(offsets, start, side="right") - 1


class Spelling:
    """UTF-8 texts of a tokenizer's ids."""

    def __init__(self, names: list[bytes]):
        self.size = np.array([len(x) for x in names], np.int64)
        self.at, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(names), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        return self.data[spans(self.at[ids], self.size[ids])].tobytes()


#: Ids as decimal numbers, each with room for a mark after it.
NUMBERS = Spelling([b"%d," % i for i in range(1 << 17)])


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, a_path: str, b_path: str, most_parts: int = 500_000, most_links: int = 4_096):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        # A byte-level vocabulary writes each byte as one character: itself if it is visible, else one from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(x for x in range(256) if x not in plain)}
        self.a_spelt = Spelling([bytes(byte_of.get(c, 0) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_spelt = Spelling([bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)])
        if any(SPACE in x.lstrip(SPACE) for x in names):
            raise ValueError("tokenizer B joins words")
        self.space = self.b.piece_to_id(SPACE)
        self.known: dict[int, bytes] = {}
        self.most_parts, self.most_links = most_parts, most_links

    def _learn(self, groups: list[list[tuple[int, bytes]]]) -> None:
        """Keep both sides' ids of new parts. The parts of a group may be encoded as one text."""
        texts = [b"".join(part for _, part in group) for group in groups]
        strings = [x.decode() for x in texts]
        found = [e.ids for e in self.a.encode_batch_fast(strings, add_special_tokens=False)]
        others = self.b.encode([x[1:] for x in strings], num_threads=1)  # puts the space back itself
        alone = []
        for group, text, x, y in zip(groups, texts, found, others):
            a, b = np.array(x, np.int64), np.array(y if text != b" " else [self.space], np.int64)
            if self.a_spelt(a) != text or self.b_spelt(b) != text:
                if len(group) == 1:
                    self.known[group[0][0]] = b""
                else:
                    alone += [[x] for x in group]
                continue
            ends = np.cumsum([len(part) for _, part in group])
            a_to, b_to = (np.searchsorted(np.cumsum(side.size[i]), ends) + 1 for side, i in ((self.a_spelt, a), (self.b_spelt, b)))
            # Per part: how many ids A has, these ids, then those of B.
            n_a, n_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
            to = a_to + b_to + np.arange(1, len(group) + 1)
            out = np.empty(to[-1], np.uint32)
            begin = to - n_a - n_b - 1
            out[begin], out[spans(begin + 1, n_a)], out[spans(begin + 1 + n_a, n_b)] = n_a, a, b
            coded, cuts = out.tobytes(), (4 * to).tolist()
            self.known.update((key, coded[i:j]) for (key, _), i, j in zip(group, [0, *cuts], cuts))
        if alone:
            self._learn(alone)

    def align(self, coded: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, dict]:
        """For encoded parts: their four numbers, spelt groups, numbers of links and links; of long groups only the distinct links."""
        size = np.array([len(x) // 4 for x in coded], np.int64)
        flat, begin = np.frombuffer(b"".join(coded), np.uint32).astype(np.int64), np.cumsum(size) - size
        n_a = np.zeros(len(size), np.int64)
        n_a[size > 0] = flat[begin[size > 0]]
        n_b = np.maximum(size - 1 - n_a, 0)
        a, b = flat[spans(begin + 1, n_a)], flat[spans(begin + 1 + n_a, n_b)]
        a_end, b_end = np.cumsum(self.a_spelt.size[a]), np.cumsum(self.b_spelt.size[b])
        a_last = np.flatnonzero(b_end[np.searchsorted(b_end, a_end)] == a_end) + 1 if len(a) else np.zeros(0, np.int64)
        b_last = np.searchsorted(b_end, a_end[a_last - 1]) + 1
        in_a, in_b = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        part = np.searchsorted(np.cumsum(n_a), a_last - 1, side="right")

        # Groups in writing: ids of A, then of B; the last of A has a bar after it, the last of B a semicolon.
        ids = np.empty(len(a) + len(b), np.int64)
        at = a_last + b_last - in_a - in_b
        ids[spans(at, in_a)], ids[spans(at + in_a, in_b)] = a, b
        text = np.frombuffer(NUMBERS(ids), np.uint8).copy()
        ends = np.cumsum(NUMBERS.size[ids])
        text[ends[at + in_a - 1] - 1], text[ends[a_last + b_last - 1] - 1] = ord("|"), ord(";")
        cuts = np.append(0, ends)[np.append(0, np.cumsum(n_a + n_b))].tolist()
        text = text.tobytes()
        spelt = [text[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:])]

        links = in_a * in_b
        long: dict[int, Counter] = {}
        for g in np.flatnonzero(links > self.most_links):
            x, y = Counter(a[a_last[g] - in_a[g] : a_last[g]].tolist()), Counter(b[b_last[g] - in_b[g] : b_last[g]].tolist()).items()
            long.setdefault(int(part[g]), Counter()).update({p * len(self.b_spelt.size) + q: m * n for p, m in x.items() for q, n in y})
        each = np.repeat(np.where(links > self.most_links, 0, in_b), in_a)
        pairs = np.repeat(a, each) * len(self.b_spelt.size) + b[spans(np.repeat(b_last - in_b, in_a), each)]
        count = lambda weights=None: np.bincount(part, weights, minlength=len(coded)).astype(np.int64)
        facts = np.stack([n_a, n_b, count(), count(links)], 1)
        return facts, spelt, count(np.where(links > self.most_links, 0, links)), pairs, long

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the four numbers and the digest of its groups; then text, pair and number of all its links."""
        data, offsets = utf8(column)
        start, end, doc = parts(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 3
        unique, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        keys = unique.tolist()
        if len(self.known) + len(keys) > self.most_parts:
            self.known = {}
        raw = data.tobytes()
        new = [(k, raw[start[i] : end[i]], last) for k, i, last in zip(keys, first, np.isin(end[first], offsets).tolist()) if k not in self.known]
        # The end of a text may be white space, which would run into the next part.
        inner = [(k, part) for k, part, last in new if not last]
        self._learn([inner[i : i + 500] for i in range(0, len(inner), 500)] + [[(k, part)] for k, part, last in new if last])
        coded = [self.known[k] for k in keys]
        lost = np.array([not x for x in coded], bool)
        if lost.any():
            spelt = ~np.isin(doc, doc[lost[which]])
            doc, which = doc[spelt], which[spelt]
        facts, groups, size, pairs, long = self.align(coded)
        totals = np.stack([np.bincount(doc, facts[which, i], minlength=len(column)) for i in range(4)], 1).astype(np.int64)
        at, order = np.searchsorted(doc, np.arange(len(column) + 1)).tolist(), which.tolist()
        digests = [hashlib.sha256(b";".join([groups[i] for i in order[a:b]])).hexdigest() if b > a else "" for a, b in zip(at, at[1:])]
        pairs = pairs[spans((np.cumsum(size) - size)[which], size[which])]
        of, times = np.repeat(doc, size[which]), np.ones(len(pairs), np.int64)
        for part, links in long.items():
            for own in doc[which == part]:
                of = np.append(of, np.full(len(links), own))
                pairs, times = np.append(pairs, [*links]), np.append(times, [*links.values()])
        return totals, digests, of, pairs, times


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One per Python worker, so that its tasks share what has been aligned."""
    return Aligner(a_path, b_path)


def bitmaps(cell: np.ndarray, doc: np.ndarray, cells: int, docs: int) -> pa.Array:
    """A compressed bitmap per cell: 16-bit numbers while these are shorter, else one bit per document.

    ``cell`` must be sorted.
    """
    count, width = np.bincount(cell, minlength=cells), docs + 7 >> 3
    dense = 2 * count >= width
    size = np.where(dense & (count > 0), width, 2 * count)
    begin = np.cumsum(size) - size
    out, full = np.zeros(size.sum(), np.uint8), dense[cell]
    few = doc[~full].astype("<u2").view(np.uint8)
    out[spans(begin[~dense], size[~dense])] = few
    rows = np.flatnonzero(dense & (count > 0))
    for some in np.array_split(rows, 1 + len(rows) * docs // (1 << 25)):
        if len(some):
            bits = np.zeros((len(some), docs), bool)
            a, b = np.searchsorted(cell, [some[0], some[-1] + 1])
            mine = full[a:b]
            bits[np.searchsorted(some, cell[a:b][mine]), doc[a:b][mine]] = True
            out[spans(begin[some], size[some])] = np.packbits(bits, axis=1, bitorder="little").ravel()
    ends = np.append(begin, size.sum()).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), cells, [None, pa.py_buffer(ends), pa.py_buffer(out)])


def documents_of(found: pa.Array, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and document of every set bit."""
    values = found.to_pylist()
    size = np.array([len(x) for x in values], np.int64)
    width = docs + 7 >> 3
    dense = size == width
    few = np.frombuffer(b"".join([x for x, d in zip(values, dense) if not d]), "<u2")
    cell = [np.repeat(np.flatnonzero(~dense), size[~dense] // 2)]
    doc = [few.astype(np.int64)]
    rows = np.flatnonzero(dense)
    for some in np.array_split(rows, 1 + len(rows) * docs // (1 << 25)):
        if len(some):
            bits = np.frombuffer(b"".join([values[i] for i in some]), np.uint8).reshape(-1, width)
            i, j = np.nonzero(np.unpackbits(bits, axis=1, count=docs, bitorder="little"))
            cell.append(some[i])
            doc.append(j)
    return np.concatenate(cell), np.concatenate(doc)


def postings(doc: np.ndarray, pair: np.ndarray, times: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct pairs of a chunk, the number of documents of each and its planes."""
    key = pair << 16 | doc
    if times.max() == 1:
        key.sort()
    else:
        order = np.argsort(key)
        key, times = key[order], times[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times, key = np.add.reduceat(times, first), key[first]
    pair, doc = key >> 16, key & 0xFFFF
    begin = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    held = np.diff(np.append(begin, len(pair)))
    depth = np.frexp(np.maximum.reduceat(times, begin).astype(float))[1].astype(np.int64)
    plane_at = np.append(0, np.cumsum(depth))
    mine = np.repeat(plane_at[:-1], held)
    cell = [mine[bit] + k for k in range(depth.max()) if len(bit := np.flatnonzero(times >> k & 1))]
    own = [doc[times >> k & 1 == 1] for k in range(depth.max()) if (times >> k & 1).any()]
    cell, own = np.concatenate(cell), np.concatenate(own)
    order = np.argsort(cell, kind="stable")
    planes = pa.ListArray.from_arrays(pa.array(plane_at, pa.int32()), bitmaps(cell[order], own[order], int(plane_at[-1]), docs))
    return pair[begin], held, planes


def _index(texts: DataFrame, a_path: str, b_path: str, most_links: int) -> DataFrame:
    """Rows of two kinds: one per document (``a`` is null), and one per chunk and linked pair."""
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(k, pa.list_(pa.binary()))) for n, k in map(str.split, INDEX.split(", "))])

    def batch(**columns) -> pa.RecordBatch:
        n = len(columns["chunk"])
        return pa.RecordBatch.from_arrays([c if isinstance(c := columns.get(f.name), pa.Array) else pa.array(c, f.type) if c is not None else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        chunk, docs, waiting, links = TaskContext.get().partitionId() << 32, 0, [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            if links:
                pair, held, planes = postings(*map(np.concatenate, zip(*waiting)), docs)
                a, b = np.divmod(pair, len(align.b_spelt.size))
                for i in range(0, len(pair), 20_000):
                    to = slice(i, i + 20_000)
                    yield batch(chunk=np.full(len(a[to]), chunk), a=a[to].astype(np.int32), b=b[to].astype(np.int32), docs=held[to].astype(np.int32), planes=planes[to])

        for some in portions(batches, "text"):
            for i in range(0, some.num_rows, MOST_DOCS // 2):
                rows = some.slice(i, MOST_DOCS // 2)
                totals, digests, doc, pair, times = align(rows.column("text"))
                if links and (docs + rows.num_rows > MOST_DOCS or links + len(pair) > most_links):
                    yield from finished()
                    chunk, docs, waiting, links = chunk + 1, 0, [], 0
                elif docs + rows.num_rows > MOST_DOCS:
                    chunk, docs = chunk + 1, 0
                facts = dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals.T))
                at = np.arange(docs, docs + rows.num_rows, dtype=np.int32)
                yield batch(chunk=np.full(len(at), chunk), at=at, doc_id=rows.column("doc_id"), groups_sha256=digests, **facts)
                waiting.append((doc + docs, pair, times))
                docs, links = docs + rows.num_rows, links + len(pair)
        yield from finished()

    return texts.mapInArrow(run, INDEX)


def _returned(facts: pa.Table, scored: pa.Table) -> pa.Table:
    """Add up, per document of a chunk, the counts of its links and the links with the best count of their A token."""
    docs = facts.num_rows
    total, best = np.zeros(docs, np.int64), np.zeros(docs, np.int64)
    if scored.num_rows:
        planes = scored.column("planes").combine_chunks()
        depth = np.diff(np.asarray(planes.offsets))
        pair = np.repeat(np.arange(len(depth)), depth)
        weight = 1 << (np.arange(len(pair)) - np.repeat(np.cumsum(depth) - depth, depth))
        count, top = (np.asarray(scored.column(c)).astype(np.int64)[pair] * weight for c in ("count", "top"))
        cell, doc = documents_of(planes.flatten(), docs)
        np.add.at(total, doc, count[cell])
        np.add.at(best, doc, top[cell])
    at = np.asarray(facts.column("at"))
    return facts.drop_columns(["chunk", "at"]).append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(total[at]))


def align(docs: DataFrame, a_path: str, b_path: str, most_links: int = MOST_LINKS) -> tuple[DataFrame, DataFrame]:
    """Results per document, and ``a, b, count, top`` per linked pair of ids.

    ``a_path`` and ``b_path`` are a byte-level and a SentencePiece tokenizer
    file on every worker. ``count`` is the number of documents in which the
    pair is linked; ``top`` marks the highest count of each A id. Per document,
    ``count_sum`` adds up the counts of its links and ``n_best`` is the number of
    those with a top count.
    """
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.col("text"))).alias("text")
    folder = run_dir(docs.sparkSession, "alignment")
    _index(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text), a_path, b_path, most_links).write.parquet(f"{folder}/index")
    index = docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")
    held = index.where("a IS NOT NULL")
    pairs = held.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # The pairs of an id are no more than tokenizer B has pieces.
    pairs = pairs.withColumn("top", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    scored = held.select("chunk", "a", "b", "planes").join(pairs, ["a", "b"]).select(F.col("chunk").alias("of"), "planes", "count", "top")
    facts = index.where("a IS NULL").select("chunk", "at", *(f.split()[0] for f in FACTS.split(", ")))
    rows = facts.groupBy("chunk").cogroup(scored.groupBy("of")).applyInArrow(_returned, f"{FACTS}, n_best long, count_sum long")
    return rows, pairs
