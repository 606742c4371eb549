"""The N best segmentations of texts into SentencePiece pieces, and back to text.

All ways to write a text with pieces form a lattice. A forward Viterbi pass
gives the best score up to each position. A backward search then grows paths
from the end and always continues the one whose own score plus the forward
score of the rest is highest. As the forward scores are exact, complete paths
come out in order, best first, and nothing beyond the N asked for is explored.

No piece has a space behind another character, so a text falls into parts
(word by word) whose segmentations are independent; how to cut further is read
off the vocabulary. Each part is searched once per worker. A text's N best
paths differ from the best one in the N-1 places that cost least, so only
these are combined.

Scores are those of the file. A BPE file has merge ranks in their place; with
``ranks`` they count as frequencies falling with the rank. Characters without
a piece become byte pieces. Null and empty texts have no pieces and score 0.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import hash_spans, portions, utf8

SPACE = "▁"
BYTE_SCORE = -12.0
Path = tuple[float, bytes]

_KIND = np.zeros(256, np.int8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
# Bytes of the UTF-8 character that a byte begins; 0 inside a character.
_CHARACTER = np.repeat(np.array([1, 0, 2, 3, 4], np.int8), [128, 64, 32, 16, 16])


class Pieces:
    """A vocabulary with its lattice search and what it has found so far."""

    def __init__(self, path: str, ranks: bool = True, most_parts: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.scores: dict[str, tuple[float, int]] = {}
        self.byte_ids = {}
        self.text = [b""] * size
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score = model.get_score(i)
                self.scores[piece] = (-math.log(10 - score) if ranks else score, i)
                self.text[i] = piece.replace(SPACE, " ").encode()
        self.all_text = np.frombuffer(b"".join(self.text), np.uint8)
        self.text_size = np.fromiter(map(len, self.text), np.int64, size)
        self.text_at = np.cumsum(self.text_size) - self.text_size
        self._index_prefixes(size)
        kinds = [_KIND[np.frombuffer(t, np.uint8)] for t in self.text if t]
        self.mixed = any((k[1:] + k[:-1] == 3).any() for k in kinds if len(k) > 1)
        if any(b" " in t.lstrip(b" ") or (b"\n" in t and len(t) > 1) for t in self.text):
            raise ValueError("pieces with inner spaces or line feeds are not supported")
        self.known: dict[int, tuple[bytes, float, float]] = {}
        self.ways: dict[tuple[int, int], list[Path]] = {}
        self.most_parts = most_parts

    def _index_prefixes(self, size: int) -> None:
        """Number all prefixes of pieces, those that go on first; ``next`` leads from one by a byte to the next."""
        words = {self.text[i]: i for _, i in self.scores.values()}
        inner = {w[:k] for w in words for k in range(len(w))}
        number = {w: i for i, w in enumerate([b"", *sorted(inner - {b""}), *sorted(words.keys() - inner)])}
        self.n_inner = max(1, len(inner))
        self.next = np.full((self.n_inner, 256), -1, np.int32)
        self.piece = np.full(len(number), -1, np.int32)
        for w, i in number.items():
            if w:
                self.next[number[w[:-1]], w[-1]] = i
            self.piece[i] = words.get(w, -1)
        self.score = np.full(size, BYTE_SCORE)
        for score, i in self.scores.values():
            self.score[i] = score
        self.bytes = np.zeros(256, np.int32)
        self.bytes[list(self.byte_ids)] = list(self.byte_ids.values())

    def lattice(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every step through ``data``; ``end`` tells for each byte where its part ends."""
        at, prefix, length = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        size = _CHARACTER[data]
        whole, found = np.zeros(len(data), bool), []
        while len(at):
            prefix = self.next[prefix, data[at + length]]
            length += 1
            at, prefix = at[prefix >= 0], prefix[prefix >= 0]
            hit = self.piece[prefix] >= 0
            found.append((at[hit], at[hit] + length, self.piece[prefix[hit]]))
            whole[at[hit & (size[at] == length)]] = True
            more = (prefix < self.n_inner) & (at + length < end[at])
            at, prefix = at[more], prefix[more]
        # The bytes of a character without a piece of its own.
        lead = np.maximum.accumulate(np.where(size > 0, np.arange(len(data)), 0))
        bare = np.flatnonzero(~whole[lead])
        found.append((bare, bare + 1, self.bytes[data[bare]]))
        return tuple(map(np.concatenate, zip(*found)))

    def viterbi(self, parts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, list]:
        """Per part: ids of its best path, their score, what the second best path loses, and the steps with the forward scores.

        All parts are searched together, one position after the other.
        """
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        data, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        start, stop, piece = self.lattice(data, ends[part])
        local = start - (ends - sizes)[part[start]]
        order = np.argsort(local, kind="stable")
        start, stop, piece = start[order], stop[order], piece[order]
        owner, score = part[start], self.score[piece]
        # Each part has one node more than bytes.
        start, stop = start + owner, stop + owner
        last, first = ends + np.arange(len(parts)), ends - sizes + np.arange(len(parts))
        steps = np.searchsorted(local[order], np.arange(sizes.max(initial=0) + 1)).tolist()
        forward, backward = np.full(len(data) + len(parts), -np.inf), np.full(len(data) + len(parts), -np.inf)
        forward[first], backward[last] = 0, 0
        for a, b in zip(steps, steps[1:]):
            np.maximum.at(forward, stop[a:b], forward[start[a:b]] + score[a:b])
        for a, b in zip(steps[-2::-1], steps[:0:-1]):
            np.maximum.at(backward, start[a:b], score[a:b] + backward[stop[a:b]])
        into = np.zeros(len(forward), np.int64)
        tight = np.flatnonzero(forward[start] + score == forward[stop])
        into[stop[tight]] = tight
        used, at, live = [], last, np.arange(len(parts))
        while len(live):
            step = into[at]
            used.append(step)
            at = start[step]
            going = at > first[live]
            at, live = at[going], live[going]
        used = np.concatenate(used) if used else np.zeros(0, np.int64)
        loss = forward[last][owner] - (forward[start] + score + backward[stop])
        loss[used] = np.inf
        gap = np.full(len(parts), np.inf)
        np.minimum.at(gap, owner, np.maximum(loss, 0))
        used = used[np.argsort(start[used])]
        ids, cuts = piece[used].astype(np.uint32).tobytes(), (4 * np.cumsum(np.bincount(owner[used], minlength=len(parts)))).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)], forward[last], gap, [start, stop, piece, score, forward]

    def best(self, parts: list[bytes], n: int) -> list[list[Path]]:
        """Score and ids of the ``n`` best paths through each part, best first; fewer if there are no more. Scores within a millionth count as equal."""
        *steps, forward = self.viterbi(parts)[3]
        forward = forward.tolist()
        into: list[list] = [[] for _ in forward]
        for start, stop, piece, score in zip(*(x.tolist() for x in steps)):
            into[stop].append((start, piece, score))
        found, first, turn = [], 0, 0
        for part in parts:
            last = first + len(part)
            # Entries: minus the score of the whole path, position, a number against ties, score behind it, pieces behind it.
            heap, out = [(-forward[last], last, 0, 0.0, None)], []
            while heap and len(out) < n:
                _, at, _, behind, path = heapq.heappop(heap)
                if at == first:
                    ids = []
                    while path:
                        piece, path = path
                        ids.append(piece)
                    out.append((behind, np.array(ids, np.uint32).tobytes()))
                    continue
                for start, piece, score in into[at]:
                    turn += 1
                    heapq.heappush(heap, (-round(forward[start] + score + behind, 6), start, turn, score + behind, (piece, path)))
            found.append(out)
            first = last + 1
        return found

    def encode(self, column: pa.Array, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For each text, scores and ids of its ``n`` best segmentations."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string()))
        data, offsets = utf8(pc.if_else(pc.equal(column, ""), column, spaced))
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        space, line, kind = data == 32, data == 10, _KIND[data]
        cut[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        if not self.mixed:
            cut[1:-1] |= (kind[1:] + kind[:-1] == 3)
        at = np.flatnonzero(cut)
        start, end = at[:-1], at[1:]
        unique, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if len(self.known) + len(new) > self.most_parts:
            self.known, self.ways, new = {}, {}, list(range(len(keys)))
        raw = data.tobytes()
        part = lambda i: raw[start[first[i]] : end[first[i]]]
        found = self.viterbi([part(i) for i in new])
        self.known.update(zip([keys[i] for i in new], zip(found[0], found[1].tolist(), found[2].tolist())))
        coded, scores, gaps = zip(*(self.known[k] for k in keys)) if keys else ((), (), ())
        scores, gaps = np.array(scores), np.array(gaps)
        # All best paths in a row; a text's other paths are cut from it and differ in a few parts.
        best = b"".join([coded[i] for i in which.tolist()])
        byte = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))[which])]) if len(which) else np.zeros(1, np.int64)
        cuts = np.searchsorted(start, offsets).tolist()
        places = [np.sort(np.argsort(gaps[which[a:b]], kind="stable")[: n - 1]) + a for a, b in zip(cuts, cuts[1:])]
        new = [i for i in np.unique(which[np.concatenate(places)]).tolist() if (keys[i], n) not in self.ways] if places else []
        self.ways.update(zip([(keys[i], n) for i in new], self.best([part(i) for i in new], n)))
        for a, b, places in zip(cuts, cuts[1:], places):
            if a == b:
                yield [(0.0, np.zeros(0, np.uint32))]
                continue
            total = float(scores[which[a:b]].sum())
            # Each way: what it loses against the best path, and how it writes the parts at these places.
            ways: list[tuple[float, tuple[bytes, ...]]] = [(0.0, ())]
            for i in which[places].tolist():
                paths = self.ways[keys[i], n]
                ways = sorted(((loss + paths[0][0] - score, (*other, ids)) for loss, other in ways for score, ids in paths), key=lambda w: w[0])[:n]
            between = [best[x:y] for x, y in zip([byte[a], *byte[places + 1]], [*byte[places], byte[b]])]
            yield [(total - loss, np.frombuffer(b"".join([between[0], *(x for pair in zip(other, between[1:]) for x in pair)]), np.uint32)) for loss, other in ways]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded; the space put before it is taken away again."""
        size = self.text_size[ids]
        first = self.text_at[ids] - np.cumsum(size) + size
        return self.all_text[np.repeat(first, size) + np.arange(size.sum())].tobytes().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _pieces(path: str, ranks: bool) -> Pieces:
    return Pieces(path, ranks)


def encode(docs: DataFrame, model: str, n: int = 3, ranks: bool = True, with_ids: bool = True) -> DataFrame:
    """One row per text and segmentation: ``rank`` from 1, ``score``, ``n_pieces``, ``ids_crc32``, ``ids`` and whether they decode to the text.

    ``ids`` holds little-endian 32-bit numbers, and is null without ``with_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, ranks)
        for batch in portions(batches, "text"):
            rows = []
            for doc, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), pieces.encode(batch.column("text"), n)):
                for rank, (score, ids) in enumerate(found, 1):
                    raw = ids.tobytes()
                    rows.append((doc, rank, score, len(ids), zlib.crc32(raw), pieces.decode(ids) == (text or ""), raw if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["doc_id", "rank", "score", "n_pieces", "ids_crc32", "decodes", "ids"])

    schema = "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, decodes boolean, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``rows`` with the ``decoded`` text of a column of piece ids, as ``encode`` returns them; null ids stay null."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def text(column):
        pieces = _pieces(model, True)
        return column.map(lambda x: None if x is None else pieces.decode(np.frombuffer(x, np.uint32)))

    return rows.withColumn("decoded", text(F.col(ids)))
