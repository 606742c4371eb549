"""Byte-pair encoding by backtracking over longest matches, and decoding through an offset table.

A text's tokens are those that merging its closest pairs first would leave,
found without merging anything. One Aho-Corasick pass lists the tokens that
begin at each place of a word. The encoder takes the longest one that may
follow the token before it, and steps back where none may. Two tokens may
stand side by side if no merge crosses the line between them while both grow.
As any prefix has one such encoding only, no place is entered twice, so the
time grows with the number of matches.

Words are encoded once per worker and then looked up. A token file's own
normaliser and word splitter prepare them; its special tokens are recognised
where a text spells them out. Decoding copies the tokens' texts from one long
string by their offsets.

Null and empty texts have no tokens. Repeated rows are encoded each for
itself, columns other than ``doc_id`` and ``text`` are ignored, and the length
of a text has no limit other than that of a Spark string.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orchard.llm.packing import WordTokens
from orchard.llm.text import portions, utf8

END = "\n"  # stands for the mark of a word's end; words hold no white space
NEVER = 1 << 60


class Merges:
    """Vocabulary and merge order of a byte-pair model, and the encoding of single words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.rank = {(vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(merges)}
        self.made = {vocabulary[a + b if not suffix else a.removesuffix(suffix) + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        self.found = ahocorasick.Automaton()
        for piece, i in vocabulary.items():
            key = piece[: -len(suffix)] + END if suffix and piece.endswith(suffix) else piece
            self.found.add_word(key, (len(key), i))
        self.found.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}

    def growth(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is merged, each with the rank of the merge that ends it."""
        steps, ends = [], NEVER
        while True:
            steps.append((token, ends))
            if token not in self.made:
                return steps[::-1]
            ends = self.rank[self.made[token]]
            token = self.made[token][side]

    def meet(self, left: int, right: int) -> bool:
        """Whether two tokens can grow side by side without a merge across the line between them.

        Of equal merges the one further left comes first.
        """
        a, b, i, j = self.growth(left, 1), self.growth(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            if x_ends == y_ends == NEVER:
                return True
            joined = self.rank.get((x, y), NEVER)
            if joined < x_ends and joined <= y_ends:
                return False
            i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when they are grown."""
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = (left, right) not in self.rank and self.meet(left, right)
        return known

    def arises(self, token: int) -> bool:
        """Whether merging the token's own text gives the token; other merges may come first."""
        known = self.whole.get(token)
        if known is None:
            a, b = self.made.get(token, (None, None))
            known = self.whole[token] = a is None or (self.arises(a) and self.arises(b) and self.meet(a, b))
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = word + END if self.suffix else word
        begin: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, match in self.found.iter(text):
            begin[last + 1 - match[0]].append(match)
        at, ids, sizes = 0, [], []
        while at < len(text):
            while begin[at]:
                size, token = begin[at].pop()
                if self.arises(token) and (not ids or self.may_follow(ids[-1], token)):
                    ids.append(token)
                    sizes.append(size)
                    at += size
                    break
            else:
                if not ids:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                ids.pop()
                at -= sizes.pop()
        return ids


class MergedWords(WordTokens):
    """Ids of whole columns of text, each new word encoded by ``Merges``."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        self.names = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.spelt = re.compile("(" + "|".join(map(re.escape, sorted(self.names, key=len, reverse=True))) + ")") if self.names else None

    def _learn(self, words: dict[int, str]) -> None:
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for key, word in words.items():
            ids: list[int] = []
            for part in self.spelt.split(word) if self.spelt else [word]:
                if part in self.names:
                    ids.append(self.names[part])
                elif part:
                    for piece, _ in split.pre_tokenize_str(normal.normalize_str(part)):
                        ids += self.merges.encode(piece)
            self.known[key] = np.array(ids, np.uint32).tobytes()


@lru_cache(maxsize=1)
def merged_words(path: str) -> MergedWords:
    """One per Python worker, so that its tasks share what has been encoded."""
    return MergedWords(path)


@lru_cache(maxsize=1)
def piece_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 texts of all tokens in one row, each with a space after it, and where each begins."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = [((tokenizer.id_to_token(i) or "") + " ").encode() for i in range(tokenizer.get_vocab_size())]
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions ``start[i] .. start[i] + size[i] - 1`` of all spans in a row."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: token ids as little-endian 32-bit numbers; ``tokenizer`` is a file on every worker.

    The file must hold a byte-pair model that lower-cases and drops white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = merged_words(tokenizer)
        for batch in portions(batches, "text"):
            ids, n = words(batch.column("text"))
            ends = np.concatenate([[0], 4 * np.cumsum(n)]).astype(np.int64)
            coded = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), coded.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with ``decoded``: the tokens' texts, marks of word ends included, with a space between them."""

    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, at = piece_table(tokenizer)
        for batch in portions(batches, "ids"):
            coded = pc.fill_null(batch.column("ids"), b"")
            sizes = np.asarray(pc.binary_length(coded), dtype=np.int64) // 4
            ids = np.frombuffer(b"".join(coded.to_pylist()), "<u4")
            length = at[ids + 1] - at[ids]
            ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(sizes)])]
            text = data[spans(at[ids], length)].tobytes()
            texts = [text[a : max(a, b - 1)] for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", StringType())]))
