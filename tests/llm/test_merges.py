"""Byte-pair encoding against merging step by step, and against the tokenizer library, on texts made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from orchard.llm import merges


def merged(word: str, order: list[tuple[str, str]]) -> list[str]:
    """Merge the earliest pair of the list first, the one furthest left among equals."""
    parts = list(word)
    while True:
        pairs = [(order.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in order]
        if not pairs:
            return parts
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("seed", range(12))
def test_words_of_any_model(seed):
    rng = random.Random(seed)
    pieces, order = ["a", "b", "c"], []
    while len(order) < 25:
        pair = rng.choice(pieces), rng.choice(pieces)
        if pair[0] + pair[1] not in pieces:
            order.append(pair)
            pieces.append(pair[0] + pair[1])
    model = merges.Merges({p: i for i, p in enumerate(pieces)}, order)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 14)))
        assert [pieces[i] for i in model.encode(word)] == merged(word, order)
    assert len(model.encode("ab" * 50_000)) <= 100_000
    with pytest.raises(ValueError):
        model.encode("abx")


def test_tables_of_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(1)
    odd = [chr(c) for c in (*range(1, 0x250), *range(0x300, 0x340), 0x1E9E, 0x2028, 0x3000, 0x4E2D, 0xAC00, 0x1100, 0x1161, 0x1F600)]
    texts = [None, "", " ", "Hello WORLD, it's<|endoftext|>me <|STARTOFTEXT|> <|startoftext|>", "x" * 300_000, "the same", "the same"]
    texts += ["".join(rng.choice(odd if i % 2 else "aeinst'., 1<|>") for _ in range(40)) for i in range(600)]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int").repartition(3)
    library = Tokenizer.from_file(path)
    rows = merges.decode(merges.encode(table, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert merges.decode(merges.encode(table.limit(0), path), path).count() == 0
