"""Alignment of two tokenizers against a plain count over whole texts, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from orchard.llm import alignment


def by_hand(texts: list[str | None], a_path: str, b_path: str) -> list[tuple]:
    """Encode whole texts with the libraries, cut them at common ends and count pairs of documents one by one."""
    known = alignment.Aligner(a_path, b_path)
    results, links_of = [], []
    for text in texts:
        a = known.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = known.b.encode(text) if text else []
        groups, links = [], Counter()
        joined = [spelt(np.array(ids, np.int64)) for ids, spelt in ((a, known.a_spelt), (b, known.b_spelt))]
        if joined != [(" " + (text or "")).encode()] * 2:
            a = b = []
        ends = []
        for ids, spelt in ((a, known.a_spelt), (b, known.b_spelt)):
            ends.append(np.cumsum(spelt.size[np.array(ids, np.int64)]).tolist())
        begin = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ([i for i, e in zip(ids, own) if begin < e <= end] for ids, own in ((a, ends[0]), (b, ends[1])))
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
            links.update((p, q) for p in x for q in y)
            begin = end
        results.append((len(a), len(b), len(groups), links.total(), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        links_of.append(links)
    count = Counter(pair for links in links_of for pair in links)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (*r, sum(n for p, n in links.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links.items()))
        for r, links in zip(results, links_of)
    ]


@pytest.mark.parametrize("most_links", [alignment.MOST_LINKS, 3_000])
def test_alignment_counts(spark, most_links):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rng = random.Random(4)
    odd = ["▁", "a ▁b", "<s> <|endoftext|> <0x41>", "  two  spaces \n\n  and\tlines \r\n ", "　x  y  z \u0085 a", "\x00 b\x1c c\x7f d", "é ü漢字 かな か な 𝄞 é ﬁ", " ", "  ", "\n", "x"]
    texts = [None, "", *odd, "over and over again", "over and over again", "ab" * 3_000, " ".join(["the same words"] * 900), " " * 1_000 + "." + "\n" * 500]
    texts += ["".join(rng.choice("aeinst'., 1<é\n　 ") for _ in range(60)) for _ in range(200)]
    texts += [" ".join(rng.choice(["the", "cat", "antidisestablishment", "Ünï", "1234567", "don't", "--"]) for _ in range(80)) for _ in range(100)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    rows, pairs = alignment.align(table, *paths, most_links=most_links)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows.collect()}
    want = by_hand(texts, *paths)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == want[i], text
    assert pairs.where("top").groupBy("a").count().count() == pairs.select("a").distinct().count()
    rows, pairs = alignment.align(table.limit(0), *paths)
    assert rows.count() == pairs.count() == 0


def test_bitmaps_return_their_documents():
    rng = random.Random(2)
    for docs in (1, 7, 64, 900):
        held = sorted({(rng.randrange(40), rng.randrange(docs)) for _ in range(1_500)} | {(41, 0)})
        cell, doc = map(np.array, zip(*held))
        found = alignment.bitmaps(cell, doc, 43, docs)
        assert sorted(zip(*(x.tolist() for x in alignment.documents_of(found, docs)))) == held
