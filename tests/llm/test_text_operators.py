"""Text operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import math
import os
import pickle
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orchard.llm import archives, bloom_lm, hnsw, language, main_text, packing, pieces, quality_attention, quality_rules, queries, simhash
from orchard.llm.components import connected_components
from orchard.llm.labelled import sample_labels

ROWS = "doc_id long, text string, lang string, kept boolean, n_words string, print string"
SOLID = r"[^\x20\x09-\x0D]+"
NAMES = "ant bee cat dog elk fox gnu hen ibis jay kiwi lark mole newt owl pig quail rat seal toad".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(NAMES) + rng.choice(["", "", "s", "ish"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, poor ones full of symbols, and odd rows: null, empty, blank, repeated, long; other columns have clashing names."""
    rng = random.Random(5)
    texts = [sentence(rng, 60 + i % 40) for i in range(60)]
    poor = [" ".join(w + rng.choice(["***", "&&&", "$$$"]) for w in sentence(rng, 70).split()) for _ in range(40)]
    odd = [None, "", " \n\t ", "x", "é ü 漢字", texts[0], texts[0] + " end", sentence(rng, 9000), "line one\nline one\n\nline two"]
    rows = [(i, t, "aa", None, "x", "y") for i, t in enumerate(texts + poor + odd)]
    return spark.createDataFrame([*rows, (None, "no id here", None, True, None, None), rows[0]], ROWS).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i < 60)) for i in range(100)] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], ROWS)


def words(text: str | None) -> list[str]:
    return re.findall(SOLID, text or "")


def test_rules_count_and_reject(docs, labels, none):
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels), min_rows=5)
    got = quality_rules.judge(docs, rules).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got.itertuples():
        text = texts[None if r.doc_id != r.doc_id else r.doc_id]
        w = words(text)
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i, k in enumerate(zip(w, w[1:], w[2:])):
            if seen[k] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        if r.doc_id < 100:
            assert r.kept == (r.doc_id < 60)
    kept = quality_rules.kept_documents(docs, rules)
    assert kept.columns == docs.columns and kept.count() == got.kept.sum()
    assert quality_rules.judge(none, rules).count() == 0
    assert quality_rules.learn_rules(quality_rules.labelled_statistics(none, labels)) == []


def test_rules_learn_from_all_labels_of_a_medium_table(spark):
    table = spark.range(9_000).selectExpr("id AS doc_id", "concat_ws(' ', sequence(id, id + 60)) AS text", "cast(id % 2 AS int) AS quality")
    assert quality_rules.labelled_statistics(table, table.select("doc_id", "quality")).count() == 9_000


def test_rules_find_rare_kinds_after_a_vague_one(spark):
    """One in a hundred rows is bad and differs in one feature only; a larger kind cannot be told from good rows."""
    rng = random.Random(9)
    rows = []
    for i in range(6_000):
        rare, vague = i % 100 == 0, i % 10 == 1
        upper, length = rng.uniform(0.4, 0.6) if rare else rng.uniform(0, 0.3), rng.uniform(8, 9) if vague else rng.uniform(3, 6)
        rows.append((0.0, 0.0, 0.0, upper, length, int(rare or (vague and rng.random() < 0.5)), rng.random() < 0.33))
    stats = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in quality_rules.FEATURES) + ", bad int, prune boolean")
    rules = quality_rules.learn_rules(stats)
    found = stats.where(reduce(or_, map(quality_rules.covers, rules))) if rules else stats.limit(0)
    assert found.where("upper_share > 0.35").count() >= 55 and found.where("bad = 0").count() <= 3


def test_attention_tells_poor_from_plain(docs, labels, none):
    model = quality_attention.train(docs, sample_labels(labels.where("doc_id % 3 != 1"), "quality", 500))
    got = quality_attention.score_documents(docs, model).toPandas()
    held = got[(got.doc_id < 100) & (got.doc_id % 3 == 1)]
    assert ((held.score >= 0.5) == (held.doc_id < 60)).all() and got.score.between(0, 1).all()
    assert quality_attention.kept_documents(docs, model).count() == (got.score >= 0.5).sum()
    assert quality_attention.score_documents(none, model).count() == 0
    for some in (docs, none):
        constant = quality_attention.train(some, sample_labels(labels.where("quality = 1"), "quality", 500))
        assert {r.score for r in quality_attention.score_documents(docs, constant).collect()} == {0.5}


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, n, y = rng.normal(size=(9, 5)), np.array([2, 1, 6]), np.array([1.0, 0.0, 1.0])
    model = quality_attention.fit(x, n, y, hidden=3, epochs=0)
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := model.forward(x, n)["p"], 1 - p)))
    for name, found in model.gradients(x, n, y, np.ones(3)).items():
        w = model.weights[name]
        at = tuple(0 for _ in w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(found[at], abs=1e-6)
        w[at] += 1e-5


def test_language(spark, none):
    rng, rows = random.Random(2), []
    ends = {"aa": ["ung", "keit", "lich"], "bb": ["mente", "ción", "ado"]}
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join(rng.choice("bdfgk") + rng.choice("aeiou") + rng.choice(ends[lang]) for _ in range(12)), lang if i < 80 else None))
    rows += [(200, None, "aa"), (201, " 12 !?", None), (202, "", None), (None, "Bamente", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(table, language.train(table)).toPandas()
    assert len(got) == len(rows)
    unseen = got[(got.doc_id >= 80) & (got.doc_id < 120)]
    assert (unseen.lang_pred == np.where(unseen.doc_id % 2, "aa", "bb")).all()
    assert (got[got.doc_id >= 200].lang_pred == "und").all() and (got[got.doc_id >= 200].score == 0).all()
    unlearned = language.identify(table, language.train(none)).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in unlearned} == {("und", 0.0, False)} and len(unlearned) == len(rows)


def fingerprint(text: str | None) -> int:
    w = words((text or "").translate({i: i + 32 for i in range(65, 91)}))
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), seed=42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def test_simhash_links(docs, none):
    got = simhash.near_duplicates(docs).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {k: fingerprint(t) for k, t in texts.items()}
    for r in got.itertuples():
        assert int(r.print) % (1 << 64) == prints[None if r.doc_id != r.doc_id else r.doc_id]
    label = {k: k for k in prints if k is not None}
    for _ in label:
        label = {a: min(label[b] for b in label if (prints[a] ^ prints[b]).bit_count() <= 2) for a in label}
    assert {int(r.doc_id): r.component_id for r in got.itertuples() if r.doc_id == r.doc_id} == label
    one = simhash.one_of_each(docs)
    assert one.columns == docs.columns
    assert sorted(r.doc_id for r in one.collect() if r.doc_id is not None) == sorted(set(label.values()))
    assert simhash.near_duplicates(none).count() == 0 and simhash.one_of_each(none).count() == 0


def test_fingerprint_groups_are_divided_without_losing_links(spark):
    rng = random.Random(3)
    start = rng.getrandbits(64)
    prints = {start} | {start ^ 1 << a ^ 1 << b for a in range(0, 64, 5) for b in range(1, 64, 7)} | {rng.getrandbits(64) for _ in range(200)}
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    whole, divided = (connected_components(simhash.link_fingerprints(table, max_group=m)).collect() for m in (50_000, 20))
    assert sorted(whole) == sorted(divided) and len({r.component for r in whole}) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x[:120] = x[0] + rng.normal(0, 0.05, (120, 16))
    x[200:210] = x[200]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, 2.0]), (1004, [None] * 16), (None, [1.0] * 16), (1005, [])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd, (5, x[5].tolist())], "vec_id long, embedding array<float>")
    got = hnsw.near_duplicates(table, block_rows=150).toPandas()
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(got) == 400 + len(odd) + 1
    for r in got.itertuples():
        if r.vec_id < 400:
            i = int(r.vec_id)
            assert r.n_links == near[i].sum() - 1 and r.component_id == np.flatnonzero(near[i])[0]
        else:
            assert r.n_links == 0
    assert hnsw.near_duplicates(table.where("vec_id > 5000")).count() == 0


@pytest.mark.parametrize("few_rows", [100, 2])
def test_vectors_link_within_their_length(spark, few_rows):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(60)] + [(i, rng.normal(size=9).tolist()) for i in range(60, 70)]
    rows += [(100 + i, rows[i][1]) for i in (3, 61, 62)] + [(200, rows[61][1]), (201, [1.0, 2.0]), (202, [2.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in hnsw.near_duplicates(table, few_rows=few_rows).collect()}
    want = {3: (1, 3), 103: (1, 3), 61: (2, 61), 161: (2, 61), 200: (2, 61), 62: (1, 62), 162: (1, 62), 201: (1, 201), 202: (1, 201)}
    assert got == {i: want.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("block_rows", [7, 40, 1_000])
def test_links_count_at_both_ends(spark, block_rows):
    """A chain, one dense group and many pairs, in components larger and smaller than a block."""
    rng = np.random.default_rng(9)
    angle = np.arange(50) * 0.2
    x = np.concatenate([np.pad(np.stack([np.cos(angle), np.sin(angle)], 1), ((0, 0), (0, 14))), rng.normal(size=(1, 16)) + rng.normal(0, 0.1, (60, 16)), np.repeat(rng.normal(size=(30, 16)), 2, 0)])
    near = linked = hnsw._unit(x) @ hnsw._unit(x).T >= 0.9
    for _ in range(8):
        linked = linked @ linked
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    groups = spark.createDataFrame([(i, int(row.argmax())) for i, row in enumerate(linked)], "vec_id long, component long")
    got = dict(hnsw.component_links(hnsw.usable(rows), groups, 0.9, block_rows).collect())
    assert got == {i: n - 1 for i, n in enumerate(near.sum(1).tolist())}


def test_recall_audit_sees_small_groups_and_rare_links(spark):
    """One large group does not hide lost pairs, and a table almost without links still gives vectors to look up."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6_060, 32)).astype(np.float32)
    x[:50] = x[0] + rng.normal(0, 0.02, (50, 32))
    x[51:60:2] = x[50:60:2]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    probes = hnsw.draw_probes(rows, len(x), 0.9, 400)
    assert sorted(zip(probes.ids, probes.links)) == [*((i, 49) for i in range(50)), *((i, 1) for i in range(50, 60))]
    filled = hnsw.draw_probes(rows.where("vec_id >= 60"), 6_000, 0.9, 100, at_once=1_000, most=1_000)
    assert len(filled.ids) == 100 and filled.made.all() and (filled.links > 0).mean() > 0.95

    graph = hnsw.Graph(np.arange(60), x[:60])
    index = lambda: spark.createDataFrame([(0, pickle.dumps(graph))], "shard int, graph binary")
    assert hnsw.recall(index(), probes, 0.9, 64) == 1
    # The pairs are cut off: 10 of 2,460 links.
    graph.start, graph.layers = 0, graph.layers[:1]
    graph.layers[0][graph.layers[0] >= 50] = -1
    assert hnsw.recall(index(), probes, 0.9, 64) < 0.5
    assert hnsw.recall(index(), probes, 0.9, None) == 1


def test_model_scores(docs, none):
    got = {r.doc_id: r for r in bloom_lm.score(docs, bloom_lm.train(docs)).collect()}
    rows = docs.collect()
    tokens = lambda t: [*words((t or "").lower()), "\n"]
    count = Counter(w for r in rows for w in tokens(r.text))
    total = sum(count.values()) + len(count) + 1
    for r in rows:
        own = got[r.doc_id]
        assert own.base_score == pytest.approx(sum(math.log10((count[w] + 1) / total) for w in tokens(r.text)))
        assert own.n_tokens == own.n_known == len(tokens(r.text)) and own.score < 0
    apart = bloom_lm.train(docs, shard_bytes=2_000)
    assert len(apart.bounds) > 3
    for r in bloom_lm.score(docs, apart).collect():
        assert r.score == pytest.approx(got[r.doc_id].score)
    assert bloom_lm.score(none, apart).count() == 0
    assert all(math.isfinite(r.score) for r in bloom_lm.score(docs, bloom_lm.train(none)).collect())


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("limits", [{}, {"max_segments": 3}, {"cut": False}, {"length": 64, "max_loss": 40, "prompt": "lang"}])
def test_packing(spark, docs, none, limits):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    extra = spark.createDataFrame([(900, "It's <|endoftext|> 'TIS x*** a1b2 é", "bb", None, None, None)], ROWS)
    table = docs.dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL").union(extra).coalesce(2)
    got = packing.pack(table, path, 2, **limits).toPandas()
    library = Tokenizer.from_file(path)
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids
    for r in table.collect():
        own = got[got.doc_id == r.doc_id].sort_values("start")
        want = [*(ids(r.lang) if "prompt" in limits else []), *ids(r.text), 2]
        assert np.frombuffer(b"".join(own.ids), np.uint32).tolist() == want
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(want)).all()
    length = limits.get("length", 4096)
    for _, own in got.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= length
        assert len(own) <= limits.get("max_segments", 1024) and own.loss_tokens.sum() <= limits.get("max_loss", length)
    assert packing.pack(none, path, 2).count() == 0


def test_pieces_match_all_segmentations(docs, none):
    path = tokenizer("piece_bpe_32k.model")
    known = pieces.Pieces(path)

    def every(text: str, at: int = 0) -> list[pieces.Path]:
        if at == len(text):
            return [(0.0, ())]
        steps = [(known.scores[text[at:j]][0], (known.scores[text[at:j]][1],), j) for j in range(at + 1, len(text) + 1) if text[at:j] in known.scores]
        if text[at] not in known.scores:
            own = tuple(known.byte_ids[b] for b in text[at].encode())
            steps.append((pieces.BYTE_SCORE * len(own), own, at + 1))
        return [(s + rest, i + ids) for s, i, j in steps for rest, ids in every(text, j)]

    rng = random.Random(1)
    texts = ["".join(rng.choice("ab e.,\n thé*𝄞") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    for text, found in zip(texts, known.encode(pa.array(texts), 4)):
        want = sorted((s for s, _ in every((" " + text).replace(" ", pieces.SPACE))), reverse=True)[:4]
        assert [s for s, _ in found] == pytest.approx(want) and len({tuple(i) for _, i in found}) == len(found)
    rows = pieces.decode(pieces.encode(docs, path, n=2), path).join(docs.dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect()
    assert rows and all(r.decodes and r.decoded == (r.text or "") and r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
    assert pieces.encode(none, path).count() == 0


def test_segmentations_hold_their_pieces(spark, docs, scratch_dir):
    path = tokenizer("piece_bpe_32k.model")
    table = docs.where("doc_id < 5 OR doc_id >= 100").dropDuplicates(["doc_id"])
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    rows = pieces.decode(queries.document_pieces(spark, scratch_dir), path).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.decoded == texts[r.doc_id] and len(r.ids) == 4 * r.n_pieces for r in rows)
    assert len({(r.doc_id, bytes(r.ids)) for r in rows}) == len(rows) > 2 * len(texts)


def test_main_text(spark):
    page = lambda body: f"<html><head><title>t t t</title><style>p{{}}</style></head><body><nav><ul><li><a href='/a>b'>menu entry here</a></li></ul></nav>{body}<footer>&copy; all rights of this page</footer></body></html>"
    article = "<article><h1>Head  line</h1><p><b>One &amp; two<br>three.<p>Fo<i>ur</i>.</p><div class='share'>tell all your friends</div></article>"
    ad = "<div class=\"ad\">buy this now and then buy much more of it again and again</div>"
    rows = [(i, f"u{i}", page(ad + article)) for i in range(20)]
    rows += [(20, "u", None), (21, "u", ""), (22, None, page(ad + article.replace("article", "div"))), (23, "u", "<p>no end &lt;"), (None, "u", "<!-- open"), (24, "u", "<script>var a = 1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages, main_text.learn_scores(pages)).collect()}
    want = "Head line\nOne & two three.\nFour."
    assert all(got[i] == want for i in [*range(20), 22])
    assert (got[20], got[21], got[23], got[None], got[24]) == ("", "", "no end <", "", "")
    assert main_text.extract(pages.limit(0), {}).count() == 0


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A small archive made up for the test."""
    block = f"{version} 0 test\nnames\n".encode()
    middle = b"" if version == 1 else b" 200 - - 0 a.arc"
    out = b"filedesc://a.arc 0.0.0.0 20200102030405 text/plain" + middle + b" %d\n" % len(block) + block + b"\n"
    for url, body in records:
        out += url.encode() + b" 192.0.2.1 20200102030405 text/html" + middle + b" %d\n" % len(body) + body + b"\n"
    return out


def test_archives(spark, scratch_dir):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    bodies = {"http://a/1": http + b"same", "http://a/2": http + "é\n\r\n\r\nWARC/1.1".encode(), "http://a/3": b"", "http://a/4": http + b"same", "http://a/5": http + b"\xff\x00"}
    half = list(bodies.items())
    os.makedirs(f"{scratch_dir}/arc")
    for version, some in ((1, half[:2]), (2, half[2:])):
        with open(f"{scratch_dir}/arc/{version}.arc", "wb") as f:
            f.write(arc(version, some))
    records = archives.read_arc(spark, f"{scratch_dir}/arc")
    assert records.select("record_id").distinct().count() == len(bodies)
    archives.write_warc(records, f"{scratch_dir}/warc", order=records["uri"])
    got = {r.uri: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert set(got) == set(bodies)
    for uri, body in bodies.items():
        payload = body.removeprefix(http)
        assert got[uri].payload_length == len(payload) and got[uri].payload_digest == archives.digest(payload)
        assert got[uri].date == "2020-01-02T03:04:05Z"
        if uri == "http://a/4":
            assert got[uri].type == "revisit" and got[uri].refers_to == got["http://a/1"].record_id
        else:
            assert bytes(got[uri].payload) == payload and got[uri].type == ("response" if body else "resource")
    with pytest.raises(ValueError):
        list(archives.parse_arc(arc(1, half)[:-9]))


def test_copies_of_an_archived_page(spark, scratch_dir):
    """Two equal records and a third page with their payload: one response, two revisits."""
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    os.makedirs(f"{scratch_dir}/arc")
    with open(f"{scratch_dir}/arc/1.arc", "wb") as f:
        f.write(arc(1, [("http://a/1", http + b"same"), ("http://a/1", http + b"same"), ("http://a/2", http + b"same")]))
    records = archives.read_arc(spark, f"{scratch_dir}/arc")
    archives.write_warc(records, f"{scratch_dir}/warc", order=records["uri"])
    got = archives.read_warc(spark, f"{scratch_dir}/warc").collect()
    first = [r for r in got if r.type == "response"]
    assert len(got) == 3 and [r.uri for r in first] == ["http://a/1"]
    assert {r.refers_to for r in got if r.type == "revisit"} == {first[0].record_id}


def test_no_false_repeats_when_hashes_are_short(spark, monkeypatch):
    """With all hashes equal, only the words themselves can tell windows apart."""
    from pyspark.sql import functions as F

    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *words: F.lit(1).cast("long"))
    table = spark.createDataFrame([("a b c d e f g h",), ("a b c d a b c",)], "text string")
    assert [r.n_repeat_words for r in quality_rules.text_statistics(table).collect()][0] == 0


def test_graphs_stay_small_when_sent_and_searched():
    """A graph is sent as little more than its vectors, and a group in which all link is followed in portions."""
    rng = np.random.default_rng(7)
    x = (rng.normal(size=64) + rng.normal(0, 0.02, (3_000, 64))).astype(np.float32)
    sent = pickle.dumps(hnsw.Graph(np.arange(len(x)), x))
    assert len(sent) < 1.8 * x.nbytes
    graph = pickle.loads(sent)
    tracemalloc.start()
    found = sum(len(q) for q, _ in graph.pairs(x[:400], 0.9, 32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0.995 * 400 * len(x) and peak < 120e6


def test_subwords_of_many_texts_take_little_memory():
    texts = pa.array([sentence(random.Random(i), 400) for i in range(600)] + [None, "", "ab"])
    whole = language.subwords(texts, 1 << 15)
    tracemalloc.start()
    grams, n = language.subwords_in_portions(texts, 1 << 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (grams == whole[0]).all() and (n == whole[1]).all()
    assert peak < 1.5 * whole[0].nbytes
