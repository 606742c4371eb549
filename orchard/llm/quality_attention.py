"""A quality classifier that weighs the passages of a document.

Labels exist per document, but what makes a text poor often fills only part
of it. This is attention-based multiple-instance learning: each passage of
64 words is encoded, a gated attention network learns from document labels
how much each passage counts, and the weighted mean of the encodings is
scored. All passages of a text are read.

A passage is described by how often each class of character (lower case,
upper case, digit, space, several kinds of punctuation, non-ASCII) follows
each other one, and by how many of its words repeat. No ids, sources or
languages are inputs. Null and empty texts are one passage without features
and get the score that the model gives to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.labelled import per_batch
from orchard.llm.text import find_words, hash_spans, portions, utf8

PASSAGE_WORDS = 64
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:'\"-()", "!?", "#*$%&", "|<>", "/@_=+~^\\[]{}`"]
_CLASS = np.full(256, len(CLASSES), np.int64)  # control characters and non-ASCII bytes
for _k, _chars in enumerate(CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _k
N_CLASSES = len(CLASSES) + 1
WIDTH = N_CLASSES**2 + 2


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and how many passages each text has (one at least)."""
    data, offsets = utf8(column)
    words = find_words(data, offsets)
    n_words = np.bincount(words.doc, minlength=len(column))
    n = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    within = np.arange(len(words.doc)) - (np.cumsum(n_words) - n_words)[words.doc]
    passage = first[words.doc] + within // PASSAGE_WORDS
    out = np.zeros((int(n.sum()), WIDTH), np.float32)
    if len(words.doc):
        # Bytes belong to the passage of the last word that began before them, in the same text.
        of_byte = np.repeat(np.append(0, passage), np.diff(np.concatenate([[0], words.start, [len(data)]])))
        text = np.repeat(np.arange(len(column)), np.diff(offsets))
        of_byte = np.maximum(of_byte, first[text])
        kind, same = _CLASS[data], text[1:] == text[:-1]
        pair = (of_byte[1:] * N_CLASSES**2 + kind[:-1] * N_CLASSES + kind[1:])[same]
        pairs = np.bincount(pair, minlength=len(out) * N_CLASSES**2).reshape(len(out), -1)
        out[:, :-2] = np.sqrt(pairs / np.maximum(1, pairs.sum(1, keepdims=True)))
        h = hash_spans(data, words.start, words.end)
        size = np.maximum(1, np.bincount(passage, minlength=len(out)))
        again = (h[1:] == h[:-1]) & (passage[1:] == passage[:-1])
        out[:, -2] = np.bincount(passage[1:][again], minlength=len(out)) / size
        order = np.lexsort((h, passage))
        twin = (h[order][1:] == h[order][:-1]) & (passage[order][1:] == passage[order][:-1])
        out[:, -1] = np.bincount(passage[order][1:][twin], minlength=len(out)) / size
    return out, n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: ``encode`` of a passage, ``turn`` and ``gate`` of its attention, ``attend`` and ``judge`` vectors."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        w, at = self.weights, np.cumsum(n) - n
        bag = np.repeat(np.arange(len(n)), n)
        h = np.tanh(x @ w["encode"] + w["shift"])
        turn, gate = np.tanh(h @ w["turn"]), _sigmoid(h @ w["gate"])
        s = (turn * gate) @ w["attend"]
        e = np.exp(s - np.maximum.reduceat(s, at)[bag])
        a = e / np.add.reduceat(e, at)[bag]
        z = np.add.reduceat(a[:, None] * h, at)
        return {"h": h, "turn": turn, "gate": gate, "a": a, "z": z, "p": _sigmoid(z @ w["judge"] + w["bias"]), "bag": bag, "at": at}

    def score(self, x: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.forward((x - self.mean) / self.scale, n)["p"]

    def gradients(self, x: np.ndarray, n: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss over standardised passages ``x``."""
        w, f = self.weights, self.forward(x, n)
        d = (f["p"] - y) * weight / weight.sum()
        dz = d[:, None] * w["judge"]
        da = (f["h"] * dz[f["bag"]]).sum(1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, f["at"])[f["bag"]])
        mixed = ds[:, None] * w["attend"]
        dturn, dgate = mixed * f["gate"] * (1 - f["turn"] ** 2), mixed * f["turn"] * f["gate"] * (1 - f["gate"])
        dh = (f["a"][:, None] * dz[f["bag"]] + dturn @ w["turn"].T + dgate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ dh, "shift": dh.sum(0), "turn": f["h"].T @ dturn, "gate": f["h"].T @ dgate,
            "attend": (f["turn"] * f["gate"]).T @ ds, "judge": f["z"].T @ d, "bias": d.sum(keepdims=True),
        }


def fit(x: np.ndarray, n: np.ndarray, y: np.ndarray, hidden: int = 16, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> AttentionModel:
    """Train with Adam. Both labels weigh the same in total; one label alone gives a constant model."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 0.01
    size = {"encode": (x.shape[1], hidden), "shift": hidden, "turn": (hidden, hidden), "gate": (hidden, hidden), "attend": hidden, "judge": hidden, "bias": 1}
    model = AttentionModel(mean, scale, {k: rng.normal(0, 0.1, s) for k, s in size.items()})
    x, at = (x - mean) / scale, np.cumsum(n) - n
    share = np.array([max(1, (y == 0).sum()), max(1, (y == 1).sum())])
    weight = 1 / share[y.astype(int)]
    first, second = ({k: np.zeros(s) for k, s in size.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(n))
        for i in range(0, len(order), batch):
            some = order[i : i + batch]
            rows = np.concatenate([np.arange(at[d], at[d] + n[d]) for d in some])
            step += 1
            for k, g in model.gradients(x[rows], n[some], y[some], weight[some]).items():
                g = g + 1e-4 * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on labelled documents: ``labels`` is a bounded sample with ``doc_id, label``.

    Without documents of both labels, as in an empty table, every text will score 0.5.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        x, n = passages(batch.column("text"))
        ends = np.cumsum(n)
        return {"label": batch.column("label"), "x": [x[b - a : b].astype(np.float16).tobytes() for a, b in zip(n, ends)]}

    some = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select(F.col("label").cast("int").alias("label"), "text")
    rows = some.mapInArrow(per_batch("text", encode), "label int, x binary").toPandas()
    if rows["label"].nunique() < 2:
        model = fit(np.zeros((1, WIDTH)), np.ones(1, int), np.zeros(1), epochs=0)
        return AttentionModel(model.mean, model.scale, {k: np.zeros_like(w) for k, w in model.weights.items()})
    rows = rows.sort_values(["x", "label"])  # the order in which tasks end must not matter
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, WIDTH).astype(np.float64)
    return fit(x, rows["x"].map(len).to_numpy() // (2 * WIDTH), rows["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` for every row; 1 is most like documents labelled 1."""
    score = lambda batch: {"doc_id": batch.column("doc_id"), "score": model.score(*passages(batch.column("text")))}
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch("text", score), "doc_id long, score double")


def kept_documents(docs: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    def keep(batches):
        for batch in portions(batches, "text"):
            yield batch.filter(pa.array(model.score(*passages(batch.column("text"))) >= least))

    return docs.mapInArrow(keep, docs.schema)
