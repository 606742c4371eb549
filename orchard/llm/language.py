"""Language identification with averaged subword embeddings.

Runs of three and four bytes of the lower-cased text are hashed into a fixed
number of buckets, each with a small embedding; a text is the mean of its
embeddings, and a linear softmax over it gives the languages. Embeddings and
softmax are trained together by stochastic gradient descent in numpy on a
bounded sample. A held-back fifth of the sample sets the temperature of the
softmax, so that scores are probabilities, and the score below which a
prediction is rejected.

Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.labelled import per_batch
from orchard.llm.text import utf8

UNKNOWN = "und"
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(97, 123), *range(128, 256)]] = True


def subwords(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all subwords of some texts, and how many each text has. Other characters than letters act as one space."""
    data, offsets = utf8(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    data = np.where(_LETTERS[data], data, np.uint8(32))
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))
    # One space of a run is enough.
    some = np.ones(len(data), bool)
    some[1:] = (data[1:] != 32) | (data[:-1] != 32) | (doc[1:] != doc[:-1])
    data, doc = data[some].astype(np.uint32), doc[some]
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
    three = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16
    four = three | data[3:] << 24
    inside = doc[3:] == doc[:-3]
    at = doc[:-3][inside]
    mixed = [((x[inside] * np.uint32(m)) >> np.uint32(12)) % np.uint32(buckets) for x, m in ((three, 0x9E3779B1), (four, 0x85EBCA77))]
    return np.stack(mixed, 1).ravel().astype(np.int64), 2 * np.bincount(at, minlength=len(column))


def subwords_in_portions(column: pa.Array, buckets: int, at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``subwords``, a few texts at a time: bucket numbers are much smaller than what they are made from."""
    parts = []
    for i in range(0, len(column), at_once):
        grams, n = subwords(column[i : i + at_once], buckets)
        parts.append((grams.astype(np.int32), n))
    return np.concatenate([g for g, _ in parts]), np.concatenate([n for _, n in parts])


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The mean embedding through the softmax layer; as both are linear, each bucket's share is looked up ready-made."""
        table = self.embeddings @ self.softmax
        doc = np.repeat(np.arange(len(n)), n)
        sums = [np.bincount(doc, table[grams, k], minlength=len(n)) for k in range(table.shape[1])]
        return np.stack(sums, 1) / np.maximum(1, n)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        e = np.exp((logits - logits.max(1, keepdims=True)) / self.temperature)
        return e / e.sum(1, keepdims=True)


def fit(grams: np.ndarray, n: np.ndarray, y: np.ndarray, languages: list[str], buckets: int, width: int = 8, epochs: int = 6, rate: float = 0.5, wrong: float = 0.01) -> LanguageModel:
    """Train on four fifths of the texts; calibrate on the rest, so that at most ``wrong`` of accepted predictions there are wrong."""
    rng = np.random.default_rng(3)
    model = LanguageModel(languages, rng.normal(0, 0.1, (buckets, width)), rng.normal(0, 0.1, (width, len(languages))), np.zeros(len(languages)))
    at, order = np.cumsum(n) - n, rng.permutation(np.flatnonzero(n))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    texts = {d: np.unique(grams[at[d] : at[d] + n[d]], return_counts=True) for d in order}
    for epoch in range(epochs):
        for i in range(0, len(order), 16):
            some = order[i : i + 16]
            ids = np.concatenate([texts[d][0] for d in some])
            share = np.concatenate([texts[d][1] / n[d] for d in some])
            doc = np.repeat(np.arange(len(some)), [len(texts[d][0]) for d in some])
            mean = np.stack([np.bincount(doc, share * model.embeddings[ids, k], minlength=len(some)) for k in range(width)], 1)
            d = model.probabilities(mean @ model.softmax + model.bias)
            d[np.arange(len(some)), y[some]] -= 1
            step = rate * (1 - epoch / epochs)
            np.add.at(model.embeddings, ids, -step * share[:, None] * (d @ model.softmax.T)[doc] * 10)
            model.softmax -= step * mean.T @ d / len(some)
            model.bias -= step * d.mean(0) / 10
        rng.shuffle(order)
    if len(held):
        logits = np.concatenate([model.logits(grams[at[d] : at[d] + n[d]], n[d : d + 1]) for d in held])
        losses = {}
        for t in np.geomspace(0.05, 5, 30):
            model.temperature = t
            losses[t] = -np.log(model.probabilities(logits)[np.arange(len(held)), y[held]] + 1e-12).mean()
        model.temperature = min(losses, key=losses.get)
        p = model.probabilities(logits)
        right, score = p.argmax(1) == y[held], p.max(1)
        down = np.argsort(-score)
        fine = np.flatnonzero(np.cumsum(~right[down]) <= wrong * np.arange(1, len(down) + 1))
        model.least_score = float(score[down][fine[-1]]) if len(fine) else 1.0
    return model


def train(docs: DataFrame, per_language: int = 750, buckets: int = 1 << 15) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, those of lowest id hash.

    Only ids whose hash lies in the share that holds twice as many are ranked,
    so a common language does not pass through one task. The shares are one row
    per language, as many as the softmax has columns. Without any document of a
    known language, as in an empty table, all texts will be of unknown language.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    share = known.groupBy("lang").agg((F.lit(2.0 * per_language + 100) / F.count("*")).alias("share"))
    low = known.join(F.broadcast(share), "lang").where((F.xxhash64("doc_id") / 2.0**64 + 0.5) < F.col("share"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = low.select("doc_id", turn.alias("turn")).where(F.col("turn") <= per_language).select("doc_id").distinct()
    rows = docs.where("lang IS NOT NULL").select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "lang", "text").toPandas()
    if rows.empty:
        return LanguageModel([UNKNOWN], np.zeros((buckets, 1)), np.zeros((1, 1)), np.zeros(1))
    languages = sorted(rows["lang"].unique())
    grams, n = subwords_in_portions(pa.array(rows.pop("text")), buckets)
    return fit(grams, n, rows["lang"].map(languages.index).to_numpy(), languages, buckets)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` per row; ``accepted`` is false below the calibrated score."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    buckets = len(model.embeddings)

    def score(batch: pa.RecordBatch) -> dict:
        text = pc.fill_null(batch.column("text"), "")
        p = model.probabilities(model.logits(*subwords(text, buckets)))
        letters = np.asarray(pc.match_substring_regex(text, r"\p{L}")) & (model.languages != [UNKNOWN])
        best = np.where(letters, p.argmax(1), len(model.languages))
        top = np.where(letters, p.max(1), 0.0)
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": top, "accepted": letters & (top >= model.least_score)}

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch("text", score), "doc_id long, lang_pred string, score double, accepted boolean")
