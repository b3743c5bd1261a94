"""Document quality by attention-based multiple-instance learning.

A label says whether a document is good, not which passage makes it so.  Every
passage of a text is encoded from its bytes; gated attention weighs the
passages, and the weighted sum of their encodings is scored.  Encoder,
attention and score are fitted together, from document labels alone.

Fitting takes a bounded sample of labelled documents (``FIT_DOCUMENTS``) to the
Spark driver, scoring reads every whole text in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most; they are chosen by a hash of their id.
FIT_DOCUMENTS = 4000
PASSAGE_BYTES = 512
GRAMS = 256
_FILLED = 1024
#: Bytes encoded at once.
_AT_ONCE = 1 << 20

#: Byte classes: other, lower case, upper case, digit, space, line end, sentence marks, other marks, beyond ASCII.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127], _CLASS[128:] = 7, 8
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                      (b" \t", 4), (b"\r\n", 5), (b".,;:?'\"", 6)):
    _CLASS[list(_chars)] = _kind
CLASSES = 9
FEATURES = CLASSES + GRAMS + 2


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and each text's number of passages.

    A passage is a run of ``PASSAGE_BYTES`` bytes; a text has one at least.  Its
    features are shares of byte classes and of hashed byte triples, how many
    different triples it has, and its length.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    total = int(passages.sum())
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    of = np.repeat(np.cumsum(passages) - passages, sizes) + place // PASSAGE_BYTES
    length = np.bincount(of, minlength=total)
    scale = 1 / np.maximum(length, 1)[:, None]
    classes = np.bincount(of * CLASSES + _CLASS[data], minlength=total * CLASSES).reshape(total, CLASSES) * scale
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    triple = (padded[:-2] | padded[1:-1] << 8 | padded[2:] << 16) * np.uint32(2654435761) >> np.uint32(22)
    filled = np.bincount(of * _FILLED + triple, minlength=total * _FILLED).reshape(total, _FILLED)
    grams = filled.reshape(total, GRAMS, -1).sum(axis=2) * scale
    varied = (filled > 0).sum(axis=1, keepdims=True) * scale
    out = np.hstack([classes * 4, np.sqrt(grams) * 2, varied * 2, length[:, None] / PASSAGE_BYTES])
    return out.astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the score."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, hidden: int = 32, gates: int = 16, seed: int = 7) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "tanh": (hidden, gates),
                  "gate": (hidden, gates), "attend": (gates,), "score": (hidden,), "score_bias": (1,)}
        return cls({k: np.zeros(s) if "bias" in k else draw.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()})

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values; ``p`` is the documents' scores."""
        w, first = self.weights, np.cumsum(passages) - passages
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, first), passages))
        a /= np.repeat(np.add.reduceat(a, first), passages)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["score_bias"])}

    def gradients(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, v, first = self.weights, self.forward(x, passages), np.cumsum(passages) - passages
        h, t, g, a = v["h"], v["t"], v["g"], v["a"]
        d = (v["p"] - labels) / len(labels)
        dz = np.repeat(d, passages)[:, None] * w["score"]
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), passages))
        dt = de[:, None] * w["attend"] * g * (1 - t * t)
        dg = de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
                "attend": de @ (t * g), "score": d @ v["z"], "score_bias": d.sum(keepdims=True)}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts, 0 to 1; a null text counts as empty."""
        data = [(t or "").encode() for t in texts]
        part = np.cumsum([len(d) for d in data]) // _AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(data)]
        return np.concatenate([np.zeros(0)] + [
            self.forward(*passage_features(data[a:b]))["p"] for a, b in zip(cuts, cuts[1:])])


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 3e-3,
        decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """A model fitted to document labels 0 and 1 by Adam; without any, every score is one half."""
    model = AttentionModel.start(seed=seed)
    if not texts:
        model.weights["score"][:] = 0
        return model
    features = [passage_features([(t or "").encode()])[0] for t in texts]
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), batch):
            chosen, step = order[i:i + batch], step + 1
            x = np.vstack([features[j] for j in chosen])
            found = model.gradients(x, np.array([len(features[j]) for j in chosen]), labels[chosen])
            for k, grad in found.items():
                grad = grad + decay * model.weights[k]
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.001 * (grad * grad - square[k])
                model.weights[k] -= (rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** step))
                                     / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> AttentionModel:
    """A model of ``labels.quality``, learned from at most ``limit`` documents that are not held out.

    Repeated labels of a document count once; null labels and ids are left out.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality")
            .toPandas().drop_duplicates("doc_id").sort_values("doc_id"))
    return fit(list(rows["text"].array), (rows["quality"].to_numpy() > 0).astype(float))


def score_quality(docs: DataFrame, model: AttentionModel, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs``, and the ``carried`` columns.

    Only the text is read for a score.  Null and empty texts are one empty passage.
    Repeated rows stay.
    """
    columns = ["doc_id", *carried]
    kept = docs.select(*columns)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[columns].assign(score=model.scores(list(b["text"].array)))

    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes), "score double"])
    scored = docs.select(*dict.fromkeys([*columns, "text"])).mapInPandas(score, schema)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *carried)
