"""A quality classifier by attention over passages, fitted in numpy.

A document is a bag of passages of PASSAGE_WORDS words. Each passage is encoded from what its bytes and words
look like, whatever the language; gated attention weighs the passages, and the weighted representation is
scored. Only documents carry labels, so the attention learns by itself which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshift.llm.labelled import sample
from lakeshift.llm.wordhash import Piece, pieces, slices, windows

PASSAGE_WORDS = 64
HIDDEN = 16
SAMPLE_PER_CLASS = 1500
SAMPLE_BYTES = 50_000
STEPS = 200
RATE = 0.02

# Kinds of bytes whose shares describe a passage; bytes of letters beyond ASCII belong to none.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!", b"$%&*#@+=~^", b"|/\\<>_{}[]`", b"\n")
_KIND = np.full(256, len(_KINDS), np.uint8)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number
FEATURES = len(_KINDS) + 5


def passage_features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row and features of each passage of a piece."""
    first, last = windows(piece.rows, PASSAGE_WORDS)
    if not len(first):
        return first, np.empty((0, FEATURES), np.float32)
    count = (last - first + 1).astype(np.float32)
    starts, ends = piece.starts[first], piece.ends[last]
    out = np.empty((len(first), FEATURES), np.float32)
    kinds = _KIND[piece.data]
    for k in range(len(_KINDS)):
        places = np.flatnonzero(kinds == k)
        out[:, k] = np.sqrt((np.searchsorted(places, ends) - np.searchsorted(places, starts)) / (ends - starts))
    lengths = np.add.reduceat(piece.ends - piece.starts, first)
    hashes = piece.hashes()
    again = np.append(0, np.diff(hashes) == 0)
    again[first] = 0
    owner = np.repeat(np.arange(len(first), dtype=np.uint64), (last - first + 1))
    distinct = np.unique((owner << np.uint64(44)) | (hashes >> np.uint64(20))) >> np.uint64(44)
    out[:, -5] = lengths / count / 10
    out[:, -4] = np.add.reduceat(again, first) / count
    out[:, -3] = np.bincount(distinct.astype(np.int64), minlength=len(first)) / count
    out[:, -2] = np.log(count) / 4
    out[:, -1] = 1
    return piece.rows[first], out


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and features of all passages; a text without words is one passage of zeros."""
    found = [passage_features(piece) for piece in pieces(column)]
    rows = np.concatenate([np.empty(0, np.int64), *(r for r, _ in found)])
    empty = np.setdiff1d(np.arange(len(column)), rows)
    features = np.concatenate([np.empty((0, FEATURES), np.float32), *(f for _, f in found), np.zeros((len(empty), FEATURES), np.float32)])
    rows = np.concatenate([rows, empty])
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order]


@dataclass
class QualityModel:
    """Encoder, gated attention and output of the network, by name."""

    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages sorted by row; every row has one at least."""
        w = self.weights
        firsts = np.flatnonzero(np.diff(rows, prepend=-1))
        bag = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(rows))))
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        weight = (view * gate) @ w["attend"]
        weight = np.exp(weight - np.maximum.reduceat(weight, firsts)[bag])
        weight /= np.add.reduceat(weight, firsts)[bag]
        z = np.add.reduceat(h * weight[:, None], firsts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))
        return {"firsts": firsts, "bag": bag, "h": h, "view": view, "gate": gate, "weight": weight, "z": z, "score": score}

    def gradients(self, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(rows, x)
        error = (f["score"] - y) / len(y)
        into_z = np.outer(error, w["out"])[f["bag"]]
        pull = (into_z * (f["h"] - f["z"][f["bag"]])).sum(axis=1) * f["weight"]
        into_view = np.outer(pull, w["attend"]) * f["gate"] * (1 - f["view"] ** 2)
        into_gate = np.outer(pull, w["attend"]) * f["view"] * f["gate"] * (1 - f["gate"])
        into_h = into_z * f["weight"][:, None] + into_view @ w["view"].T + into_gate @ w["gate"].T
        into_x = into_h * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ into_x, "shift": into_x.sum(axis=0), "view": f["h"].T @ into_view, "gate": f["h"].T @ into_gate,
            "attend": (f["view"] * f["gate"]).T @ pull, "out": f["z"].T @ error, "bias": error.sum(keepdims=True),
        }

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance of good quality per text."""
        return self.forward(*text_features(column))["score"] if len(column) else np.empty(0)


def fit(texts: list[str], labels: np.ndarray, seed: int = 4) -> QualityModel:
    """Train on whole texts by Adam; without texts the model is untrained and near 0.5."""
    rng, size = np.random.default_rng(seed), HIDDEN
    shapes = {"encode": (FEATURES, size), "shift": size, "view": (size, size), "gate": (size, size), "attend": size, "out": size, "bias": 1}
    model = QualityModel({name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()})
    if not texts:
        return model
    found = [text_features(pa.array(texts[i : i + 200], pa.string())) for i in range(0, len(texts), 200)]
    rows = np.concatenate([rows + 200 * k for k, (rows, _) in enumerate(found)])
    x = np.concatenate([features for _, features in found])
    mean, square = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for name, slope in model.gradients(rows, x, labels).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope**2 - square[name])
            scaled = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
            model.weights[name] -= RATE * mean[name] / (1 - 0.9**step) / scaled
    return model


def fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a sample of at most SAMPLE_PER_CLASS documents of each class (doc_id, text; doc_id, quality)."""
    rows = sample(docs, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_BYTES).orderBy("doc_id").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("y").to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text; null and empty texts are scored as one empty passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
