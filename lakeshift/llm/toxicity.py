"""A toxicity classifier of subword embeddings, fitted in numpy.

The bytes of a word, with white space at its ends, give overlapping n-grams. Each has an embedding by hash; a
window of words is the average of its n-grams, and a linear softmax turns the average into the chance of
toxicity. Embeddings and softmax are trained jointly, so an unseen spelling shares most of its vectors with
known ones. A document is as toxic as its worst window, which keeps a few insults in a long text visible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshift.llm.labelled import sample
from lakeshift.llm.wordhash import LOWER, SPACE, Piece, pieces, slices, windows

# Long n-grams tell the beginnings of words apart, which languages with long words need.
GRAMS = (3, 4, 5, 6, 7, 8)
BUCKET_BITS = 18
DIMENSIONS = 8
WINDOW_WORDS = 3
MIN_WORDS = 2
SAMPLE_PER_CLASS = 3000
SAMPLE_BYTES = 20_000
# Texts scored at a time; the arrays of their n-grams take some hundred times as much memory.
SCORED_BYTES = 1 << 18
EPOCHS = 8
MIN_STEPS = 240
BATCH_DOCS = 128
RATE = 2.0
TOXIC_WEIGHT = 4.0


def gram_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: places and buckets of the n-grams that lie in one word and the space around it."""
    low = np.where(SPACE[data], np.uint8(32), LOWER[data])
    gap = np.concatenate([[0], np.cumsum(low == 32)])
    total = np.zeros(len(low), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        total = total[: len(low) - n + 1] * np.uint32(0x01000193) + low[n - 1 :]
        if n in GRAMS and len(total):
            inner = gap[n - 1 : n - 1 + len(total)] == gap[1 : 1 + len(total)]
            places = np.flatnonzero(inner).astype(np.int32)
            yield places, ((total[places] ^ (total[places] >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


class Grams:
    """The n-grams of a piece of text and how the windows of its words average them.

    A word is the average of its n-grams, a window the average of its words. A word that repeats the one
    before it adds nothing but counts in the average, and so do MIN_WORDS at least; otherwise one odd word
    could fill a window.
    """

    def __init__(self, piece: Piece):
        first, last = windows(piece.rows, WINDOW_WORDS)
        self.rows, self.starts, self.ends = piece.rows[first], piece.starts[first] - 1, piece.ends[last]
        self.counts = np.maximum(last - first + 1, MIN_WORDS)
        length = piece.ends - piece.starts + 2  # with the white space at both ends
        hashes = piece.hashes()
        again = np.append(False, (np.diff(hashes) == 0) & (np.diff(piece.rows) == 0))[: len(hashes)]
        share = np.where(again, 0, 1 / sum(np.maximum(length - n + 1, 0) for n in GRAMS)).astype(np.float32)
        word = np.zeros(len(piece.data) + 1, np.int32)
        word[piece.starts - 1] = 1
        word = np.cumsum(word) - 1
        self.size, self.found = len(piece.data) + 1, []
        for places, buckets in gram_buckets(piece.data):
            self.found.append((places, buckets, share[word[places]]))

    def averages(self, table: np.ndarray) -> np.ndarray:
        value = np.zeros(self.size)
        for places, buckets, share in self.found:
            value[places + 1] += table[buckets] * share
        value = np.cumsum(value)
        return (value[self.ends] - value[self.starts]) / self.counts

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """The sum, per bucket, of what each window's error says about its n-grams."""
        at = np.zeros(self.size)
        at[self.starts] += errors / self.counts
        at[self.ends] -= errors / self.counts
        at = np.cumsum(at)
        return sum(np.bincount(buckets, at[places] * share, 1 << BUCKET_BITS) for places, buckets, share in self.found)


@dataclass
class ToxicityModel:
    """What scoring needs: each n-gram's pull towards toxic, and the bias."""

    pull: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance of toxicity per text; a text without words gets that of the bias alone."""
        worst = np.full(len(column), -np.inf)
        for piece in pieces(column):
            grams = Grams(piece)
            np.maximum.at(worst, grams.rows, grams.averages(self.pull))
        worst[np.isneginf(worst)] = 0
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))


def fit(texts: list[str], labels: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Train embeddings and softmax on whole texts; with one class only, scores are near its label."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.3, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2)
    squares = np.full(1 << BUCKET_BITS, 1e-8), np.full(softmax.shape, 1e-8), np.full(2, 1e-8)
    epochs = max(EPOCHS, MIN_STEPS * BATCH_DOCS // len(texts)) if texts else 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.split(order, range(BATCH_DOCS, len(order), BATCH_DOCS)):
            turn = softmax[:, 1] - softmax[:, 0]
            pull, change, shift = table @ turn, np.zeros(1 << BUCKET_BITS), 0.0
            for piece in pieces(pa.array([texts[i] for i in batch], pa.string())):
                grams = Grams(piece)
                rows, values = grams.rows, grams.averages(pull)
                toxic = labels[batch][rows] == 1
                errors = 1 / (1 + np.exp(-np.clip(values + bias[1] - bias[0], -30, 30))) - toxic
                best = np.full(len(batch), -np.inf)
                np.maximum.at(best, rows, values)
                # Some window of a toxic text is toxic; the worse one looks, the more of the lesson it takes.
                heat = np.exp(values - best[rows])
                errors *= np.where(toxic, TOXIC_WEIGHT * heat / np.bincount(rows, heat, len(batch))[rows], 1)
                shift += errors.sum()
                change += grams.spread(errors)
            steps = np.outer(change, turn), np.outer(table.T @ change, [-1, 1]), np.array([-shift, shift])
            squares[0][:] += change**2
            squares[1][:] += steps[1] ** 2
            squares[2][:] += steps[2] ** 2
            table -= (RATE * steps[0] / np.sqrt(squares[0])[:, None]).astype(np.float32)
            softmax -= (0.1 * RATE * steps[1] / np.sqrt(squares[1])).astype(np.float32)
            bias -= 0.1 * RATE * steps[2] / np.sqrt(squares[2])
    return ToxicityModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a sample of at most SAMPLE_PER_CLASS documents of each class (doc_id, text; doc_id, toxic)."""
    rows = sample(docs, labels, "toxic", SAMPLE_PER_CLASS, SAMPLE_BYTES).orderBy("doc_id").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("y").to_numpy())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every whole text; null and empty texts are scored by the bias."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", SCORED_BYTES)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
