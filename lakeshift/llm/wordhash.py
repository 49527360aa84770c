"""Vectorised work on the words of whole columns of text.

Texts arrive as Arrow columns. Words are maximal runs of bytes other than the ASCII white space
``[\\x20\\x09-\\x0D]``, with A-Z lower-cased; other letters stay as they are. A word's hash is a
polynomial over its bytes modulo 2**64, taken from one running sum over the buffer, so no Python
object is made per word. Buffers are worked through in pieces that end at white space, which keeps
the temporary arrays small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * PIECE_BYTES, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold at most ``most`` bytes, or one text alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, row = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


@dataclass
class Piece:
    """Some words of a column: bytes with white space at both ends, and each word's limits and row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((LOWER[self.data].astype(np.uint64) + np.uint64(1)) * _power(_UP, len(self.data)), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * _power(_DOWN, len(self.data))[self.starts])


def _power(table: np.ndarray, count: int) -> np.ndarray:
    """A table of powers that is long enough even for a word longer than a piece."""
    while len(table) < count:
        table = np.concatenate([table, table * table[-1] * table[1]])
    return table[:count]


def pieces(column: pa.Array) -> Iterator[Piece]:
    """The words of a column in order; a null text has none. Pieces depend on no text but their own
    where a text exceeds PIECE_BYTES and comes alone, as ``slices`` gives it."""
    texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    limits = np.cumsum([1, *(len(text) + 1 for text in texts)])
    begin, last = 0, len(data) - 1
    while begin < last:
        end = min(begin + PIECE_BYTES, last)
        while not SPACE[data[end]]:
            ahead = np.flatnonzero(SPACE[data[end : end + 4096]])
            end += int(ahead[0]) if len(ahead) else 4096
        part = data[begin : end + 1]
        turn = np.flatnonzero(np.diff(SPACE[part]))
        starts, ends = turn[::2] + 1, turn[1::2] + 1
        yield Piece(part, starts, ends, np.searchsorted(limits, starts + begin, side="right") - 1)
        begin = end


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and each text's limits in them."""
    found = [(piece.hashes(), piece.rows) for piece in pieces(column)]
    hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in found)])
    rows = np.concatenate([np.empty(0, np.int64), *(r for _, r in found)])
    return hashes, np.searchsorted(rows, np.arange(len(column) + 1))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of one text's words; a shorter text is one shingle, an empty one none."""
    width = min(SHINGLE_WORDS, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k : k + count]
    return np.unique(mix(total))


def windows(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of ``width`` words; runs start anew with each text."""
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    since = np.arange(len(rows)) - np.repeat(firsts, np.diff(np.append(firsts, len(rows))))
    starts = np.flatnonzero(since % width == 0)
    return starts, np.append(starts[1:], len(rows))[: len(starts)] - 1
