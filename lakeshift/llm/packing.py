"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie; only documents longer than a sequence are cut. Pieces are dealt
out evenly over tasks of bounded size, and each task fills its own sequences: best fit, longest piece
first, then a local search among the sequences that are not full. It moves a piece, or exchanges one for
one or two for one, whenever that raises the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored
from lakeshift.llm.wordhash import slices
from lakeshift.llm.wordtokens import word_tokens

CAPACITY = 4096
END_OF_TEXT = 1
TASK_TOKENS = 1 << 24
PIECE = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document, with id 1 at its end, in pieces of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text`` (null: empty) and a vocabulary file that every executor can open.
    Returns doc_id, piece, start, length and ids, the ids as little-endian unsigned 32-bit integers.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                ids = words.ids(text or b"") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(own) // 4, own))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


class Bins:
    """Bins of one capacity, found by their free room."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.sizes = np.array(lengths, np.int64)
        self.where = np.zeros(len(lengths), np.int64)  # each item's bin
        self.room = np.zeros(len(lengths), np.int64)  # the same as free, to look up many bins at once
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0  # bit r is set while some bin has room r

    def _file(self, b: int, room: int) -> None:
        self.free[b] = self.room[b] = room
        self.by_room[room].add(b)
        self.rooms |= 1 << room

    def _resize(self, b: int, change: int) -> None:
        room = self.free[b]
        self.by_room[room].discard(b)
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self._file(b, room - change)

    def tightest(self, length: int, but: int = -1) -> int | None:
        """A bin with the least room that still takes ``length``, other than ``but``."""
        above = self.rooms >> length
        while above:
            room = length + (above & -above).bit_length() - 1
            found = next((b for b in islice(self.by_room[room], 2) if b != but), None)
            if found is not None:
                return found
            above &= above - 1
        return None

    def put(self, item: int, b: int) -> None:
        self.items[b].append(item)
        self.where[item] = b
        self._resize(b, self.lengths[item])

    def take(self, item: int, b: int) -> None:
        self.items[b].remove(item)
        self._resize(b, -self.lengths[item])

    def fill(self) -> None:
        """Best fit, longest item first."""
        for item in sorted(range(len(self.lengths)), key=lambda i: (-self.lengths[i], i)):
            b = self.tightest(self.lengths[item])
            if b is None:
                b = len(self.free)
                self.items.append([])
                self.free.append(0)
                self._file(b, self.capacity)
            self.put(item, b)

    def _exchange(self, own: list[int], b: int) -> bool:
        """Give one or two items of bin b for a shorter one of any bin that is at least as full and has room."""
        room = self.room[self.where]
        others = np.flatnonzero((room > 0) & (room <= self.free[b]) & (self.where != b))
        length, most = self.sizes[others], self.sizes[others] + room[others]
        # An item can be had for any size above its length up to ``most``.
        ends = 2 * self.capacity + 2
        wanted = np.cumsum(np.bincount(length + 1, minlength=ends) - np.bincount(most + 1, minlength=ends)) > 0
        own = [i for k, i in enumerate(own) if k < 2 or self.lengths[own[k - 2]] != self.lengths[i]]  # two of a length do
        sizes = self.sizes[own]
        given = [own[k] for k in np.flatnonzero(wanted[sizes])[:1]]
        if not given:
            pairs = np.argwhere(np.triu(wanted[sizes[:, None] + sizes], 1))
            given = [own[k] for k in pairs[0]] if len(pairs) else []
        if not given:
            return False
        size = sum(self.lengths[i] for i in given)
        fits = np.flatnonzero((length < size) & (size <= most))
        back = int(others[fits[np.argmin(length[fits])]])
        other = int(self.where[back])
        self.take(back, other)
        for item in given:
            self.take(item, b)
            self.put(item, other)
        self.put(back, b)
        return True

    def improve(self, b: int) -> bool:
        """One step that moves items of bin b into fuller bins; each step raises the squared fill."""
        own = sorted(self.items[b], key=self.lengths.__getitem__, reverse=True)
        for item in own:
            other = self.tightest(self.lengths[item], but=b)
            if other is not None and self.free[other] <= self.free[b]:
                self.take(item, b)
                self.put(item, other)
                return True
        return self._exchange(own, b)

    def search(self) -> None:
        """Empty the least filled bins as far as moves and exchanges go."""
        changed = True
        while changed:
            changed = False
            for b in sorted(range(len(self.free)), key=lambda b: -self.free[b]):
                while self.items[b] and self.free[b] and self.improve(b):
                    changed = True


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Indices of the given lengths, packed into few bins; every length is at most ``capacity``."""
    bins = Bins(lengths, capacity)
    bins.fill()
    bins.search()
    return [items for items in bins.items if items]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its ``offset`` there; other columns pass through.

    Takes a ``length`` from 1 to ``capacity`` per row. Sequences have no gaps, and equal lengths may
    change places. An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        lengths = table.column("length").to_pylist()
        first = TaskContext.get().partitionId() << 32
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack_lengths(lengths, capacity)):
            sequence[items] = first + number
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    tasks = max(1, -(-(pieces.agg(F.sum("length")).first()[0] or 0) // TASK_TOKENS))
    return pieces.repartition(tasks).mapInArrow(place, schema)
