"""What each filter removes in every order of a chain of filters.

A document's failures form a mask with one bit per filter, so the corpus shrinks to a few cells: one per mask and
part. Which documents survive depends on the set of active filters alone, not on their order. The 2**n sets are
therefore walked in Gray-code order, which switches one filter at a time: each cell keeps the number of active
filters that it fails, and joins or leaves the running survivors as that number leaves or reaches zero. Any step of
any order is then the difference of two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
BARRED_CHARACTERS = r"[#$%&*|]"
COPIES = "E"
FILTERS = "ABCD" + COPIES
MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, repetitive, shouting, holding barred characters."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(BARRED_CHARACTERS),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): how many documents of each part fail exactly the filters in ``mask``.

    Copies fail the same text filters, so those of a text differ in the last bit only. All documents are first
    counted as copies; then the first document of each text moves to the cell without that bit. No text with
    many copies is therefore ever joined or gathered.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures(text).items()]
    docs = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = stored(docs.join(marked, "doc_id", "left").na.fill(0, ["good", "toxic"]), "failures")

    copy = 1 << FILTERS.index(COPIES)
    one = F.lit(1).cast("long").alias("documents")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    moved = firsts.select("part", F.explode(F.array(F.struct("mask", one), F.struct((F.col("mask") + copy).alias("mask"), (-one).alias("documents")))).alias("m"), "good", "toxic")
    moved = moved.select("part", "m.*", (F.col("m.documents") * F.col("good")).alias("good"), (F.col("m.documents") * F.col("toxic")).alias("toxic"))
    everyone = rows.select("part", (F.col("mask") + copy).alias("mask"), one, "good", "toxic")
    return everyone.unionByName(moved).groupBy("part", "mask").agg(*(F.sum(m).alias(m) for m in MEASURES))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under each set of active filters, by the set's bits; ``cells`` has one entry per mask first."""
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    running = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0], active = running, 0
    for turn in range(1, len(cells)):
        switched = turn & -turn  # the one bit in which neighbouring Gray codes differ
        active ^= switched
        hit = masks & switched > 0
        before = failing[hit]
        failing[hit] += 1 if active & switched else -1
        running = running - cells[hit][before == 0].sum(axis=0) + cells[hit][failing[hit] == 0].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray, filters: str) -> Iterator[tuple[str, int, np.ndarray]]:
    """Every order's steps with the figures in COUNTS; ``cells`` is masks x parts x MEASURES."""
    states, bits = survivors(cells), {name: 1 << k for k, name in enumerate(filters)}
    whole = len(cells) - 1
    failed = {f: (states[0] - states[bit])[:, 0] for f, bit in bits.items()}
    unique = {f: (states[whole ^ bit] - states[whole])[:, 0] for f, bit in bits.items()}
    shapley = dict.fromkeys(filters, 0)
    for active in range(whole):  # a set of k filters comes first in k! (n - k - 1)! orders that go on with a given one
        orders = factorial(active.bit_count()) * factorial(len(filters) - active.bit_count() - 1)
        for f, bit in bits.items():
            if not active & bit:
                shapley[f] = shapley[f] + orders * (states[active] - states[active | bit])[:, 0]
    for order in permutations(filters):
        active = 0
        for step, f in enumerate(order, 1):
            left = states[active | bits[f]]
            removed, good, toxic = (states[active] - left).T
            yield "".join(order), step, np.stack([left[:, 0], removed, failed[f] - removed, unique[f], good, toxic, shapley[f]])
            active |= bits[f]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step's filter meets.

    Takes documents (``doc_id``, ``text``, ``source``) and labels (``doc_id``, ``quality``, ``toxic``). A part is a
    source; null and empty sources are one part, null texts are empty. Columns: part, filter_order, step; ``kept``
    after the step and ``removed`` by it; ``redundant``, failing the filter but removed earlier; ``unique_fails``,
    failing no other filter; ``good_lost`` and ``toxic_lost``, removed with such a label; ``shapley``, removed
    summed over all orders. A document without labels is neither good nor toxic; with several, one is enough. Of rows
    that repeat a doc_id with the same text, one counts as the first and the others as copies. An empty table
    gives an empty result.
    """
    width = 1 << len(FILTERS)
    entry = F.struct("mask", *MEASURES)
    parts = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(entry).alias("cells"))  # 32 cells at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("cells")
            fields = [lists.flatten().field(name).to_numpy() for name in ("mask", *MEASURES)]
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            cells = np.zeros((width, len(batch), len(MEASURES)), np.int64)
            cells[fields[0], owner] = np.stack(fields[1:], axis=1)
            for order, step, counts in order_steps(cells, FILTERS):
                columns = [batch.column("part"), pa.array([order] * len(batch)), pa.array(np.full(len(batch), step, np.int32)), *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
