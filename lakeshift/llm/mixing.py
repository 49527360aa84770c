"""Mixing the sources of a corpus to target weights.

Each source has a target number of words. Whole passes over the source come first; the rest is a part of
one more pass, drawn at random from the longest parts to the shortest, so that the short ones make up what
the long ones leave. Documents lie in blocks by the hash of their id; one that holds a notable part of its
source is a block of its own. The part takes whole blocks, and single documents of the smallest. The number of blocks that every output shard draws from each source comes from a splitting tree:
the quotas are divided again and again by a multivariate hypergeometric draw, which gives the same
distribution as shuffling all blocks while only counts are handled. Each shard then draws its own blocks
and shuffles their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

MAX_EPOCHS = 3
BLOCK_DOCS = 256
MAX_BLOCKS = 1 << 16
# Longer documents than this part of their source are blocks of their own, so there are at most so many.
LONG_PART = 256
# A source's smallest blocks with at least so many documents are open to a choice of single documents.
OPEN_DOCS = 1024
# So many of the shortest documents are compared in all combinations.
COMBINED = 32
SHARD_WORDS = 4_000_000
SEED = 17


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, ... over the sources in order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def source_targets(sizes: list[int], weights: list[float], most: float = MAX_EPOCHS) -> list[float]:
    """Share the sum of all sizes by weight; no source gets more than ``most`` times its size.

    What a source cannot take is shared again among the others by their weights.
    """
    targets, left, still = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while still:
        total = sum(weights[i] for i in still)
        share = {i: left * weights[i] / total if total else 0.0 for i in still}
        over = {i for i in still if share[i] > most * sizes[i]}
        for i in over or still:
            targets[i] = float(most * sizes[i]) if over else share[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        still -= over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Divide each source's blocks among shards of equal block counts; one row per shard."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        drawn = int(counts.sum()) * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(counts, drawn, method="marginals")
        split(first, middle, left)
        split(middle, last, counts - left)

    split(0, shards, np.asarray(quotas, np.int64))
    return out


def choose_part(sizes: np.ndarray, rest: float, rng: np.random.Generator, finer: int = 0) -> np.ndarray:
    """Mark a random part of ``sizes`` whose sum is close to ``rest``; ``finer`` more words can fill gaps.

    From the longest on, each is taken with the chance that its share of the words still to come gives it,
    unless the shorter ones can make up the rest only after one of the two choices.
    """
    taken, left, total = np.zeros(len(sizes), bool), float(rest), int(sizes.sum()) + finer
    order = np.argsort(-sizes, kind="stable")
    combined = 0 if finer else min(COMBINED, len(sizes))
    for i in order[: len(sizes) - combined]:
        size = int(sizes[i])
        over, short = max(size - left, 0), max(left - (total - size), 0)
        taken[i] = over < short if over or short else rng.random() * total < left
        left -= size * taken[i]
        total -= size
    last = order[len(sizes) - combined :]
    sums = [1]  # bit n is set while some of the shortest add up to n
    for i in last[::-1]:
        sums.append(sums[-1] | sums[-1] << int(sizes[i]))
    aim = max(round(left), 0)
    below, above = (sums[-1] & ((1 << aim + 1) - 1)).bit_length() - 1, sums[-1] >> aim
    gap = (above & -above).bit_length() - 1
    aim = aim + gap if above and gap < aim - below else below
    for i, rest_sums in zip(last, sums[-2::-1]):
        size = int(sizes[i])
        can_take, can_skip = aim >= size and rest_sums >> (aim - size) & 1, rest_sums >> aim & 1
        taken[i] = can_take and (not can_skip or rng.random() * total < aim)
        aim -= size * int(taken[i])
        total -= size
    return taken


def _passes(blocks: pd.DataFrame) -> pd.DataFrame:
    """All draws of one source's blocks, in random order; ``rest`` words are to come from those that have it."""
    blocks = blocks.sort_values("block")
    number, epochs, rest = (blocks[c].iloc[0] for c in ("number", "epochs", "rest"))
    rng = np.random.default_rng([SEED, number])
    blocks = blocks.iloc[rng.permutation(len(blocks))].reset_index(drop=True).assign(rest=np.nan)
    draws = [blocks.assign(epoch=epoch) for epoch in range(epochs)]
    if rest > 0:
        blocks = blocks.sort_values("words", kind="stable")
        is_open = blocks["docs"].cumsum() - blocks["docs"] < OPEN_DOCS
        whole, cut = blocks[~is_open], blocks[is_open]
        whole = whole[choose_part(whole["words"].to_numpy(), rest, rng, int(cut["words"].sum()))]
        cut = cut.assign(rest=rest - whole["words"].sum())
        draws.append(pd.concat([whole, cut]).sort_index().assign(epoch=epochs))
    out = pd.concat(draws or [blocks[:0].assign(epoch=0)], ignore_index=True)
    return out.assign(draw=np.arange(len(out)))[["number", "block", "epoch", "rest", "draw"]]


def _filling(docs: pd.DataFrame) -> pd.DataFrame:
    """Documents of one source's open blocks that make up ``rest`` words."""
    docs = docs.sort_values(["place", "doc_id"])
    rng = np.random.default_rng([SEED, docs["number"].iloc[0], 1])
    return docs[choose_part(docs["size"].to_numpy(), docs["rest"].iloc[0], rng)][["doc_id", "epoch", "shard", "place"]]


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words of each text; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return docs.select("doc_id", "source", size.cast("long").alias("size"))


def draw_mix(
    sizes: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cyclic_weights, most: int = MAX_EPOCHS
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix; returns the drawn documents and the sources.

    Takes doc_id (unique), source and size. ``weigh`` gets all sources in order of code points, null last,
    and returns their weights; that list and the plan are held on the driver, so sources must be a catalogue,
    not a key of the data. Drawn: doc_id, epoch, shard and place, the document's place within its shard; a
    document occurs once per epoch that takes it. Sources: source, source_size, target. Reruns agree.
    """
    spark = sizes.sparkSession
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    words = [int(row["size"]) for row in found]
    targets = source_targets(words, weigh([row["source"] for row in found]), most)
    plan = []
    for number, (row, size, target) in enumerate(zip(found, words, targets)):
        epochs = int(target // size) if size else 0
        plan.append((number, row["source"], size, target, epochs, target - epochs * size))
    sources = spark.createDataFrame(plan, "number int, source string, source_size long, target double, epochs int, rest double")
    blocks = min(MAX_BLOCKS, max((row["docs"] for row in found), default=0) // BLOCK_DOCS + 1)
    place = F.xxhash64(F.lit(SEED), "doc_id")
    alone = F.col("size") * LONG_PART > F.col("source_size")
    numbered = sizes.alias("d").join(F.broadcast(sources).alias("s"), F.expr("d.source <=> s.source")).select(
        "doc_id", "number", "size", F.pmod(place, F.when(alone, F.lit(1 << 62)).otherwise(F.lit(blocks))).alias("block")
    )
    table = numbered.groupBy("number", "block").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    draws = stored(  # a source has at most MAX_BLOCKS + LONG_PART blocks
        table.join(F.broadcast(sources), "number").select("number", "block", "words", "docs", "epochs", "rest")
        .groupBy("number").applyInPandas(_passes, "number int, block long, epoch int, rest double, draw long"),
        "mix-passes",
    )
    counts = {r["number"]: r["count"] for r in draws.groupBy("number").count().collect()}
    quotas = np.array([counts.get(i, 0) for i in range(len(found))], np.int64)
    shards = max(1, -(-sum(words) // SHARD_WORDS))
    limits = split_quotas(quotas, shards).cumsum(axis=0)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shard = [int(np.searchsorted(limits[:, n], d, side="right")) for n, d in zip(frame["number"], frame["draw"])]
            yield frame[["number", "block", "epoch", "rest"]].assign(shard=np.array(shard, np.int32))

    draws = draws.mapInPandas(deal, "number int, block long, epoch int, rest double, shard int")
    draws = stored(draws, "mix-draws")
    drawn = numbered.join(draws, ["number", "block"]).select(
        "doc_id", "number", "size", "rest", "epoch", "shard", F.xxhash64(F.lit(SEED), "epoch", "doc_id").alias("place")
    )
    kept = "doc_id long, epoch int, shard int, place long"
    cut = drawn.where("rest IS NOT NULL").groupBy("number").applyInPandas(_filling, kept)
    whole = drawn.where("rest IS NULL").select("doc_id", "epoch", "shard", "place")
    return whole.unionByName(cut), sources.select("source", "source_size", "target")


def shuffled(docs: DataFrame, drawn: DataFrame) -> DataFrame:
    """The drawn documents with all their columns, each shard together and in its random order.

    ``docs`` may have columns of any name besides ``doc_id``; a document occurs as often as it was drawn.
    """
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("document")
    places = drawn.select(F.col("doc_id").alias("drawn_id"), "shard", "place")
    rows = docs.select(F.col("doc_id").alias("own_id"), whole).join(places, F.col("own_id") == F.col("drawn_id"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place").select("document.*")
