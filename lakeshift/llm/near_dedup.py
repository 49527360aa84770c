"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document is its set of five-word shingles, and its signature holds the smallest hash of the set under
each of COORDINATES hash functions. Documents are posted under their coordinate-value pairs. A pair of
documents is a candidate when enough coordinates agree, so each document needs posting only under its
rarest pairs (the prefix), and one that shares fewer pairs with others is skipped. The number asked for follows
from the similarity: a pair that has it falls short with a chance below MISS.

Copies with equal sets are folded first. Posting lists tie documents into clusters without listing pairs.
Pages of one template share some pairs without being near copies, so the documents of a cluster that fills more
than a tile are posted again under FINE_COORDINATES pairs, whose threshold lies closer to the similarity asked for.
Within a cluster, the posting lists of a document's prefix are merged, matches are counted for what they hold, links
are confirmed on full sets, and only the links that join documents not joined yet are written. A tile holds about
TILE_DOCS distinct sets or TILE_SHINGLES shingles, whichever is less, and a task two tiles at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.components import connected
from lakeshift.llm.tables import stored
from lakeshift.llm.wordhash import mix, shingles, slices, words

COORDINATES = 48
FINE_COORDINATES = 192
MISS = 1e-6
PERCENT = 80
TILE_DOCS = 1000
TILE_SHINGLES = 2_000_000
# Documents of a large cluster, on average, that all of its tiles are compared with.
PIVOTS = 32
SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, pairs array<long>"
_RANDOM = np.random.default_rng(5).integers(1, 1 << 63, (FINE_COORDINATES, 2), np.uint64)


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Coordinates in which a pair of at least this similarity agrees, but for a chance below MISS."""
    alike, below = percent / 100, 0.0
    for matches in range(coordinates):
        below += comb(coordinates, matches) * alike**matches * (1 - alike) ** (coordinates - matches)
        if below > MISS:
            return matches
    return coordinates


def signatures(flat: np.ndarray, firsts: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Coordinate-value pairs, one row per set; ``firsts`` are the starts of the non-empty sets in ``flat``.

    Each coordinate hashes all 64 bits its own way, so a value tells its coordinate too, and unrelated sets
    do not meet by chance however many there are.
    """
    out = np.empty((len(firsts), coordinates), np.int64)
    for k, (mask, factor) in enumerate(_RANDOM[:coordinates]):
        out[:, k] = np.minimum.reduceat((flat ^ mask) * (factor | np.uint64(1)), firsts).view(np.int64)
    return out


def _sketch(coordinates: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Signatures of whole texts, with the size of each set and two sums that tell equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            hashes, limits = words(part.column("text"))
            sets = [shingles(hashes[a:b]) for a, b in zip(limits, limits[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            pairs = np.empty((0, coordinates), np.int64)
            sums = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                flat, firsts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                pairs = signatures(flat, firsts, coordinates)
                sums[0, full], sums[1, full] = np.add.reduceat(flat, firsts), np.add.reduceat(mix(flat), firsts)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * coordinates)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "pairs"],
            )

    return run


def _clusters(sketches: DataFrame, matches: int) -> DataFrame:
    """(doc_id, cluster): documents tied by posting lists of their prefixes."""
    posted = stored(sketches.select("doc_id", F.explode("pairs").alias("pair")), "coordinate-pairs")
    common = stored(posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1"), "common-pairs")
    own = posted.join(common, "pair").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("own"))
    prefix = F.expr(f"slice(own, 1, size(own) - {matches - 1})")
    lists = stored(
        own.where(F.size("own") >= matches).select("doc_id", F.explode(prefix).alias("p")).select("doc_id", "p.pair"), "postings"
    )
    heads = stored(lists.groupBy("pair").agg(F.min("doc_id").alias("head")), "heads")
    tied = connected(lists.join(heads, "pair").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    return stored(tied.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")), "clusters")


def candidate_clusters(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(doc_id, cluster, n_shingles): no link at ``percent`` % leads out of a cluster.

    Takes doc_id and text, and the signatures of the documents to compare. Clusters beyond a tile are taken
    apart by longer signatures.
    """
    sizes = sketches.select("doc_id", "n_shingles")
    coarse = _clusters(sketches, least_matches(percent)).join(sizes, "doc_id")
    coarse = stored(coarse.join(_tiles(coarse, "tiles"), "cluster"), "coarse-clusters")
    wide = coarse.where("tiles > 1").select("doc_id")
    found = coarse.where("tiles = 1").select("doc_id", "cluster", "n_shingles")
    if wide.isEmpty():
        return found
    fine = stored(docs.join(wide, "doc_id").select("doc_id", "text").mapInArrow(_sketch(FINE_COORDINATES), SIGNATURE), "fine-signatures")
    parts = _clusters(fine, least_matches(percent, FINE_COORDINATES)).join(sizes, "doc_id")
    return found.unionByName(parts)


def spanning_links(sets: list[np.ndarray], pairs: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join what is not joined yet: a spanning forest of all links.

    A set that agrees with another in enough pairs shares one of its rarest pairs with it. So only the short posting
    lists are merged, and the long ones are skipped but for the sets found there.
    """
    count, width = pairs.shape
    matches = least_matches(percent, width)
    codes = np.unique(pairs, return_inverse=True)[1].reshape(count, width)
    lengths = np.bincount(codes.ravel())
    ends = np.cumsum(lengths)
    holders = np.argsort(codes.ravel(), kind="stable") // width
    sizes, free, links = [len(s) for s in sets], np.ones(count, bool), []
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    members = np.split(shingle, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(shingle), bool)
    for start in range(count):
        reached = [start] if free[start] else []
        free[start] = False
        while reached and free.any():
            one = reached.pop()
            own = codes[one][np.argsort(lengths[codes[one]], kind="stable")]
            own = own[lengths[own] > 1]
            if len(own) < matches:
                continue
            posted = np.zeros(count, bool)
            for code in own[: len(own) - matches + 1]:
                posted[holders[ends[code] - lengths[code] : ends[code]]] = True
            near = np.flatnonzero(posted & free)
            marked[members[one]] = True
            for other in near[(codes[near] == codes[one]).sum(axis=1) >= matches].tolist():
                shared = int(np.count_nonzero(marked[members[other]]))
                if 100 * shared >= percent * (sizes[one] + sizes[other] - shared):
                    links.append((one, other))
                    reached.append(other)
                    free[other] = False
            marked[members[one]] = False
    return links


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each unit's linked documents, tied to the smallest one that links reach; rows come in order of unit and doc_id."""

    def links(ids: list, sets: list, pairs: list) -> pa.RecordBatch:
        found = spanning_links(sets, np.array(pairs), percent) if len(ids) > 1 else []
        heads = list(ids)
        for one, other in found:
            heads[other] = heads[one]
        columns = [pa.array([column[other] for _, other in found], pa.int64()) for column in (heads, ids)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, ([], [], [])
        for part in (p for batch in batches for p in slices(batch, "text")):
            hashes, limits = words(part.column("text"))
            sets = [shingles(hashes[a:b]) for a, b in zip(limits, limits[1:])]
            firsts = np.cumsum([0, *(len(s) for s in sets[:-1])])
            pairs = signatures(np.concatenate(sets), firsts, FINE_COORDINATES)
            for own, *row in zip(part.column("unit").to_pylist(), part.column("doc_id").to_pylist(), sets, pairs):
                if own != unit:
                    yield links(*held)
                    unit, held = own, ([], [], [])
                for column, value in zip(held, row):
                    column.append(value)
        yield links(*held)

    return run


def _links(texts: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """Confirmed groups within each unit as edges (a, b); ``units`` has doc_id and the columns that name a unit."""
    names = [c for c in units.columns if c != "doc_id"]
    members = texts.join(units, "doc_id").select(F.concat_ws(":", *names).alias("unit"), "doc_id", "text")
    return members.repartition("unit").sortWithinPartitions("unit", "doc_id").mapInArrow(_confirm(percent), "a long, b long")


def _tiles(rows: DataFrame, name: str) -> DataFrame:
    """The number of tiles that each cluster's rows fill. It is written, so that a join can split a hot cluster."""
    filled = F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)
    return stored(rows.groupBy("cluster").agg(F.ceil(filled).cast("int").alias(name)), name)


def _components(texts: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all documents with a confirmed link.

    Takes doc_id and text, and the cluster and size of each doc_id. Each tile is solved together with some pivots
    of its cluster, which join the tiles of a large group of copies. What then lies outside a cluster's largest
    component meets the whole cluster, so no link is missed, and members of the largest one never meet again.
    """
    placed = clusters.join(_tiles(clusters, "tiles"), "cluster").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
    placed = stored(placed, "placed")
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    pivot = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("tiles") * max(1, TILE_DOCS // PIVOTS)) == 0
    units = placed.select("doc_id", "cluster", F.explode(F.when(pivot, all_tiles).otherwise(F.array("tile"))).alias("tile"))
    joined = stored(connected(_links(texts, units, percent)), "tile-components")

    own = joined.select(F.col("node").alias("doc_id"), F.col("root").alias("component"))
    wide = placed.where("tiles > 1").join(own, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    wide = stored(wide, "wide-clusters")
    sizes = wide.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = stored(sizes.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("largest")), "largest")
    apart = stored(wide.join(largest, "cluster").where("component != largest"), "apart")
    if apart.isEmpty():
        return joined
    parts = _tiles(apart, "parts")
    meet = wide.join(parts, "cluster").select("doc_id", "cluster", "tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    visit = apart.join(parts, "cluster").select(
        "doc_id", "cluster", F.explode(F.filter(all_tiles, lambda t: t != F.col("tile"))).alias("tile"),
        F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"),
    )
    across = _links(texts, meet.unionByName(visit), percent)
    return stored(connected(across.unionByName(joined.select(F.col("node").alias("a"), F.col("root").alias("b")))), "components")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` % similar and find their components.

    Takes ``doc_id`` (unique) and ``text``. Returns doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept. A text of one to four words is one shingle; null, empty and blank texts have none
    and stand alone.
    """
    docs = docs.select("doc_id", "text")
    all_sketches = stored(docs.mapInArrow(_sketch(COORDINATES), SIGNATURE), "signatures")
    folded = stored(
        all_sketches.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id")),
        "equal-sets",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = all_sketches.join(folded.withColumnRenamed("first_id", "doc_id"), [*same_set, "doc_id"]).select("doc_id", "n_shingles", "pairs")

    clusters = stored(candidate_clusters(docs, firsts, percent), "candidates")
    texts = docs.join(clusters.select("doc_id"), "doc_id")
    roots = _components(texts, clusters, percent)
    return (
        all_sketches.join(folded, same_set, "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
