"""How the word use of each source differs from that of others in its language.

Partitions fold whole documents into stripes: per language and term, in how many documents it occurs and how often
in each source. Full stripe tables are spilled as rows and merged by key. The merged stripes then give all
divergences directly: whatever is added up over terms is summed where the stripes lie, and only the sums travel.
All arithmetic is on whole numbers, so results do not depend on the order of work.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored
from lakeshift.llm.wordhash import slices

# Runs of ASCII letters and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCUMENTS = 3
TOP_TERMS = 200
HELD_STRIPES = 200_000
BLOCK_CELLS = 1 << 20
HELD_SUMS = 1 << 22
FINDING = "lang string, source string, part string, item string, value long"


def _spilled(stripes: dict[str, dict[bytes, dict]]) -> pa.RecordBatch:
    rows = [(lang, term, source, n) for lang, terms in stripes.items() for term, stripe in terms.items() for source, n in stripe.items()]
    lang, term, source, n = zip(*rows)
    term = pa.array(term, pa.binary()).cast(pa.string(), safe=False)
    return pa.RecordBatch.from_arrays([pa.array(lang), term, pa.array(source, pa.string()), pa.array(n)], names=["lang", "term", "source", "n"])


def _fold(held: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes as rows of lang, term, source and n; the row without a source counts documents.

    The empty term stands for all documents of a source, so that one without terms is known, too. Rows are spilled
    once ``held`` stripes are exceeded.
    """
    stripes = defaultdict(lambda: defaultdict(dict))
    for part in (p for batch in batches for p in slices(batch, "text")):
        texts = part.column("text").cast(pa.binary()).to_pylist()
        for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
            terms = stripes[lang]
            terms[b""].setdefault(source, 0)
            for term, n in Counter(TERM.findall(text.lower())).items():
                stripe = terms[term]
                stripe[source] = stripe.get(source, 0) + n
                stripe[None] = stripe.get(None, 0) + 1
        if sum(map(len, stripes.values())) > held:
            yield _spilled(stripes)
            stripes.clear()
    if stripes:
        yield _spilled(stripes)


def merged_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, stripe) of all terms in at least ``min_documents`` documents of the language.

    A stripe lists sources with their counts. The empty term of each language lists all of its sources.
    """
    whole = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = whole.mapInArrow(partial(_fold, HELD_STRIPES), "lang string, term string, source string, n long").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    entry = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    stripes = counts.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.collect_list(entry).alias("stripe")
    )
    return stored(stripes.where((F.col("term") == "") | (F.col("documents") >= min_documents)).drop("documents"), "stripes")


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / size), three digits at a time; exact for sizes below 9 * 10**15."""
    rest, out = count + 1, 0
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, size)
        out = out * 1000 + whole
    return out + 1


class Findings:
    """Sums over the terms seen so far for pairs of sources, and each source's most telling terms."""

    def __init__(self, sources: dict[str, tuple[list[str], np.ndarray]], kept: dict[str, int]):
        self.sources, self.kept = sources, kept
        self.pairs: dict[tuple[str, int], np.ndarray] = {}
        self.terms: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, lang: str, terms: np.ndarray, counts: np.ndarray) -> None:
        """Take the counts of some terms (rows) in all sources of their language (columns)."""
        _, totals = self.sources[lang]
        shares = share(counts, totals + self.kept[lang])
        common = share(counts.sum(axis=1), totals.sum() + self.kept[lang])
        for i in range(len(totals)):
            own = shares[:, i]
            self.pairs[lang, i] = self.pairs.get((lang, i), 0) + ((own[:, None] - shares) ** 2 // shares).sum(axis=0)
            telling = np.flatnonzero((counts[:, i] > 0) & (own > common))
            values, names = (own - common)[telling] ** 2 // common[telling], terms[telling]
            if (lang, i) in self.terms:
                values, names = np.append(self.terms[lang, i][0], values), np.append(self.terms[lang, i][1], names)
            if len(values) > TOP_TERMS:  # equal values stay; they are ranked by name later
                best = values >= np.partition(values, -TOP_TERMS)[-TOP_TERMS]
                values, names = values[best], names[best]
            self.terms[lang, i] = values, names

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All findings, which are then forgotten."""
        for part, found in (("pair", self.pairs), ("term", self.terms)):
            for (lang, i), value in found.items():
                names = self.sources[lang][0]
                values, items = (np.delete(value, i), names[:i] + names[i + 1 :]) if part == "pair" else value
                own = [pa.array([text] * len(items), pa.string()) for text in (lang, names[i], part)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(items, pa.string()), pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"])
            found.clear()


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Compare each source's use of terms with that of its language's other sources, and with the language's.

    Takes documents (``text``, ``lang``, ``source``); nulls are empty texts. A share p is a term's smoothed part of all
    counts in a source, in thousand millionths, and the divergence from a share q is (p - q)**2 / q, rounded down.
    Part ``pair`` sums it over all terms, for each ``item`` among the other sources. Part ``term`` lists the
    TOP_TERMS terms that the source uses most above the language's share. Returns lang, source, part, item,
    value and rank. A language without common terms has pairs of value 0; an empty table gives an empty result.

    One number per source of each language passes through the Spark driver; the result has one per pair of them.
    """
    stripes = merged_stripes(docs, min_documents)
    totals = stripes.select("lang", F.explode("stripe").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    kept = dict(map(tuple, stripes.groupBy("lang").agg(F.sum((F.col("term") != "").cast("long"))).collect()))
    found = defaultdict(dict)
    for lang, source, n in totals.collect():
        found[lang][source] = n
    sources = {lang: (list(of), np.array(list(of.values()), np.int64)) for lang, of in found.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        findings = Findings(sources, kept)
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                names = sources[lang][0]
                own = batch.take(pa.array(np.flatnonzero(langs == lang)))
                terms = own.column("term").to_numpy(zero_copy_only=False)
                step = max(1, BLOCK_CELLS // len(names))
                for start in range(0, len(terms), step):
                    lists = own.column("stripe").slice(start, step)
                    entries = lists.flatten()
                    counts = np.zeros((len(lists), len(names)), np.int64)
                    at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    counts[at, pc.index_in(entries.field("source"), pa.array(names, pa.string())).to_numpy()] = entries.field("n").to_numpy()
                    real = terms[start : start + step] != ""
                    findings.add(lang, terms[start : start + step][real], counts[real])
                    if len(findings.pairs) * len(names) > HELD_SUMS:
                        yield from findings.rows()
        yield from findings.rows()

    sums = stripes.mapInArrow(run, FINDING).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return sums.withColumn("rank", F.row_number().over(place)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
