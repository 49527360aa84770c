"""Deduplication, mixing and packing of documents against plain Python on small tables.

All texts are made up for the tests; some are deliberately odd: null, blank, repeated or very long.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshift.llm import exact_dedup, line_dedup, mixing, near_dedup, packing
from lakeshift.llm.components import connected
from lakeshift.llm.tables import stored
from lakeshift.llm.wordtokens import word_tokens

SCHEMA = "doc_id long, text string, lang string, source string, size long, hash string, kept boolean"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    out = [None, "", " \n ", "One", "one", "a b  c", "a\tb c", " ".join(base), " ".join(base).upper(), "long " * 60_000]
    for edits in range(1, 12):
        copy = list(base)
        for place in rng.sample(range(150), edits):
            copy[place] = rng.choice(words)
        out.append(" ".join(copy))
    return out + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", [None, "a", "b", "c", "a"][i % 5], 1, "x", None) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, SCHEMA), "documents")


def test_exact_duplicates(docs, texts):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for row in exact_dedup.exact_duplicates(docs).collect():
        text = normal[row["doc_id"]]
        first = normal.index(text)
        assert tuple(row)[1:] == (first, normal.count(text), first == row["doc_id"], hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, texts, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        width = min(5, len(words))
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, percent).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert len(set(root)) <= len(sets) - 5


def test_large_clusters_are_joined_across_tiles(docs, monkeypatch):
    whole = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    for limit, value in (("TILE_DOCS", 3), ("TILE_SHINGLES", 400)):
        with monkeypatch.context() as patch:
            patch.setattr(near_dedup, limit, value)
            assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCS", 20)
    frame = " ".join(f"menu{i}" for i in range(120))
    pages = [(i, " ".join([frame, *(f"own{i}x{k}" for k in range(110))])) for i in range(200)]
    pages += [(i + 1000, text + " more") for i, text in pages[:5]]
    pages = stored(spark.createDataFrame(pages, "doc_id long, text string"), "template-pages")
    sketches = stored(pages.mapInArrow(near_dedup._sketch(near_dedup.COORDINATES), near_dedup.SIGNATURE), "template-sketches")
    assert near_dedup._clusters(sketches, near_dedup.least_matches(80)).count() > 50
    clusters = near_dedup.candidate_clusters(pages, sketches, 80)
    assert {r["doc_id"] for r in clusters.collect()} == {*range(5), *range(1000, 1005)}
    assert near_dedup.near_duplicates(pages).where("NOT kept").count() == 5


def test_widespread_lines_stay_once(spark):
    rows = [(i, f"own line {i}\n\nshared  by all \nrare", f"site{i}") for i in range(6)]
    rows += [(6, "shared by all", "site0"), (7, None, "site1"), (8, "own line\nhalf", None), (9, "", "site2")]
    rows[4] = (4, "own line 4", "site4")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["lines_removed"], r["emptied"]) for r in line_dedup.remove_widespread_lines(docs, min_sites=5).collect()}
    assert found[0] == (rows[0][1], 0, False)
    assert found[1] == ("own line 1\n", 2, False)
    assert found[6] == ("", 1, True)
    assert found[7][0] is None and not found[7][2] and found[9] == ("", 0, False)


def test_long_lines_are_widespread_from_two_sites(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    alone = long.upper()
    rows = [(0, f"{long}\n{short}", "a"), (1, f"own\n{long}\n{short}", "b"), (2, f"{alone}\nx", "a"), (3, f"{alone}\ny", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert found == {0: rows[0][1], 1: f"own\n{short}", 2: rows[2][1], 3: rows[3][1]}


def test_a_site_without_a_name_counts(spark):
    rows = [(i, f"same line\nown {i}", site) for i, site in enumerate(["", "a", "b", "c", "d", None])]
    found = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["lines_removed"] for r in found) == [0, 1, 1, 1, 1, 1]


def test_mixed_documents_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7, "p"), (2, "b", 8, "q")], "doc_id long, text string, shard long, place string")
    drawn = spark.createDataFrame([(1, 0, 0, 5), (1, 1, 0, 3)], "doc_id long, epoch int, shard int, place long")
    assert list(map(tuple, mixing.shuffled(docs, drawn).collect())) == [(1, "a", 7, "p")] * 2


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    sizes = stored(mixing.measured(spark.createDataFrame(rows, "doc_id long, text string, source string")), "sizes")
    drawn, sources = mixing.draw_mix(sizes)
    target = {r["source"]: (r["source_size"], r["target"]) for r in sources.collect()}
    draws = [(r["doc_id"], r["epoch"]) for r in drawn.collect()]
    assert len(set(draws)) == len(draws) and max(Counter(d for d, _ in draws).values()) <= 3
    taken = Counter()
    for doc_id, _ in draws:
        taken[rows[doc_id][2]] += len(rows[doc_id][1].split())
    for source, (size, aim) in target.items():
        assert size == sum(len(t.split()) for _, t, s in rows if s == source) and abs(taken[source] - aim) <= 60
    assert sorted(draws) == sorted((r["doc_id"], r["epoch"]) for r in mixing.draw_mix(sizes)[0].collect())


def test_mix_takes_a_document_as_long_as_the_rest(spark):
    rows = [(i, source, 20) for i, source in enumerate("abc" * 400)] + [(2000 + i, s, 10000) for i, s in enumerate("abc")]
    sizes = spark.createDataFrame([(i, s, n) for i, s, n in rows], "doc_id long, source string, size long")
    drawn, sources = mixing.draw_mix(sizes, lambda names: [10.0, 18.0, 26.0])
    size, taken = {i: (s, n) for i, s, n in rows}, Counter()
    for r in drawn.collect():
        taken[size[r["doc_id"]][0]] += size[r["doc_id"]][1]
    assert all(abs(taken[r["source"]] - r["target"]) <= 20 for r in sources.collect())


@pytest.mark.parametrize("sizes, rest, total", [([50, 40, 40, 5], 80, 80), ([1000] + [10] * 500, 5900, 5900), ([100, 10], 90, 100)])
def test_part_of_a_source_is_as_long_as_asked(sizes, rest, total):
    for seed in range(20):
        taken = mixing.choose_part(np.array(sizes), rest, np.random.default_rng(seed))
        assert np.array(sizes)[taken].sum() == total


def test_targets_and_quotas():
    assert mixing.source_targets([10, 1000, 1000], [2.0, 1.0, 1.0]) == [30.0, 990.0, 990.0]
    quotas = mixing.split_quotas(np.array([100, 7, 0, 53]), 9)
    assert quotas.sum(axis=0).tolist() == [100, 7, 0, 53] and np.ptp(quotas.sum(axis=1)) <= 4


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, path)).orderBy("doc_id", "piece").collect()
    ids, bins = {}, {}
    for r in rows:
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["length"] == len(own) <= 4096
        ids[r["doc_id"]] += own
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    coded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids == {i: [*c.ids, 1] for i, c in enumerate(coded)}
    for places in bins.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(bins) == -(-sum(map(len, ids.values())) // 4096)


def test_words_tokenise_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Don't STOP\t<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> é ́a ΟΔΟΣ. \x1cab\x85c\xa0d 12 345».. (a)! ½, 'S İ. İ"
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(word_tokens(path).ids(text.encode()), "<u4").tolist() == whole


def test_local_search_empties_a_sequence():
    bins = packing.Bins([6, 3, 5, 4, 2], 10)
    for items in ((0, 1), (2, 3), (4,)):
        bins.items.append([])
        bins.free.append(0)
        bins._file(len(bins.free) - 1, 10)
        for item in items:
            bins.put(item, len(bins.free) - 1)
    bins.search()
    assert len([items for items in bins.items if items]) == 2
    assert all(sum(bins.lengths[i] for i in items) <= 10 for items in bins.items)


def test_local_search_reaches_all_sequences_with_room():
    rng = random.Random(4)
    lengths = [rng.randint(1100, 4096) if rng.random() < 0.3 else rng.randint(1100, 2000) for _ in range(1500)]
    bins = packing.Bins(lengths, 4096)
    bins.fill()
    best_fit = len(bins.items)
    packed = packing.pack_lengths(lengths, 4096)
    assert sorted(i for items in packed for i in items) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in items) for items in packed) <= 4096
    assert len(packed) <= 0.99 * best_fit


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), line_dedup.remove_widespread_lines(none),
        mixing.draw_mix(mixing.measured(none))[0], packing.pack(packing.token_pieces(none, path)),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("split", [1, 7])
def test_components_of_chains_stars_and_loops(spark, split):
    """Paths that cross many tasks end at the smallest node of their component."""
    rng = np.random.default_rng(split)
    chain = rng.permutation(np.arange(100, 400))
    edges = [*zip(chain, chain[1:]), *((7, k) for k in range(500, 700)), (3, 3), (9, 8), (8, 9), (9, 8)]
    order = rng.permutation(len(edges))
    table = spark.createDataFrame([tuple(int(n) for n in edges[i]) for i in order], "a long, b long").repartition(split)
    found = {row.node: row.root for row in connected(table).collect()}
    assert found == {**{k: 100 for k in range(100, 400)}, 7: 7, **{k: 7 for k in range(500, 700)}, 8: 8, 9: 8}
    assert connected(table.where("a < 0")).count() == 0
