"""Filter and source audits and the token table against plain Python on small tables.

All texts are made up for the tests; some are deliberately odd: null, blank, repeated or very long.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeshift.llm import filter_audit, source_audit, token_table
from lakeshift.llm.tables import stored
from lakeshift.storage import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n long, part string, mask string, file int, term string"


def _texts():
    rng = random.Random(6)
    words = ["Über", "maß", "DON'T", "x_y", "a1b", "river", "stone", "42", "it's", "CLOUD", "ñu", "$5", "green", "\x85", "é́"]
    long = [" ".join(rng.choice(words[:5] + [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]) for _ in range(260)) for _ in range(8)]
    mixed = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    return [None, "", " \n ", "One", "one", *long, *long[:4], *long[:2], *mixed, *mixed[:9], "long " * 50_000]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7).choice
    return [(7 * i % 101, t, pick(["en", "en", "fr", None]), pick(["b", "a", "a", "", None, "é"]), 1, "x", "y", 2, "z") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(5), "documents")


def _fails(rows):
    first = {}
    for r in sorted(rows):
        first.setdefault(r[1] or "", r[0])
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": first[text] < doc_id,
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        }
        yield doc_id, source or "", {f for f, fails in found.items() if fails}


def test_filter_audit(spark, docs, rows):
    marks = [(i, [0, 1, None][i % 3], i % 2) for i in range(0, 101, 2)] + [(4, 1, 1)]
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    want, shapley = {}, Counter()
    fails = list(_fails(rows))
    for part in {p for _, p, _ in fails}:
        own = [(i, f) for i, p, f in fails if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    len(good.intersection(gone)), len(toxic.intersection(gone)),
                ]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}
    assert {name for _, _, f in fails for name in f} == set("ABCDE")


def _divergences(rows, min_documents):
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, known in documents.items():
        kept = [t for t, n in known.items() if n >= min_documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        for s in groups.keys() - {None}:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups.keys() - {None, s}]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1) if part == "pair" or rank <= 30]
    return sorted(out)


@pytest.mark.parametrize("held, min_documents", [(200_000, 3), (20, 3), (200_000, 10**6)])
def test_source_divergences(docs, rows, monkeypatch, held, min_documents):
    for name, value in (("TOP_TERMS", 30), ("HELD_STRIPES", held), ("HELD_SUMS", held), ("BLOCK_CELLS", held)):
        monkeypatch.setattr(source_audit, name, value)
    got = sorted(map(tuple, source_audit.divergences(docs, min_documents).collect()))
    assert got == _divergences(rows, min_documents) and got


def test_shares_are_exact():
    rng = random.Random(8)
    for _ in range(2000):
        size = rng.randint(1, 10 ** rng.randint(1, 15))
        count = rng.randint(0, size - 1)
        assert source_audit.share(np.array([count]), np.array([size]))[0] == 1 + 10**9 * (count + 1) // size


def test_token_table_round_trip(spark, docs, rows, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_table, "FILE_TEXT_BYTES", 60_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    token_table.write_tokens(docs, folder, path)
    texts = {r[0]: r[1] or "" for r in rows}
    whole = Tokenizer.from_file(path)
    tokens = token_table.read_tokens(spark, folder, "ids")
    found = {r["doc_id"]: r for r in tokens.collect()}
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_table.with_checksums(tokens).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*whole.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), ids) and sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(found) == len(rows)

    files = sorted(f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".parquet"))
    assert len(files) > 3
    group = pq.ParquetFile(os.path.join(folder.removeprefix("file:"), files[0])).metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["doc_id"].has_column_index and columns["ids"].has_offset_index


def test_lengths_are_read_without_ids(spark, docs):
    folder = new_run_folder(spark, "tokens")
    token_table.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plan = token_table.read_tokens(spark, folder).where("doc_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan and "EqualTo(doc_id,5)" in plan


def test_empty_tables(spark, docs):
    none, folder = docs.limit(0), new_run_folder(spark, "tokens")
    token_table.write_tokens(none, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = token_table.with_checksums(token_table.read_tokens(spark, folder, "ids")), filter_audit.audit_filters(none, labels), source_audit.divergences(none)
    assert [r.count() for r in results] == [0, 0, 0]
