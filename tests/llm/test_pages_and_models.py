"""Archives, URL judgement, vector search and classifiers on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import quality, toxicity, url_templates, vector_search, web_archive
from lakeshift.llm.labelled import held_out
from lakeshift.storage import new_run_folder


@pytest.mark.parametrize("long_payload", [web_archive.LONG_PAYLOAD, 110])
def test_archives_round_trip(spark, monkeypatch, long_payload):
    monkeypatch.setattr(web_archive, "LONG_PAYLOAD", long_payload)
    big = "WARC/1.1\r\n\r\n" * 20
    html = [None, "", "é" * 60, "é" * 60, "x" * 99, "x" * 99, big, big, "é" * 60]
    rows = [(i, f"http://h.org/{i % 3}" if i else None, h) for i, h in enumerate(html)]
    folder = new_run_folder(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, F.timestamp_seconds("page_id"))
    index = web_archive.merge_index(web_archive.read_archives(spark, folder)).orderBy("index_range", "index_position").collect()
    assert [tuple(r)[:3] for r in index] == sorted(tuple(r)[:3] for r in index) and len(index) == len(rows)
    for r in index:
        data = (html[r["page_id"]] or "").encode()
        first = html.index(html[r["page_id"]]) if len(data) >= 100 else r["page_id"]
        revisit = first != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if revisit else ("response", None))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree(runs):
    rng = random.Random(runs)
    lists = [sorted(rng.randint(0, 50) for _ in range(rng.randint(0, 20))) for _ in range(runs)]
    assert list(web_archive.LoserTree([list(x) for x in lists])) == sorted(sum(lists, []))


def test_rules_and_templates(spark):
    rules = [url_templates.Rule(*r) for r in (("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "a.org", "/bad/1"))]
    urls = {
        "http://A.ORG/es/x?q#f": ("a.org", "/es/x", "a.org/es/", "block"), "http://sub.a.org/en/": ("sub.a.org", "/en/", "org/", "allow"),
        "http://xorg/es/": ("xorg", "/es/", None, "allow"), "no scheme": ("", "", None, "allow"), "s://b.org?x/y": ("b.org", "", None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(urls)] + [(9, None)] + [(100 + i, f"http://a.org/bad/{i}") for i in range(1, 20)]
    found = {r["page_id"]: tuple(r)[1:] for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values()) and found[9] == ("", "", None, "allow")
    assert len(found) == len(rows)


def test_unjudged_pages_follow_their_template(spark):
    rules = [url_templates.Rule("block", "h.com", "/ads/1"), url_templates.Rule("allow", "h.com", "/news/1")]
    rows = [(i, f"http://h.com/{'ads' if i % 2 else 'news'}/{1 + i // 2 % 2}{i}") for i in range(400)]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert all((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in judged)


@pytest.mark.parametrize("others", [0, 40, 60])
def test_unrelated_sections_do_not_change_a_verdict(spark, others):
    rules = [url_templates.Rule("block", "h.com", "/shop/ads/1"), url_templates.Rule("allow", "h.com", "/shop/news/1")]
    rules += [url_templates.Rule("allow", "h.com", f"/{chr(97 + i // 26)}{chr(97 + i % 26)}/1") for i in range(others)]
    paths = [f"/shop/{'ads' if i % 2 else 'news'}/{1 + i // 2 % 2}{i}/item/page/{i}" for i in range(200)]
    paths += [f"/{chr(97 + i // 26)}{chr(97 + i % 26)}/{1 + k % 2}{k}" for i in range(others) for k in range(30)]
    paths += [f"/shop/{a}{b}/about" for a in "abcdefgh" for b in "xyz"]
    rows = [(i, f"http://h.com{path}") for i, path in enumerate(paths)]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert len(judged) == len(rows) and all((r["verdict"] == "block") == r["path"].startswith("/shop/ads/") for r in judged)


def test_templates_keep_large_branches_and_follow_paths(spark, monkeypatch):
    monkeypatch.setattr(url_templates, "BRANCH_PAGES", 3)
    rows = [("h", ["user", name, "posts", "*"], 1) for name in "abcd"] + [("h", ["user", "a", "likes"], 1), ("h", ["about"], 1), ("h", [], 9), ("g", ["x", "y"], 2)]
    found = url_templates.path_templates(spark.createDataFrame(rows, "host string, segments array<string>, pages long")).collect()
    got = {(r["host"], *r["segments"]): r["template"] for r in found}
    assert len(found) == len(rows) and got["h", "user", "b", "posts", "*"] == ["user", "*", "posts", "*"]
    assert (got["h", "about"], got["h",], got["g", "x", "y"], got["h", "user", "a", "likes"]) == (["*"], [], [], ["user", "*", "*"])


def test_top_k(spark, monkeypatch):
    for name, small in (("GROUP_QUERIES", 3), ("BLOCK_QUERIES", 2), ("PART_VECTORS", 40)):
        monkeypatch.setattr(vector_search, name, small)
    rng = np.random.default_rng(0)
    data = rng.normal(size=(160, 6)) + 3 * rng.integers(0, 4, (160, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(200, data[3].tolist()), (201, None), (202, [1.0, None]), (203, [float("nan")] * 6)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(map(tuple, vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 5).collect()))
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows[:161]}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert got == sorted(want)
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def _sentences(rng, count):
    return [" ".join(rng.choice(["stone", "river", "cloud", "green", "walks", "over"]) for _ in range(rng.randint(5, 90))) for _ in range(count)]


def test_toxicity_knows_unseen_spellings():
    rng = random.Random(3)
    clean = _sentences(rng, 300)
    toxic = [t.replace(" ", f" zorgle{rng.choice('abcdefgh')} ", 1) for t in _sentences(rng, 300)]  # zorgle: a made-up insult
    model = toxicity.fit(clean + toxic, np.array([0] * 300 + [1] * 300))
    scores = model.scores(pa.array([*_sentences(rng, 50), *(f"{t} zorgles" for t in _sentences(rng, 50)), "", None], pa.string()))
    assert (scores[:50] < 0.3).all() and (scores[50:100] >= 0.3).mean() > 0.9 and np.isfinite(scores).all()


def test_quality_sees_spoilt_passages():
    rng = random.Random(4)
    good = _sentences(rng, 200)
    bad = [t + " " + " ".join(f"{w}$$$" for w in t.split()) for t in _sentences(rng, 200)]
    model = quality.fit(good[:150] + bad[:150], np.array([1] * 150 + [0] * 150))
    scores = model.scores(pa.array([*good[150:], *bad[150:], "", None], pa.string()))
    assert (scores[:50] >= 0.5).mean() > 0.95 and (scores[50:100] < 0.5).mean() > 0.95 and np.isfinite(scores).all()
    assert len(quality.fit([], np.array([])).scores(pa.array(["x"]))) == 1


def test_toxicity_learns_from_given_labels_only(spark):
    rng = random.Random(9)
    texts = [t + (f" zorgle{rng.choice('abcdefgh')}" if i % 3 == 0 else "") for i, t in enumerate(_sentences(rng, 300))]  # a made-up insult
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(901, None)], "doc_id long, toxic int")
    out = held_out(2, 4)
    scores = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit_on(docs, labels.where(~out))).withColumn("out", out).collect()}
    assert len(scores) == 302 and all(r["out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scores.items())
    right = [(r["score"] >= 0.3) == (i % 3 == 0) for i, r in scores.items() if i < 300 and r["out"]]
    assert len(right) > 50 and np.mean(right) > 0.9
    unlearnt = toxicity.fit_on(docs, labels.limit(0))
    assert toxicity.score(docs, unlearnt).where("score BETWEEN 0 AND 1").count() == 302 and toxicity.score(docs.limit(0), unlearnt).count() == 0
