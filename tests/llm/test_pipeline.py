"""The five stages from raw documents to packed sequences, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from lakeshift.storage import new_run_folder


def test_stages_take_effect(spark):
    rng = random.Random(11)
    words = ["stone", "river", "cloud", "green", "walks", "over", "seven", "lamps", "quiet", "north", "bridge", "early"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) for _ in range(240)]
    toxic = set(range(0, 240, 4))
    texts = [t.replace(" ", " zorgle ", 1) if i in toxic else t for i, t in enumerate(texts)]  # zorgle: a made-up insult
    texts[1:60:4] = [f"{t}\nread more on our site" for t in texts[1:60:4]]
    texts[101:110:4] = [texts[97]] * 3
    folder = new_run_folder(spark, "corpus")
    rows = [(i, t, "en", f"site{i % 7}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    clean = {r["doc_id"] for r in kept["toxicity"]}
    assert len(clean & toxic) <= 3 and len(clean - toxic) >= 0.95 * 180
    assert sum("read more" in r["text"] for r in kept["line_dedup"]) == 1
    copies = {97, 101, 105, 109}
    assert len(copies & {r["doc_id"] for r in kept["near_dedup"]}) == 1
    assert {r["doc_id"] for r in kept["packing"]} == {r["doc_id"] for r in kept["mixing"]} <= {r["doc_id"] for r in kept["near_dedup"]}
