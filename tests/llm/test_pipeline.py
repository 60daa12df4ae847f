"""The corpus pipeline from documents to packed sequences, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_all_columns(spark, tmp_path):
    rng = random.Random(8)
    names = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    words = lambda n: " ".join(rng.choice(names) for _ in range(n))
    texts = {k: words(rng.randrange(80, 300)) for k in range(60)}
    toxic = {k: f"{words(20)} stupid idiot {words(20)} pathetic worthless moron {words(20)}" for k in range(100, 130)}
    item, passage = words(30), words(90)
    texts |= toxic
    texts[200] = texts[3]
    texts[201] = texts[4].replace(" ", "  ") + " more"
    texts[202], texts[203] = f"{words(90)} {passage} {words(90)}", f"{words(80)} {passage} {words(100)}"
    texts[204] = f"{words(50)} {item} {words(50)}"
    texts[205] = None
    rows = [(k, t, "en", "web", len(t or ""), 1.5, k, "x", "y", True) for k, t in texts.items()]
    kind = "doc_id long, text string, lang string, source string, n_chars long, score double, n_bytes int, toxicity string, repeated string, first boolean"
    spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, int(k in toxic)) for k in texts if k < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept, last = {}, docs
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, last = last, stage(spark, last, str(tmp_path))
        last.write.parquet(str(tmp_path / f"stage-{k}"))
        last = spark.read.parquet(str(tmp_path / f"stage-{k}"))
        kept[name] = {r.doc_id for r in last.select("doc_id").collect()}
        if name != "packing":
            assert last.schema == before.schema
            changed = last.join(before, [c for c in docs.columns if c not in ("text", "n_chars")], "left_anti")
            assert changed.isEmpty()
        if name == "repeated passages":
            cut = {r.doc_id: r for r in last.where("doc_id in (202, 203)").collect()}
            assert cut[202].text == texts[202] and passage not in cut[203].text
            assert cut[203].n_chars == len(cut[203].text) < len(texts[203]) - 300
    assert kept["toxicity"] == texts.keys() - toxic.keys()
    assert kept["near duplicates"] == kept["toxicity"] - {200, 201}
    assert kept["repeated passages"] == kept["near duplicates"]
    assert kept["benchmark decontamination"] == kept["repeated passages"] - {204}
    assert kept["packing"] == kept["benchmark decontamination"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept["packing"]
