"""The stages of the pipeline one after the other, over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    plain = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(800)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=120)
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(120), rng.choice(["blorgface", "snivelwit"]))  # invented insults
        rows.append((i, " ".join(words), "en", "a" if i % 3 else "b", 0))
    rows.append((700, rows[1][1], "en", "a", 0))
    rows.append((701, rows[2][1] + ' password = "abcdefgh12345678"', "en", None, None))
    rows += [(702, None, None, "a", 0), (703, "", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.settled(stage(spark, docs, str(tmp_path)))
        if name != "encoding":
            assert out.columns == docs.columns
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
        if name == "secrets":
            assert out.filter("text like '%abcdefgh12345678%'").count() == 0
        docs = out
    clean = {i for i in range(600) if i % 5}
    assert len(kept["toxicity"] & clean) >= 475 and len(kept["toxicity"] - clean - {700, 701, 702, 703}) <= 5
    assert kept["near copies"] >= (kept["toxicity"] & clean) and 700 not in kept["near copies"]
    assert kept["secrets"] == kept["mixing"] == kept["encoding"] == kept["near copies"]


def test_near_copies_are_told_apart_without_ids(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeioulnrst", k=6)) for _ in range(400)) for _ in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (5, texts[5])]
    rows += [(4, texts[5]), (None, texts[3]), (6, texts[6]), (6, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    want = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (4, texts[5]), (6, texts[6])]
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
