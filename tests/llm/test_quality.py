"""Quality scores on held-out documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tripline.llm import quality


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(words):
        return ". ".join(" ".join(rng.choices(vocabulary, k=rng.randint(4, 12))).capitalize() for _ in range(words // 8 + 1)) + "."

    junk = (
        lambda: f"{rng.choice(vocabulary)} " * rng.randint(20, 80),
        lambda: " ".join(w + rng.choice(["###", "$$$", "%%"]) for w in rng.choices(vocabulary, k=60)),
        lambda: prose(60).upper().replace(" ", "!! "),
    )
    return [(i, prose(rng.randint(1, 200)) if i % 4 else rng.choice(junk)(), "x", 7) for i in range(900)]


def test_held_out_documents_and_odd_rows(spark, texts):
    odd = [(None, "Lone text without an id.", "x", 7), (5000, None, "x", 7), (5001, "", None, 7), (5002, "long " * 30000, "x", 7), (3, texts[3][1], "x", 7)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string, s1 string, `row` int")
    labels = spark.createDataFrame([*[(i, int(i % 4 > 0)) for i in range(600)], (None, 1), (2, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = quality.with_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "s1", "row", "score"]
    rows = scored.collect()
    assert len(rows) == len(texts) + len(odd) and all(0 <= r.score <= 1 and r.row == 7 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    assert sum((scores[i] >= 0.5) == (i % 4 > 0) for i in range(600, 900)) >= 294
    assert scores[5000] == scores[5001] and scores[5002] < 0.5
    # The expressions give what the rules say when applied one by one.
    found = docs.select("doc_id", *[c.alias(n) for n, c in quality.text_statistics(F.col("text")).items()]).filter("doc_id < 50").collect()
    for r in found:
        odds = model.bias + sum(w for rule, w in model.rules if all(low < r[n] <= high for n, (low, high) in rule.items()))
        assert math.isclose(scores[r.doc_id], 1 / (1 + math.exp(-odds)))


def test_without_labels_of_both_classes(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, s1 string, `row` int")
    good = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    share = lambda labels: quality.with_quality(docs, quality.fit_quality(docs, labels)).agg(F.min("score"), F.max("score")).first()
    assert min(share(good)) > 0.99 and max(share(good.limit(0))) < 0.01
    assert quality.with_quality(docs.limit(0), quality.fit_quality(docs, good)).count() == 0


def test_statistics_of_a_text(spark):
    text = "One two two two. ABC 12!\n##\n##"
    found = spark.createDataFrame([(text,)], "text string").select(*[c.alias(n) for n, c in quality.text_statistics(F.col("text")).items()]).first()
    assert found["words"] == 8 and found["different words"] == 6 / 8 and found["different lines"] == 2 / 3
    assert found["calls a word"] == 1 / 8 and found["stops a word"] == 1 / 8 and found["signs a word"] == 6 / 8
    assert found["capitals"] == 4 / len(text) and found["digits"] == 2 / len(text) and found["words said twice"] == 1 / 8
