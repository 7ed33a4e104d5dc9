"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tripline.llm import spelling

LONG = "é" + "ab" * 60


def edits(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, found by trying all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeionrstÿà", k=rng.randint(5, 9))) for _ in range(60)]
    rows = []
    for _ in range(300):
        words = rng.choices(stems, weights=[2 ** (i % 9) for i in range(60)], k=40)
        for i in rng.sample(range(40), 8):
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "a", "n", words[i][at] * 2]) + words[i][at + 1 :]
        rows.append(rng.choice([" ", ", ", " 日本 "]).join(words).replace("a", "A"))
    return [*rows, *[f"{LONG} {LONG}"] * 9, *[LONG[:-1]] * 5, None, "", "  ", "ÀÀÀÀÀÀ", rows[0], rows[0]]


@pytest.mark.parametrize("block_rows", [7, 20_000])
def test_near_words_equal_a_comparison_of_all_pairs(spark, texts, block_rows):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    counts = Counter()
    for text in texts:
        for run in "".join(c if c.isalpha() and c < "Ā" else " " for c in text or "").split():
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    words = spelling.word_counts(docs)
    assert {r.word: r.n for r in words.collect()} == counts
    found = {r.word: r[1:] for r in spelling.near_words(words, block_rows).collect()}
    want = {}
    for word in counts:
        if near := [x for x in counts if edits(word, x)]:
            best = min(near, key=lambda x: (-counts[x], x))
            want[word] = (len(near), best, counts[best])
    assert found == want


def test_forms_are_followed_to_the_last(spark):
    words = {"planet": 5, "planets": 30, "planetss": 200, "plamet": 6, "other": 50, "lonely": 7, "rarely": 4}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in words.items()], "text string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "planet": ("planets", "planetss", 5, 2, 30),
        "planets": ("planetss", "planetss", 30, 2, 200),
        "planetss": (None, "planetss", 200, 1, None),
        "plamet": (None, "plamet", 6, 1, None),
        "lonely": (None, "lonely", 7, 0, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, times=1)
