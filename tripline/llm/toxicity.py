"""Toxicity scores from a pair of Kneser-Ney language models, one per class."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import settled

WORD = re.compile(r"\w+")
#: Stands for "whatever follows" in the key of a word's backoff weight.
ANY = np.int64(1)


class WordHashes(dict):
    """The 64-bit hash of each word; forgets all words when it holds a million."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words)).view(np.int64)


def _joined(first: np.ndarray, word: np.ndarray | np.int64) -> np.ndarray:
    """One key for a word and what follows it."""
    return first * np.int64(-7046029254386353131) + word


@dataclass
class ToxicityModel:
    """How much likelier the toxic model finds each expression than the ordinary one, and what that means.

    ``keys`` are sorted hashes of words, of word pairs, and of words as the first of an
    unknown pair; ``ratios`` are their log-likelihood ratios and ``unknown`` is that of other
    words. ``weights`` turn the evidence of a text into a probability.
    """

    keys: np.ndarray
    ratios: np.ndarray
    unknown: float
    window: int
    weights: np.ndarray

    def _ratio(self, keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], otherwise)

    def evidence(self, words: np.ndarray) -> tuple[float, float]:
        """Log-likelihood ratio a word, in the most toxic window and over the whole text, from the words' hashes."""
        if not len(words) or not len(self.keys):
            return 0.0, 0.0
        first = np.r_[np.int64(0), words[:-1]]
        alone = self._ratio(_joined(first, ANY), 0.0) + self._ratio(words, self.unknown)
        sums = np.r_[0.0, np.cumsum(self._ratio(_joined(first, words), alone))]
        size = min(self.window, len(words))
        return float((sums[size:] - sums[:-size]).max() / self.window), float(sums[-1] / len(words))

    def evidences(self, texts: pd.Series) -> np.ndarray:
        hashes = WordHashes()
        return np.array([self.evidence(hashes.of(t)) for t in texts], dtype=float).reshape(-1, 2)

    def scores(self, texts: pd.Series) -> pd.Series:
        """A probability of being toxic for each text."""
        return pd.Series(_sigmoid(self.evidences(texts) @ self.weights[1:] + self.weights[0]), dtype=float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (constant first) of a lightly damped logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    damping = np.diag([1e-6] + [1e-3] * (x.shape[1] - 1))
    for _ in range(50):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damping, x.T @ (y - p) - damping @ weights)
        weights += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _triples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different runs of three words of each class in about a million words at a time, as hashes."""
    hashes = WordHashes()
    for toxic, texts in ((t, rows["text"]) for frame in frames for t, rows in frame.groupby("toxic")):
        held, size = [], 0
        for place, text in enumerate(texts, 1):
            words = np.r_[np.zeros(2, np.int64), hashes.of(text)]
            held.append(np.column_stack([words[:-2] >> 32, words[1:-1], words[2:]]))
            size += len(words)
            if size >= 1_000_000 or place == len(texts):
                found = pd.DataFrame(np.concatenate(held), columns=["before", "first", "word"]).drop_duplicates()
                yield found.assign(toxic=toxic)
                held, size = [], 0


def _expressions(pairs: DataFrame, discount: float, max_terms: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Keys and log-likelihood ratios of all expressions that tell the classes apart, and that of unknown words."""
    words = settled(
        pairs.groupBy("word").agg(*[F.count_if(F.col(c) > 0).cast("double").alias(f"w_{c}") for c in ("toxic", "ordinary")])
    )
    given = lambda n: F.least(n, F.lit(float(discount)))
    sums = words.agg(
        *[F.sum(f"w_{c}") for c in ("toxic", "ordinary")], *[F.sum(given(f"w_{c}")) for c in ("toxic", "ordinary")], F.count("*")
    ).first()
    if not sums[0] or not sums[1]:
        return np.empty(0, np.int64), np.empty(0), 0.0
    left = {c: 1 - (sums[i] - sums[i + 2]) / (sums[i] + 1) for i, c in enumerate(("toxic", "ordinary"))}
    shared = (given("w_toxic") + given("w_ordinary") + 1) / (sums[2] + sums[3] + sums[4] + 1)
    alone = {
        c: (F.col(f"w_{c}") - given(f"w_{c}")) / (sums[i] + 1) + left[c] * shared for i, c in enumerate(("toxic", "ordinary"))
    }
    firsts = pairs.groupBy("first").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("toxic", "ordinary")],
        *[F.sum(given(c)).alias(f"given_{c}") for c in ("toxic", "ordinary")],
    )
    firsts = settled(firsts.filter("all_toxic > given_toxic or all_ordinary > given_ordinary"))
    backs_off = {c: (F.col(f"given_{c}") + 1) / (F.col(f"all_{c}") + 1) for c in ("toxic", "ordinary")}
    after = {c: (F.col(c) - given(c)) / (F.col(f"all_{c}") + 1) + backs_off[c] * alone[c] for c in ("toxic", "ordinary")}
    ratio = lambda chance: F.log(chance["toxic"] / chance["ordinary"]).alias("ratio")
    often = lambda a, b: (F.col(a) > discount) | (F.col(b) > discount)
    none = F.lit(None).cast("long")
    known = words.filter(often("w_toxic", "w_ordinary"))
    following = pairs.filter(often("toxic", "ordinary")).join(words, "word").join(firsts, "first")
    terms = (
        known.select(none.alias("first"), "word", ratio(alone), (F.col("w_toxic") + F.col("w_ordinary")).alias("n"))
        .union(firsts.select("first", none, ratio(backs_off), F.col("all_toxic") + F.col("all_ordinary")))
        .union(following.select("first", "word", ratio(after), F.col("toxic") + F.col("ordinary")))
    )
    found = terms.orderBy(F.desc("n"), "first", "word").limit(max_terms).select("first", "word", "ratio").toArrow()
    first, word = (found[c].fill_null(0).to_numpy() for c in ("first", "word"))
    follows, leads = found["first"].is_valid().to_numpy(), found["word"].is_null().to_numpy()
    keys = np.where(follows, _joined(first, np.where(leads, ANY, word)), word)
    order = np.argsort(keys)
    return keys[order], found["ratio"].to_numpy()[order], float(np.log(left["toxic"] / left["ordinary"]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window: int = 2,
    discount: float = 5,
    ordinary_each: float = 8,
    max_ordinary: int = 16000,
    max_calibrating: int = 4000,
    max_terms: int = 4_000_000,
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of those documents.

    A quarter of the labelled documents, at most ``max_calibrating``, turn likelihood ratios
    into probabilities. Of the others, all toxic ones are counted and up to ``ordinary_each``
    times as many ordinary ones, chosen by a hash of their ids: about ``max_ordinary``, or as many as
    there are toxic ones if these are more. So both models grow with the labels.

    Each model gives the chance of a word after the one before it. As Kneser-Ney smoothing has
    it, a pair of words counts by how many different words it follows, and so does a single
    word; copies of a document and repeated lines add nothing. A pair gives up to
    ``discount`` of its count to the single words, and these give as much to a distribution that
    both classes share. An expression that is rare in both so says nothing about the class.
    The model keeps expressions that exceed the discount, the ``max_terms`` most frequent
    (16 bytes each) if there are more. Without labels of both classes, every score
    is the share of toxic labels, or 0.
    """
    chosen = settled(
        labels.filter("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrates")), F.lit(4)) == 0)
    )
    toxic, all_labels = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    wanted = min(ordinary_each * toxic, max(max_ordinary, toxic))
    share = min(1.0, wanted / max(all_labels - toxic, 1))
    taken = F.pmod(F.xxhash64("doc_id", F.lit("counts")), F.lit(1_000_000)) < int(share * 1_000_000)
    texts = docs.select("doc_id", "text").filter("text is not null")
    # Spark sends the ids to all tasks while their table is small, so that no text is shuffled.
    counted = settled(chosen.filter(~F.col("calibrates") & ((F.col("toxic") == 1) | taken)).select("doc_id", "toxic"))
    pairs = settled(
        texts.join(counted, "doc_id")
        .select("toxic", "text")
        .mapInPandas(_triples, "before long, first long, word long, toxic int")
        .repartition("first", "word")
        .groupBy("first", "word", "before")
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("ordinary"))
        .groupBy("first", "word")
        .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("ordinary").cast("double").alias("ordinary"))
    )
    model = ToxicityModel(*_expressions(pairs, discount, max_terms), window, np.zeros(3))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.evidences(texts)))

    calibrating = settled(
        chosen.filter("calibrates").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_calibrating).select("doc_id", "toxic")
    )
    held = texts.join(F.broadcast(calibrating), "doc_id").select("toxic", evidence("text").alias("evidence")).toPandas()
    y = held["toxic"].to_numpy(float)
    if 0 < y.sum() < len(y):
        model.weights = _fit_logistic(np.array(held["evidence"].tolist()), y)
    else:
        share = toxic / max(all_labels, 1)
        model.weights[0] = np.log((share + 1e-9) / (1 - share + 1e-9))
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that each text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return score(text)
