"""Quality scores from a sparse ensemble of rules over text statistics, run as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.pages import BoostedTrees

#: A rule holds where every named statistic is over its first bound and not over its second.
Rule = dict[str, tuple[float, float]]


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that tell what a whole text looks like; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = lambda part: F.length(part).cast("double")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1.0))
    parts = F.split(text, r"\s+")
    words, lines = F.size(parts).cast("double"), F.split(text, r"\n")
    signs = F.regexp_replace(text, r"[\p{L}\p{M}\p{Nd}\s]+", "")
    said_twice = F.regexp_count(text, F.lit(r"\s(\S++)(?=\s\1\s)")).cast("double")
    return {
        "words": words,
        "letters a word": share(size(text) - size(signs), words),
        "capitals": share(size(F.regexp_replace(text, r"[^A-Z\u00C0-\u00DE]+", "")), size(text)),
        "digits": share(size(F.regexp_replace(text, "[^0-9]+", "")), size(text)),
        "signs a word": share(size(signs), words),
        "calls a word": share(size(signs) - size(F.translate(signs, "!?", "")), words),
        "stops a word": share(size(signs) - size(F.translate(signs, ".,;:", "")), words),
        "words a line": words / F.size(lines),
        "different words": F.size(F.array_distinct(parts)) / words,
        "different lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words said twice": share(said_twice, words),
    }


@dataclass
class QualityModel:
    """Rules with their weights, and the log-odds of good quality where no rule holds."""

    bias: float
    rules: list[tuple[Rule, float]]


def _paths(trees: BoostedTrees, names: list[str], cuts: np.ndarray) -> list[Rule]:
    """Every way from a tree's root to a node below it, as one rule; equal rules once."""
    found: dict[tuple, Rule] = {}
    for splits in trees.splits:
        ways: list[Rule] = [{}]
        for feature, cut in splits:
            name, bound = names[feature], float(cuts[feature, cut])
            ways = [
                {**way, name: (max(low, bound), high) if over else (low, min(high, bound))}
                for way in ways
                for low, high in [way.get(name, (-np.inf, np.inf))]
                for over in (False, True)
            ]
            ways = [way for way in ways if way[name][0] < way[name][1]]
            found |= {tuple(sorted(way.items())): way for way in ways}
    return list(found.values())


def _holds(rules: list[Rule], values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    every = [np.logical_and.reduce([(values[n] > low) & (values[n] <= high) for n, (low, high) in r.items()]) for r in rules]
    return np.column_stack([np.ones(size), *every]).astype(float)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> np.ndarray:
    """Logistic weights with an absolute penalty on all but the first, by accelerated proximal steps."""
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        moved = ahead - rate * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 16000, penalties: tuple[float, ...] = (0.01, 0.003, 0.001, 0.0003)
) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of those documents.

    Fits on at most ``max_labelled`` labelled documents, chosen by a hash of their ids. Boosted
    trees over the texts' statistics give the rules, and a lasso keeps few of them. Of
    ``penalties``, the one is taken that predicts every fourth of these documents best from the
    others. Without labels of both classes, every score is the share of good ones, or 0.
    """
    chosen = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # At most max_labelled rows of two numbers are sent, so that no text is shuffled.
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = text_statistics(F.col("text"))
    table = read.select("doc_id", "good", *[c.alias(name) for name, c in statistics.items()]).toPandas()
    table = table.sort_values(["doc_id", *statistics]).reset_index(drop=True)
    good, names = table["good"].to_numpy(float), list(statistics)
    if not 0 < good.sum() < len(good):
        share = np.clip(good.mean() if len(good) else 0.0, 1e-9, 1 - 1e-9)
        return QualityModel(float(np.log(share / (1 - share))), [])
    values = {name: table[name].to_numpy(float) for name in names}
    # Fifteen cuts leave a sixteenth of the rows between neighbours.
    cuts = np.array([np.quantile(values[name], np.arange(1, 16) / 16) for name in names])
    steps = np.column_stack([np.searchsorted(c, values[n]) for n, c in zip(names, cuts, strict=True)]).astype(np.uint8)
    rules = _paths(BoostedTrees.fitted(steps, good, trees=30, depth=3), names, cuts)
    x, held = _holds(rules, values), np.arange(len(good)) % 4 == 0

    def loss(penalty: float) -> float:
        odds = x[held] @ lasso_logistic(x[~held], good[~held], penalty)
        return float(np.logaddexp(0, np.where(good[held] == 1, -odds, odds)).mean())

    weights = lasso_logistic(x, good, min(penalties, key=loss))
    return QualityModel(float(weights[0]), [(r, float(w)) for r, w in zip(rules, weights[1:], strict=True) if abs(w) > 1e-3])


def _probability(model: QualityModel, found: dict[str, Column]) -> Column:
    """The model's rules as conditions on columns that hold the statistics."""
    odds = F.lit(model.bias)
    for rule, weight in model.rules:
        over = [found[name] > low for name, (low, _) in rule.items() if low > -np.inf]
        under = [found[name] <= high for name, (_, high) in rule.items() if high < np.inf]
        odds = odds + F.when(reduce(and_, over + under), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that each text is of good quality; a null text counts as empty.

    Every input row returns once with all its columns; one named ``score_col`` is replaced.
    """
    statistics = text_statistics(F.col(text_col))
    columns = {name: f"s{i}" for i, name in enumerate(statistics)}
    kept = [c for c in docs.columns if c != score_col]
    # The whole row is one column here, so that no name can clash with the statistics, which are taken once a text.
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    taken = docs.select(row, *[c.alias(columns[n]) for n, c in statistics.items()])
    score = _probability(model, {n: F.col(c) for n, c in columns.items()})
    return taken.select(*[F.col("row").getField(c).alias(c) for c in kept], score.alias(score_col))
