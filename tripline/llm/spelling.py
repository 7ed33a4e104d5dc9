"""Groups words with their likely right spelling, through a trie of letter counts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import settled

# Letters by their Latin-1 codes, after A-Z became a-z.
WORD = re.compile(rb"[a-z\xc0-\xff]+")
#: Letters are counted in this many groups, by their codes modulo this number.
GROUPS = 16
#: Groups are ordered by coarse groups, by codes modulo this number. Words with equal counts in the first three of these
#: stand in one block.
COARSE, BLOCK_GROUPS = 4, 3
#: Longer words are compared one by one, so that one does not widen a whole table.
WIDE = 48
#: Words that are searched for at a time.
VISITORS = 20_000
GROUP = ["block", "part"]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word stands in all texts: ``word`` and ``n``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have none.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(WORD.findall(text.encode("latin-1", "replace").lower()))
                if len(found) > 200_000:
                    yield _table(found)
                    found.clear()
        yield _table(found)

    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(found: Counter[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"word": _text(found), "n": pd.Series(list(found.values()), dtype="int64")})


def _text(words: Iterable[bytes]) -> pd.Series:
    return pd.Series([w.decode("latin-1") for w in words], dtype=object)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """A row for each word: how many of its letters fall in each group."""
    if not words:
        return np.zeros((0, GROUPS), np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = np.frombuffer(b"".join(words), np.uint8) % GROUPS
    groups = letters % COARSE * (GROUPS // COARSE) + letters // COARSE
    return np.bincount(owner * GROUPS + groups, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def differ_by_one(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at + 1 :] == b[at:] or a[at:] == b[at + 1 :])


def _rows_differ_by_one(a: np.ndarray, b: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``differ_by_one`` for rows of letters that end in zeros; ``more`` says by how many letters ``b`` is longer."""
    near = (more == 0) & ((a != b).sum(axis=1) == 1)
    uneven = np.flatnonzero(np.abs(more) == 1)
    if len(uneven):
        longer = more[uneven, None] < 0
        long, short = np.where(longer, a[uneven], b[uneven]), np.where(longer, b[uneven], a[uneven])
        first = (long != short).argmax(axis=1)
        behind = np.arange(a.shape[1] - 1) >= first[:, None]
        near[uneven] = ~((long[:, 1:] != short[:, :-1]) & behind).any(axis=1)
    return near


@dataclass
class CountTrie:
    """A trie over the letter counts of words: level by level, one group's count.

    ``children`` has, for each level, the sorted codes ``parent * span + count`` of its
    nodes, a node's number being its place. ``first`` tells where each leaf's words begin.
    """

    words: list[bytes]
    children: list[np.ndarray]
    first: np.ndarray
    span: int

    @classmethod
    def of(cls, words: list[bytes]) -> CountTrie:
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        words, counts = [words[i] for i in order], counts[order]
        span, node, children = int(counts.max(initial=0)) + 2, np.zeros(len(words), np.int64), []
        for level in range(GROUPS):
            codes, node = np.unique(node * span + counts[:, level], return_inverse=True)
            children.append(codes)
        first = np.searchsorted(node, np.arange(len(children[-1]) + 1))
        return cls(words, children, first, span)

    def near(self, words: list[bytes], most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of ``words`` and one of the trie's that differ by one letter, as places in both lists.

        Changing one letter adds one to at most one group and takes one from at most one.
        So the search goes down the trie with that surplus and that deficit to spend, and
        compares the words of the leaves that it reaches, ``most`` pairs at a time.
        """
        counts = letter_counts(words)
        letters, own_letters = _letters(words, self.words)
        sizes_a, sizes_b = (np.fromiter(map(len, w), np.int64, len(w)) for w in (words, self.words))
        long_a, long_b = sizes_a > WIDE, sizes_b > WIDE
        any_long = long_a.any() or long_b.any()
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        everyone = np.arange(len(words))
        open_nodes = [(0, everyone, np.zeros(len(words), np.int64), 1, 1)]
        while open_nodes:
            level, who, node, surplus, deficit = open_nodes.pop()
            if level == GROUPS:
                sizes = self.first[node + 1] - self.first[node]
                cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0))
                for part in np.split(np.arange(len(who)), cuts):
                    size = sizes[part]
                    a = np.repeat(who[part], size)
                    b = np.arange(size.sum()) + np.repeat(self.first[node[part]] - np.cumsum(size) + size, size)
                    near = _rows_differ_by_one(letters[a], own_letters[b], sizes_b[b] - sizes_a[a])
                    for i in np.flatnonzero(long_a[a] | long_b[b]) if any_long else ():
                        near[i] = differ_by_one(words[a[i]], self.words[b[i]])
                    found_a.append(a[near])
                    found_b.append(b[near])
                continue
            codes = self.children[level]
            for change in (0, *[1] * surplus, *[-1] * deficit):
                count = counts[who, level] + change
                code = node * self.span + count
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                there = (codes[at] == code) & (count >= 0) & (count < self.span)
                if there.any():
                    open_nodes.append((level + 1, who[there], at[there], surplus - (change > 0), deficit - (change < 0)))
        return np.concatenate(found_a), np.concatenate(found_b)


def _letters(*lists: list[bytes]) -> list[np.ndarray]:
    """The letters of each list's words as rows of one width that end in zeros; words of over ``WIDE`` letters are all zeros."""
    short = [[w if len(w) <= WIDE else b"" for w in words] for words in lists]
    width = max((len(w) for words in short for w in words), default=0) + 1
    return [np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width) for words in short]


def _with_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each word's own block and all blocks that can hold a word one letter away."""
    steps = np.eye(BLOCK_GROUPS, dtype=np.int64)
    moves = [0 * steps[0], *steps, *-steps, *[x - y for x in steps for y in steps if (x != y).any()]]
    for frame in frames:
        counts = letter_counts([w.encode("latin-1") for w in frame["word"]])
        top = counts.reshape(len(counts), COARSE, GROUPS // COARSE).sum(axis=2)[:, :BLOCK_GROUPS]
        # Twenty bits a group; counts beyond them start anew, which only lets blocks share a number.
        number = lambda counts: (counts & 0xFFFFF) @ (1 << 20 * np.arange(BLOCK_GROUPS))
        yield frame.assign(block=number(top), visits=list(np.column_stack([number(top + m) for m in moves])))


def _meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words that visit a part of a block with those that live there, which come first.

    Visitors are searched for many at a time, as a search costs little more for many than for one.
    """
    here, residents, counts, trie, waiting = None, [], [], None, []

    def searched() -> pd.DataFrame:
        nonlocal trie, waiting, n, rank
        if trie is None:
            trie = CountTrie.of(residents)
            often = dict(zip(residents, counts, strict=True))
            n = np.array([often[w] for w in trie.words])
            rank = np.argsort(np.argsort(np.array(trie.words, dtype=object)))
        a, b = trie.near(waiting)
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        who, first, near = np.unique(a, return_index=True, return_counts=True)
        best = b[first]
        found = {"word": _text(waiting[i] for i in who), "near": near, "best_n": n[best], "best": _text(trie.words[i] for i in best)}
        waiting = []
        return pd.DataFrame(found)

    n = rank = np.zeros(0, np.int64)
    for frame in frames:
        for key, rows in frame.groupby([*GROUP, "visitor"], sort=False):
            words = [w.encode("latin-1") for w in rows["word"]]
            if key[:2] != here:
                if waiting:
                    yield searched()
                here, residents, counts, trie = key[:2], [], [], None
            if key[2]:
                waiting += words
            else:
                residents += words
                counts += rows["n"].tolist()
            if len(waiting) >= VISITORS:
                yield searched()
    if waiting:
        yield searched()


def near_words(words: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """For each word that has any, how many others are one letter away, and the most frequent of them.

    ``words`` has ``word`` and ``n``, each word once. Words are spread over blocks by the
    counts of a few coarse letter groups. Each visits the few blocks that can hold a near
    word; a block of over ``block_rows`` words is dealt into parts, all of which are
    visited. Returns ``word``, ``n_near``, ``form`` (of equally frequent words the first in
    code-point order) and ``form_n``.
    """
    placed = settled(words.mapInPandas(_with_blocks, "word string, n long, block long, visits array<long>"))
    parts = placed.groupBy("block").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    here = placed.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("visitor"), "word", "n"
    )
    visits = placed.select("word", "n", F.explode("visits").alias("block")).join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("visitor"), "word", "n"
    )
    met = here.union(visits).repartition(*GROUP).sortWithinPartitions(*GROUP, "visitor")
    found = met.mapInPandas(_meet, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("form")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", "top.form", (-F.col("top.less")).alias("form_n")
    )


def spelling_variants(
    docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5, text_col: str = "text"
) -> DataFrame:
    """Name the likely right spelling of each word of ``docs``, judged by how often words are used.

    Words of ``least_letters`` or more that occur ``least_count`` times or more take part.
    A word's ``form`` is the most frequent word one letter away, if it is at least ``times``
    as frequent (2 or more), else null. ``root`` is where following forms ends: the word
    itself if it has none. Returns one row a word: ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (how many words are one letter away) and ``form_n``. Repeated rows count as
    often as they stand; null texts, empty tables and other columns add nothing.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that following forms ends")
    words = settled(word_counts(docs, text_col).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    chosen = F.col("form_n") >= times * F.col("n")
    found = settled(
        words.join(near_words(words), "word", "left").select(
            "word", F.when(chosen, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("form_n")).alias("form_n")
        )
    )
    # Counts grow with every step, so the most frequent word bounds how many there can be.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), times)
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = settled(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
