"""Long passages that repeat anywhere in a corpus, found exactly by suffix sorting around shared anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import settled, whole_groups

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
UNDO = np.uint64(pow(int(BASE), -1, 2**64))
CHUNK = 1 << 20
GRAM = 48


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all stretches of some bytes, from the hashes of its prefixes."""

    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(self._powers[0]) < size:
            PrefixHashes._powers = tuple(
                np.r_[np.uint64(1), np.multiply.accumulate(np.full(2 * size, x, np.uint64))] for x in (BASE, UNDO)
            )
        up, self.undo = self._powers
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.undo[start]


def _anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Split all starts of ``length`` bytes into runs that share an anchor.

    The anchor of a stretch is its part of ``GRAM`` bytes with the least hash, the first
    if several are equal, so equal stretches have it at the same place wherever they stand.
    Returns each run's anchor, first start, last start and the anchor's hash.
    """
    hashes = PrefixHashes(data)
    grams = hashes(np.arange(len(data) - GRAM + 1), GRAM)
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    ranked = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    # Least value of each window, from running minima within blocks of a window's size.
    window = length - GRAM + 1
    padded = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchors = (np.minimum(behind[:starts], ahead[window - 1 : window - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], starts] - 1
    return anchors[first], first, last, grams[anchors[first]].view(np.int64)


def _union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that the stretches cover; touching ones are one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.r_[True, starts[1:] > reach[:-1]]
    return starts[opens], reach[np.r_[opens[1:], True]]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


RUN = "doc_id long, digest long, anchor long, first long, last long"


def _find_runs(length: int):
    """Rows of each text's runs, those that repeat within the text once; ``key`` is null for what repeats there."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, digest, text in zip(frame["doc_id"].astype("Int64"), frame["digest"], frame["text"], strict=True):
                raw = _bytes(text)
                for at in range(0, len(raw) - length + 1, CHUNK):
                    part = raw[at : at + CHUNK + length - 1]
                    anchor, first, last, key = _anchored_runs(np.frombuffer(part, np.uint8), length)
                    wholes = np.frombuffer(
                        b"".join([xxhash.xxh3_128_digest(part[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]), "<i8"
                    ).reshape(-1, 2)
                    _, one, which, count = np.unique(wholes[:, 0], return_index=True, return_inverse=True, return_counts=True)
                    again = count[which] > 1
                    a, b = _union(first[again], last[again] + length)
                    empty = np.zeros(len(a), np.int64)
                    out.append(
                        pd.DataFrame(
                            {
                                "doc_id": doc_id,
                                "digest": digest,
                                "anchor": np.r_[anchor[one], empty] + at,
                                "first": np.r_[first[one], a] + at,
                                "last": np.r_[last[one], b - length] + at,
                                "key": pd.array(np.r_[key[one], empty], "Int64"),
                                "whole1": np.r_[wholes[one, 0], empty],
                                "whole2": np.r_[wholes[one, 1], empty],
                                "inside": np.r_[np.zeros(len(one), bool), np.ones(len(a), bool)],
                            }
                        )
                    )
            if out:
                yield pd.concat(out, ignore_index=True)

    return find


class SuffixOrder:
    """Suffixes of several byte strings, compared by their hashes.

    The common beginning of two suffixes is found by binary search over the lengths at
    which their hashes agree, so a comparison takes logarithmic time.
    """

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.ends = np.cumsum([len(s) for s in strings])
        self.starts = self.ends - [len(s) for s in strings]
        self.hashes = PrefixHashes(self.data)

    def _before(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        low, most = np.zeros(len(a), np.int64), np.minimum(a_end - a, b_end - b)
        high = most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            alike = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        edge = len(self.data) - 1
        unlike = self.data[np.minimum(a + low, edge)] < self.data[np.minimum(b + low, edge)]
        return np.where(low == most, a_end - a < b_end - b, unlike)

    def sorted(self, at: np.ndarray) -> np.ndarray:
        """Order of the suffixes that start at ``at``, one in each string, by merge sort.

        All merges of a level run together: an element's new place is its place in its own
        run plus the number of elements before it in the run beside, by binary search.
        """
        n, width = len(at), 1
        order = np.arange(n)
        place = np.arange(n)
        while width < n:
            run = place // width
            beside = (run ^ 1) * width
            low, high = np.minimum(beside, n), np.minimum(beside + width, n)
            start = low.copy()
            right = (run & 1).astype(bool)
            while (open_ := low < high).any():
                x = order[open_]
                middle = (low[open_] + high[open_]) // 2
                y = order[middle]
                y_first = self._before(at[y], self.ends[y], at[x], self.ends[x])
                # Of equal suffixes, those of the left run come first.
                tied = right[open_] & ~y_first & ~self._before(at[x], self.ends[x], at[y], self.ends[y])
                y_first |= tied
                low[open_] = np.where(y_first, middle + 1, low[open_])
                high[open_] = np.where(y_first, high[open_], middle)
            to = (run // 2) * 2 * width + place % width + low - start
            merged = np.empty(n, np.int64)
            merged[to] = order
            order, width = merged, 2 * width
        return order


def repeated_starts(strings: list[bytes], anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, how far before its anchor the ``length`` bytes start that another string has too.

    Looks at starts from ``lows`` to ``highs`` bytes before the anchor. The suffixes at the
    anchors are sorted; a stable sort by the byte before then gives the order of the
    suffixes one byte earlier, and so on. In each order, equal stretches are neighbours.
    Equal hashes are verified byte by byte.
    """
    suffixes = SuffixOrder(strings)
    at = suffixes.starts + anchors
    order = suffixes.sorted(at)
    lefts, rights, backs = [], [], []
    for back in range(int(highs.max()) + 1):
        if back:
            order = order[highs[order] >= back]
            order = order[np.argsort(suffixes.data[at[order] - back], kind="stable")]
        asked = order[lows[order] <= back]
        if len(asked) < 2:
            continue
        hashes = suffixes.hashes(at[asked] - back, length)
        same = np.flatnonzero(hashes[1:] == hashes[:-1])
        lefts.append(asked[same])
        rights.append(asked[same + 1])
        backs.append(np.full(len(same), back))
    found: list[list[int]] = [[] for _ in strings]
    if lefts:
        pairs = pd.DataFrame({"a": np.concatenate(lefts), "b": np.concatenate(rights), "back": np.concatenate(backs)})
        for (a, b), back in pairs.groupby(["a", "b"], sort=False)["back"]:
            near, far = int(back.min()), int(back.max())
            x, y = int(anchors[a]), int(anchors[b])
            good = back.tolist()
            if strings[a][x - far : x - near + length] != strings[b][y - far : y - near + length]:
                good = [d for d in good if strings[a][x - d : x - d + length] == strings[b][y - d : y - d + length]]
            found[a] += good
            found[b] += good
    return [np.unique(np.array(f, np.int64)) for f in found]


def repeated_spans(docs: DataFrame, length: int = 400, group_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of at least ``length`` bytes of UTF-8 that also stand anywhere else.

    Returns ``doc_id``, ``digest`` (a hash of the text, to tell rows with one id apart) and
    ``spans``, an array of ``first`` (start of a repeated stretch) and ``end``, not yet
    merged. Texts without any are absent. Exact: every place where ``length`` bytes
    start is looked at.

    Equal stretches have equal anchors, so only runs of starts with a common anchor can
    match. Where a whole run repeats, counting its hash settles it; copied documents cost no
    more than that. Only where runs of one anchor differ are their bytes brought together
    and their suffixes sorted. If over ``group_rows`` different runs share an anchor, each is
    cut into halves that are grouped by longer common parts, as often as needed. Halves with
    equal bytes repeat as a whole: counting settles them, and one goes on for all. So a
    passage in any number of different surroundings never comes together in one task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    schema = f"{RUN}, key long, whole1 long, whole2 long, inside boolean"
    runs = settled(texts.filter(F.octet_length("text") >= length).mapInPandas(_find_runs(length), schema))
    whole = ["key", "whole1", "whole2"]
    place = F.struct("doc_id", "digest", "anchor", "first", "last")
    kinds = settled(runs.filter("not inside").groupBy(whole).agg(F.count("*").alias("n"), F.min(place).alias("at")))
    repeated = runs.filter("not inside").join(kinds.filter("n > 1").select(whole), whole, "left_semi")
    span = lambda first, last: F.struct(F.col(first).alias("first"), (F.col(last) + length).alias("end"))
    spans = runs.filter("inside").unionByName(repeated).select("doc_id", "digest", span("first", "last").alias("span"))

    # Anchors with several kinds of runs, one of them at least not known to repeat.
    unclear = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    wanted = kinds.join(unclear.select("key"), "key", "left_semi").select("key", "n", "at.*")
    wanted = wanted.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("key", "n", "anchor", "first", "last")).alias("runs"))
    one_each = texts.alias("t").join(
        wanted.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.digest") == F.col("w.digest"))
    ).select("t.doc_id", "t.digest", F.encode("text", "utf-8").alias("bytes"), F.explode("runs").alias("run"))
    rows = settled(
        one_each.select(
            "doc_id", "digest", "run.*", F.substring(F.col("bytes"), F.col("run.first").cast("int") + 1, (F.col("run.last") - F.col("run.first") + length).cast("int")).alias("context")
        )
        .withColumn("low", F.col("anchor") - F.col("last"))
        .withColumn("high", F.col("anchor") - F.col("first"))
        .withColumns({"from": F.lit(0), "to": F.lit(length - GRAM)})
    )
    parts = ["key", "from", "to"]
    while True:
        large = settled(rows.groupBy(parts).count().filter((F.col("count") > group_rows) & (F.col("from") < F.col("to"))).select(parts))
        last = large.isEmpty()
        small = rows if last else rows.join(large, parts, "left_anti")
        found = small.repartition(*parts).sortWithinPartitions(*parts).mapInPandas(_compare(length), "doc_id long, digest long, first long, last long")
        spans = spans.union(found.select("doc_id", "digest", span("first", "last").alias("span")))
        if last:
            break
        middle = F.floor((F.col("from") + F.col("to")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("from").alias("f"), middle.alias("t")), F.struct((middle + 1).alias("f"), F.col("to").alias("t"))))
        rows = (
            rows.join(large, parts, "left_semi")
            .withColumn("half", halves)
            .withColumns({"from": F.col("half.f"), "to": F.col("half.t")})
            .drop("half")
            .filter("low <= to and high >= from")
        )
        # What all stretches that start from .. to bytes before the anchor have in common.
        common = F.substring(F.col("context"), (F.col("anchor") - F.col("first") - F.col("from") + 1).cast("int"), length - F.col("to") + F.col("from"))
        # All bytes of the stretches that a half looks at, in its own run.
        near, far = F.greatest("low", "from"), F.least("high", "to")
        looked_at = F.substring(F.col("context"), (F.col("anchor") - F.col("first") - far + 1).cast("int"), (length + far - near).cast("int"))
        rows = settled(rows.withColumns({"key": F.xxhash64("key", common), "near": near, "far": far, "half": F.sha2(looked_at, 256)}))
        alike = [*parts, "near", "far", "half"]
        one = F.min(F.struct(*[c for c in rows.columns if c not in alike])).alias("one")
        halves = settled(rows.groupBy(alike).agg(F.count("*").alias("copies"), one))
        repeated = rows.join(halves.filter("copies > 1").select(alike), alike, "left_semi")
        repeated = repeated.select("doc_id", "digest", (F.col("anchor") - F.col("far")).alias("first"), (F.col("anchor") - F.col("near")).alias("last"))
        spans = spans.union(repeated.select("doc_id", "digest", span("first", "last").alias("span")))
        rows = halves.select(*parts, "one.*")
    return spans.groupBy("doc_id", "digest").agg(F.collect_list("span").alias("spans"))


def _compare(length: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["key", "from", "to"], 4000):
            frame = frame[frame.groupby(["key", "from", "to"])["n"].transform("size") > 1].reset_index(drop=True)
            if frame.empty:
                continue
            anchors = (frame["anchor"] - frame["first"]).to_numpy()
            lows = np.maximum(frame["low"], frame["from"]).to_numpy()
            highs = np.minimum(frame["high"], frame["to"]).to_numpy()
            starts = repeated_starts([bytes(c) for c in frame["context"]], anchors, lows, highs, length)
            backs = np.concatenate(starts)
            whose = np.repeat(np.arange(len(frame)), [len(s) for s in starts])
            places = frame["anchor"].to_numpy()[whose] - backs
            # Starts side by side are one stretch.
            order = np.lexsort((places, whose))
            whose, places = whose[order], places[order]
            opens = np.flatnonzero(np.r_[True, (whose[1:] != whose[:-1]) | (places[1:] != places[:-1] + 1)][: len(whose)])
            ends = np.r_[opens[1:], len(whose)] - 1 if len(opens) else opens
            out = frame.loc[whose[opens], ["doc_id", "digest"]].reset_index(drop=True)
            yield out.assign(first=places[opens], last=places[ends])

    return compare


def without_repeats(
    docs: DataFrame, length: int = 400, with_bytes: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of each text when every repeated stretch of ``length`` bytes is removed, wherever it stands.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and, if ``with_bytes``, ``kept`` (the other bytes, which
    may begin or end within a character). All occurrences go, the first too; overlaps count. A null text is empty.
    """
    spans = repeated_spans(docs, length, id_col=id_col, text_col=text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))

    kinds = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    kinds |= {"kept": "binary"} if with_bytes else {}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            raw = _bytes(text)
            found = [] if found is None else found
            a, b = _union(np.array([s["first"] for s in found], np.int64), np.array([s["end"] for s in found], np.int64))
            kept = b"".join(raw[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(raw)], strict=True))
            out.append((len(raw), len(raw) - len(kept), len(a), hashlib.sha256(kept).hexdigest(), kept)[: len(kinds)])
        return pd.DataFrame(out, columns=list(kinds))

    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.digest") == F.col("s.digest"))
    joined = texts.alias("t").join(spans.alias("s"), same, "left")
    return joined.select("t.doc_id", cut("text", "spans").alias("x")).select("doc_id", "x.*")
