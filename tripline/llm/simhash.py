"""Near-duplicate documents by SimHash, joined through a binary trie of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import connected_components, settled, spanning_links, whole_groups

BITS = 64
GROUP = ["node", "shared", "low", "high"]
LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Each
    shingle, repeats included, votes with the bits of its XXH64; a bit is set when
    more than half vote for it. A shorter text is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    votes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)], np.uint64
    )
    # Count eight bits at a time, one in each byte; 255 votes can't overflow a byte.
    blocks = np.arange(0, len(votes), 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((votes >> np.uint64(bit)) & LOW_BIT_OF_EACH_BYTE, blocks)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    value = sum(1 << i for i in np.flatnonzero(counts.ravel() * 2 > len(votes)).tolist())
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group that differ in at most ``distance`` bits.

    ``prints`` (unsigned) is sorted within each run of equal ``group``, so each
    run is a binary trie whose nodes are ranges. The join descends all pairs of
    nodes together, one bit a step: children on different sides cost one more
    differing bit, and a pair of nodes over the budget is pruned with all below it.
    Two single prints are settled at once.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(group)]
    lo_a, hi_a, lo_b, hi_b = starts, ends, starts, ends
    spent = np.zeros(len(starts), np.int64)
    found_a, found_b = [], []
    for bit in range(BITS - 1, -1, -1):
        same = lo_a == lo_b
        keep = ~same | (hi_a - lo_a > 1)
        single = ~same & (hi_a - lo_a == 1) & (hi_b - lo_b == 1)
        a, b = lo_a[single], lo_b[single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        found_a.append(a[near])
        found_b.append(b[near])
        keep &= ~single
        lo_a, hi_a, lo_b, hi_b, spent, same = (x[keep] for x in (lo_a, hi_a, lo_b, hi_b, spent, same))
        if not len(lo_a):
            break
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        mid_a = hi_a - (ones[hi_a] - ones[lo_a])
        mid_b = hi_b - (ones[hi_b] - ones[lo_b])
        over = ~same
        lo_a, hi_a, lo_b, hi_b, spent = (
            np.concatenate(x)
            for x in (
                (lo_a, mid_a, lo_a, mid_a[over]),
                (mid_a, hi_a, mid_a, hi_a[over]),
                (lo_b, mid_b, mid_b, lo_b[over]),
                (mid_b, hi_b, hi_b, mid_b[over]),
                (spent, spent, spent + 1, spent[over] + 1),
            )
        )
        live = (lo_a < hi_a) & (lo_b < hi_b) & (spent <= distance)
        lo_a, hi_a, lo_b, hi_b, spent = (x[live] for x in (lo_a, hi_a, lo_b, hi_b, spent))
    # Pairs that went through every bit within the budget: ranges of one value each.
    near = lo_a != lo_b
    return np.concatenate([*found_a, lo_a[near]]), np.concatenate([*found_b, lo_b[near]])


def _child_masks(masks: list[int], parts: int) -> list[int]:
    """For each mask of fixed bits, ``parts`` masks that each fix one more share of the free bits."""
    out = []
    for mask in masks:
        free = [b for b in range(BITS) if not mask >> b & 1]
        for k in range(parts):
            share = free[len(free) * k // parts : len(free) * (k + 1) // parts]
            out.append(mask | sum(1 << b for b in share))
    return out


def link_fingerprints(prints: DataFrame, distance: int = 4, group_rows: int = 1000) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one long column ``fp`` without repeats. Of ``distance + 1``
    shares of the bits, two such fingerprints agree on one at least, so the trie
    join runs within groups that agree on a share. If there are so many fingerprints that
    usual groups would exceed ``group_rows``, each is divided again in the same way by its
    other bits. A group that is still larger, as of many near copies, is dealt into parts,
    and each two parts are joined. No pair is lost. Returns ``a`` and ``b``, links that
    connect what all close pairs connect.
    """
    parts = distance + 1
    masks, count = _child_masks([0], parts), prints.count()
    while count >> min(m.bit_count() for m in masks) > group_rows:
        masks = _child_masks(masks, parts)
    signed = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks])
    rows = prints.filter("fp is not null").select("fp", F.posexplode(signed).alias("node", "mask"))
    rows = rows.select("fp", "node", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"))
    large = rows.groupBy("node", "shared").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts")).filter("parts > 1")
    dealt = rows.join(settled(large), ["node", "shared"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("fp", "node", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(_joiner(distance), "a long, b long")


def _joiner(distance: int):
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, GROUP, 5000):
            prints = frame["fp"].to_numpy(np.int64).view(np.uint64)
            group = frame.groupby(GROUP, sort=False).ngroup().to_numpy()
            order = np.lexsort((prints, group))
            prints = prints[order]
            a, b = spanning_links(*close_pairs(group[order], prints, distance), len(prints))
            yield pd.DataFrame({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})

    return join


def simhash_components(
    docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns ``doc_id``, ``fp`` (long) and ``component_id``, the smallest id that a
    document reaches over any number of links, itself included. Every input row
    returns once, repeated ids too; other columns are ignored. Null, empty and blank
    texts have fingerprint 0 and link like others. A row with a null id takes part,
    but its id is never a component's unless the whole component has none.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    prints = settled(docs.select(F.col(id_col).alias("doc_id"), printed(F.col(text_col)).alias("fp")))
    firsts = settled(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(link_fingerprints(firsts.select("fp"), distance))
    labelled = firsts.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
