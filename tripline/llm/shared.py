"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table in the cluster's checkpoint folder, and go on from there.

    ``spark.checkpoint.dir`` names that folder, which all executors share; the tables
    stay there as checkpoints do. Without one, a session in a single process gets a folder of
    its own; on a cluster, where no such folder would be shared, this is an error.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tripline-checkpoint-"))
    path = f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Regroup a partition sorted by ``keys`` into frames of about ``rows`` rows that never cut a group."""
    held: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        size += len(frame)
        if size < rows:
            continue
        together = pd.concat(held, ignore_index=True)
        last = np.ones(len(together), dtype=bool)
        for key in keys:
            last &= (together[key] == together[key].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))
        if cut:
            yield together.iloc[:cut].reset_index(drop=True)
        held, size = [together.iloc[cut:]], len(together) - cut
    if held:
        yield pd.concat(held, ignore_index=True)


def spanning_links(left: np.ndarray, right: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between ``nodes`` numbered nodes by at most one per node that connect the same nodes.

    A dense group of ``n`` nodes so leaves a task as ``n - 1`` links, not as all its pairs.
    """
    label = np.arange(nodes)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    node = np.flatnonzero(label != np.arange(nodes))
    return node, label[node]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it reaches.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``component``; nodes without a link to another node are absent. Alternates
    "large star" and "small star" steps (Kiveris et al., 2014): every step only
    takes minima per node, which combine before the shuffle, so that a node with
    very many links is no burden, and the number of steps grows with the
    logarithm of the longest chain.
    """
    edges = settled(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(small.union(least).distinct())
