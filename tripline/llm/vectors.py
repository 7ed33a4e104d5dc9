"""Near-duplicate embeddings by product quantisation, and exact inner-product search by a threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.shared import connected_components, settled, spanning_links, whole_groups


def _finite(vector: str) -> F.Column:
    """True for a vector that has components, all of them finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64).reshape(-1, width)


# --- exact search ---------------------------------------------------------------------------------


def threshold_top_k(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, positions of the rows with the ``k`` highest inner products, ties to smaller ids.

    Fagin's threshold algorithm. ``rows`` are sorted once by each dimension. A query
    reads the lists in step, from the end that its component's sign favours, and
    scores each row that it meets. No unread row can score more than the sum over
    dimensions of what stands at the reading position, so the query stops when that
    bound is below its kth score. ``own`` has each query's id, which is no candidate.
    """
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    n, width = rows.shape
    out = []
    for query, self_id in zip(queries, own, strict=True):
        used = np.flatnonzero(query)
        down = query[used] > 0
        seen = np.zeros(n, dtype=bool)
        at, best = 0, np.empty(0, np.int64)
        scores = np.empty(0, rows.dtype)
        step = max(1, n // 64)
        while True:
            to = min(at + step, n)
            met = np.zeros(n, dtype=bool)
            met[order[n - to : n - at, used[down]]] = True
            met[order[at:to, used[~down]]] = True
            if not len(used):
                met[:], to = True, n
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            new = new[ids[new] != self_id]
            best, scores = np.r_[best, new], np.r_[scores, rows[new] @ query]
            first = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[first], scores[first]
            if to == n:
                break
            bound = query[used] @ values[np.where(down, n - to, to - 1), used]
            if len(best) == k and bound < scores[-1]:
                break
            at, step = to, step * 2
        out.append(best)
    return out


def exact_top_k(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_rows: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product of ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, all exact
    integers; ties go to the smaller id. Rows whose id is null, or whose vector is
    null, empty or has null or non-finite components, take no part, and only vectors
    of equal length meet. Candidates and queries are dealt into blocks; each pair of
    blocks is one group that runs the threshold algorithm and returns its best ``k``.
    """
    usable = vectors.filter(F.col(id_col).isNotNull() & _finite(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    usable = settled(usable.withColumn("width", F.size("v")))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((total, block_rows), (asking, query_rows)))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    rows = usable.select(
        "width", deal(blocks, "rows").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"), "vec_id", "v"
    )
    asked = usable.filter("asks").select(
        "width", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), deal(query_blocks, "queries").alias("queries"), "vec_id", "v"
    )

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = int(rows["width"].iloc[0])
        # Sums of products stay exact in double precision up to 2**53.
        x, q = _matrix(rows["v"], width), _matrix(queries["v"], width)
        if np.abs(x).max() * np.abs(q).max() * width >= 2**53:
            x, q = x.astype(object), q.astype(object)
            x, q = np.vectorize(int, otypes=[object])(x), np.vectorize(int, otypes=[object])(q)
        ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        best = threshold_top_k(q, x, ids, own, k)
        return pd.concat(
            pd.DataFrame({"query_id": own[i], "vec_id": ids[b], "score": (x[b] @ q[i]).astype("int64")})
            for i, b in enumerate(best)
        )

    keys = ["width", "block", "queries"]
    found = asked.groupBy(keys).cogroup(rows.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


# --- near-duplicates ------------------------------------------------------------------------------


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """At most ``k`` centres of the points by Lloyd's algorithm; an emptied centre keeps its place."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class ResidualQuantiser:
    """Coarse lists, and product codes of what is left of a unit vector after its list's centre."""

    def __init__(self, sample: np.ndarray, lists: int, parts: int = 8, codes: int = 32):
        self.coarse = k_means(sample, lists)
        self.apart = np.sqrt(((self.coarse[:, None] - self.coarse[None]) ** 2).sum(axis=2))
        left = sample - self.coarse[_nearest(sample, self.coarse)]
        self.cuts = np.linspace(0, sample.shape[1], min(parts, sample.shape[1]) + 1).astype(int)
        self.books = [k_means(left[:, a:b], codes) for a, b in zip(self.cuts, self.cuts[1:], strict=False)]

    def probes(self, points: np.ndarray, reach: float) -> Iterator[np.ndarray]:
        """For each point, all lists that can hold a point within ``reach`` of it.

        A point lies in the list of its nearest centre. So another list matters only if
        the plane halfway between the two centres is no farther than ``reach``.
        """
        squares = (self.coarse**2).sum(axis=1) - 2 * points @ self.coarse.T
        own = squares.argmin(axis=1)
        excess = squares - squares.min(axis=1, keepdims=True)
        for home, near in zip(own, excess <= 2 * reach * self.apart[own] + 1e-12, strict=True):
            near[home] = False
            yield np.r_[home, np.flatnonzero(near)]

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its codes stand for."""
        parts = [left[:, a:b] for a, b in zip(self.cuts, self.cuts[1:], strict=False)]
        codes = np.column_stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)])
        lost = sum(((p - b[codes[:, m]]) ** 2).sum(axis=1) for m, (p, b) in enumerate(zip(parts, self.books, strict=True)))
        return codes, np.sqrt(lost)

    def distances(self, left: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From each exact residual to each coded one: a sum of table look-ups."""
        total = np.zeros((len(left), len(codes)))
        for m, (a, b) in enumerate(zip(self.cuts, self.cuts[1:], strict=False)):
            table = ((left[:, None, a:b] - self.books[m][None]) ** 2).sum(axis=2)
            total += table[:, codes[:, m]]
        return np.sqrt(total)


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    sample_rows: int = 20000,
    list_rows: int = 1000,
    probe_reach: float = 0.5,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked to
    it), ``component_id`` (smallest id that it reaches over links) and ``kept``
    (whether that is its own). Rows with a null id or label, or whose vector is null,
    empty, zero or has null or non-finite components, link with nothing.

    The quantiser is fitted on about ``sample_rows`` vectors and every vector is
    indexed, equal ones once. Each vector visits the lists on whose side a partner can
    lie: ``probe_reach`` is the share of the largest possible distance that partners
    are searched across a border between lists. At 1, none is missed; at 0.5, only
    pairs whose whole difference points across a border are. Within a list, distances
    to the codes, less what coding lost, pick the pairs whose exact cosine decides.
    Lists of over ``list_rows`` vectors are searched in parts.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: x.cast("double")).alias("v"),
    )
    usable = _finite("v") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = settled(
        rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
        .withColumn("width", F.size("v"))
        .withColumn("same", F.when(F.col("usable"), F.struct(F.xxhash64("v"), F.xxhash64(F.lit("again"), "v"))))
    )
    alike = ["label", "width", "same"]
    firsts = settled(
        rows.filter("usable")
        .groupBy(alike)
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v"))
    )
    reach = float(np.sqrt(2 - 2 * least))
    found = None
    for width, n in firsts.groupBy("width").count().orderBy("width").collect():
        some = firsts.filter(F.col("width") == width)
        chosen = some.select("first", "v").filter(
            F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_rows / n)) + 1
        )
        sample = _unit(_matrix(chosen.orderBy("first").toPandas()["v"], width))
        quantiser = ResidualQuantiser(sample, int(np.clip(n // list_rows, 1, max(1, len(sample) // 16))))
        links = _search_lists(some, quantiser, width, least, reach, probe_reach, list_rows)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = settled(found)
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    told = (
        firsts.join(counts, "first", "left")
        .join(parts, "first", "left")
        .select(*alike, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("part"))
    )
    return rows.join(told, alike, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("part", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("part", "vec_id"), F.lit(False)).alias("kept"),
    )


def _unit(x: np.ndarray) -> np.ndarray:
    # Divide by the largest component first: squares of very small or large ones leave the range of doubles.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _search_lists(
    firsts: DataFrame, quantiser: ResidualQuantiser, width: int, least: float, reach: float, probe_reach: float, list_rows: int
) -> DataFrame:
    """``a``, ``b`` and ``links``: links that connect what all found pairs connect, and as ``a = b`` each vector's count."""

    @F.pandas_udf("array<int>")
    def lists(v: pd.Series) -> pd.Series:
        return pd.Series(list(quantiser.probes(_unit(_matrix(v, width)), reach * probe_reach)))

    placed = settled(firsts.select("label", "first", "copies", "v", lists("v").alias("lists")))
    home = F.element_at("lists", 1)
    sizes = placed.groupBy("label", home.alias("list")).agg(F.ceil(F.count("*") / list_rows).cast("int").alias("parts"))
    members = placed.select("label", home.alias("list"), "first", "copies", "v").join(sizes, ["label", "list"])
    members = members.withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")).drop("parts")
    visits = placed.select("label", F.explode("lists").alias("list"), "first", F.lit(0).cast("long").alias("copies"), "v").join(sizes, ["label", "list"])
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    keys = ["label", "list", "part"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys, 4000):
            for (_, at, _), group in frame.groupby(keys, sort=False):
                inside = group["copies"].to_numpy() > 0
                ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()[inside]
                x = _unit(_matrix(group["v"], width))
                ours, theirs, own = x[inside], x[~inside], ids[~inside]
                codes, lost = quantiser.encode(ours - quantiser.coarse[at])
                nodes, pairs = np.unique(ids), []
                for start in range(0, len(own), 1000):
                    block = theirs[start : start + 1000]
                    near = quantiser.distances(block - quantiser.coarse[at], codes) <= reach + lost + 1e-6
                    i, j = np.nonzero(near)
                    close = (block[i] * ours[j]).sum(axis=1) >= least
                    i, j = i[close] + start, j[close]
                    other = own[i] != ids[inside][j]
                    pairs.append((i[other], j[other]))
                i, j = (np.concatenate(p) if pairs else np.empty(0, int) for p in zip(*pairs, strict=True))
                counts = np.bincount(i, copies[j], len(own)).astype("int64")
                a, b = spanning_links(np.searchsorted(nodes, own[i]), np.searchsorted(nodes, ids[inside][j]), len(nodes))
                yield pd.DataFrame({"a": own, "b": own, "links": counts})[counts > 0]
                yield pd.DataFrame({"a": nodes[a], "b": nodes[b], "links": 0})

    together = members.unionByName(visits).repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInPandas(search, "a long, b long, links long")
