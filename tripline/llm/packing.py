"""Token ids packed into rows of one length, for training without padding."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """A byte-level BPE vocabulary from a file of ranks. ``end``, the next free id, closes a document."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})


class RoomiestLast:
    """Open rows by free room, in a segment tree that finds the tightest one with enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = np.zeros(2 * self.leaves, dtype=bool).tolist()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at and not self.any[at]:
            self.any[at] = True
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``size``, and that room."""
        at = size + self.leaves
        while not self.any[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:
                return None
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        while at and not (self.rows[room] if at >= self.leaves else self.any[2 * at] or self.any[2 * at + 1]):
            self.any[at] = False
            at >>= 1
        return row, room


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Deal pieces of at most ``length`` to rows: longest first, each to the fullest row that has room."""
    rows: list[list[int]] = []
    open_rows = RoomiestLast(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = open_rows.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            open_rows.put(row, room - size)
    return rows


PACKED = (
    "row_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


def pack_tokens(
    docs: DataFrame, vocabulary: ByteBpe, length: int = 2048, chunk_tokens: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and pack them into rows of ``length`` token ids.

    Every document ends with the vocabulary's end id; a null or empty text is that id
    alone. A document of over ``length`` ids is cut into pieces, and nothing is lost:
    ``doc_ids`` and ``doc_offsets`` say which ids of which document a segment holds.
    Packing works on ``chunk_tokens`` at a time where the texts were read, so no token
    is shuffled. Each row has

    * ``input_ids``: ``length`` little-endian ids, of 16 bits if the vocabulary fits and
      else 32, filled up with the end id;
    * ``position_ids``: as many 32-bit positions, which start anew with each segment and
      in the filling;
    * ``cu_seqlens``: where segments start, and last where the filling starts.
    """
    kind = np.dtype("<u2" if vocabulary.end < 2**16 else "<u4")

    def rows_of(ids: list, tokens: list[np.ndarray]) -> Iterator[dict]:
        sizes = np.array([len(t) for t in tokens])
        counts = -(-sizes // length)
        whose = np.repeat(np.arange(len(tokens)), counts)
        offsets = (np.arange(len(whose)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
        pieces = np.minimum(sizes[whose] - offsets, length)
        for row in best_fit_decreasing(pieces, length):
            ends = np.cumsum(pieces[row])
            starts = np.r_[0, ends]
            matrix = np.full(length, vocabulary.end, kind)
            matrix[: ends[-1]] = np.concatenate([tokens[whose[p]][offsets[p] : offsets[p] + pieces[p]] for p in row])
            positions = np.arange(length) - np.repeat(starts, np.diff(np.r_[starts, length]))
            yield {
                "input_ids": matrix.tobytes(),
                "position_ids": positions.astype("<i4").tobytes(),
                "cu_seqlens": starts.tolist(),
                "doc_ids": [ids[whose[p]] for p in row],
                "doc_offsets": offsets[row].tolist(),
            }

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = vocabulary.encoding().encode_ordinary
        row_id = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0

        def full() -> Iterator[pd.DataFrame]:
            nonlocal row_id
            rows = list(rows_of(ids, tokens))
            for start in range(0, len(rows), 1000):
                frame = pd.DataFrame(rows[start : start + 1000])
                frame.insert(0, "row_id", np.arange(row_id, row_id + len(frame)))
                row_id += len(frame)
                yield frame

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"], strict=True):
                ids.append(None if doc_id is pd.NA else int(doc_id))
                tokens.append(np.array([*encode(text or ""), vocabulary.end], kind))
                held += len(tokens[-1])
                if held >= chunk_tokens:
                    yield from full()
                    ids, tokens, held = [], [], 0
        if ids:
            yield from full()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(pack, PACKED)
