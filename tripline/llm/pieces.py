"""SentencePiece ids of whole texts, and texts from ids, with work shared by words of one beginning."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"


class PieceVocabulary:
    """The pieces of a BPE model file with byte fallback, and their merge priorities."""

    def __init__(self, path: str):
        self.path = path
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(count)]
        self.bytes = {}
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        for i in range(count):
            piece = model.id_to_piece(i)
            self.scores.append(model.get_score(i))
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not special[i]:
                self.ids[piece] = i
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes, so it can't encode every text")
        self.longest = max(map(len, self.ids))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path} has pieces that go on over a space, so words can't be encoded alone")


class PieceCoder:
    """Encodes and decodes texts with one vocabulary.

    Remembers words from call to call. Each time that ``remembered`` words have gathered, those
    that were not used since the time before are forgotten, so that common words stay known.
    BPE joins the neighbours with the best merged piece until none merge. Its result is
    the only sequence of pieces in which no two neighbours, encoded together, come out
    otherwise. So a Viterbi pass finds it: the forward state of a prefix is its last
    piece, and a step to a further piece is allowed if the two stay apart. A prefix has
    one state whatever follows, so words are visited in the order of their trie, and each
    takes over the states of what it shares with the word before.
    """

    def __init__(self, vocabulary: PieceVocabulary, remembered: int = 250_000):
        self.vocabulary = vocabulary
        self.remembered = remembered
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers, so that those of a text are joined at once
        self.older: dict[str, bytes] = {}
        self.apart: dict[str, dict[str, bool]] = {}  # by piece: whether it and the next one stay apart
        self.pairs = 0
        self.text_of = [b""] * len(vocabulary.scores)
        for piece, i in vocabulary.ids.items():
            self.text_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in vocabulary.bytes.items():
            self.text_of[i] = bytes([byte])
        # Characters that are no part of a longer piece end a word too, as nothing merges over them.
        self.words = re.compile(r" *[^ \n]+| +|\n" if not any("\n" in p for p in vocabulary.ids) else r" *[^ ]+| +")

    def _merged(self, text: str) -> list[str]:
        """BPE of a short text, step by step."""
        ids, scores = self.vocabulary.ids, self.vocabulary.scores
        parts = list(text)
        while True:
            options = [(-scores[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
            if not options:
                return parts
            _, i = min(options)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self._merged(left + right) == ([left, right] if left else [right])
        self.apart[left][right] = known
        self.pairs += 1
        return known

    def _learn(self, words: list[str]) -> None:
        """Encode distinct words, depth first through the trie of their marked forms."""
        ids, longest, apart = self.vocabulary.ids, self.vocabulary.longest, self.apart
        last: list[str] = [""]  # the last piece of each prefix; "" after a character that never merges
        nexts = [apart.setdefault("", {})]  # what is known of the pieces after each of those
        before = ""
        # Spaces become marks. A mark that stands in the text itself is no space: it is written as bytes.
        marked = sorted((w.replace(SPACE, "\0").replace(" ", SPACE), w) for w in words)
        for word, plain in marked:
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], nexts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    if piece in ids:
                        fits = nexts[start].get(piece)
                        if fits or fits is None and self._stay_apart(last[start], piece):
                            break
                else:
                    piece = ""
                last.append(piece)
                nexts.append(apart[piece] if piece in apart else apart.setdefault(piece, {}))
            found, end = [], len(word)
            while end:
                piece = last[end]
                if piece:
                    found.append(ids[piece])
                    end -= len(piece)
                else:
                    end -= 1
                    found += [self.vocabulary.bytes[b] for b in reversed(plain[end].encode("utf-8", "surrogatepass"))]
            self.known[plain] = np.array(found[::-1], np.int32).tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. The empty text has none."""
        split = [self.words.findall(" " + text) if text else [] for text in texts]
        used = set().union(*split)
        if self.pairs > self.remembered:
            self.apart.clear()
            self.pairs = 0
        new = used.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        self._learn(list(new - again))
        known = self.known.__getitem__
        out = [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; special ids have none."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


#: One coder for each vocabulary: the tasks of a worker process go on with what earlier ones learned.
_CODERS: dict[str, PieceCoder] = {}


def _coder(vocabulary: PieceVocabulary) -> PieceCoder:
    if vocabulary.path not in _CODERS:
        _CODERS[vocabulary.path] = PieceCoder(vocabulary)
    return _CODERS[vocabulary.path]


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", verify: bool = False) -> DataFrame:
    """``docs`` with the ids of each whole text, ``ids``, in place of the text.

    An empty text has no ids, a null text has null. ``verify`` adds ``restored``: whether
    decoding gives exactly the text. Other columns named so are replaced. Works on 500 texts
    at a time, so that a task holds few of its ids at once.
    """
    added = [T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("restored", T.BooleanType())] * verify
    kept = [f for f in docs.schema if f.name not in {text_col, *(a.name for a in added)}]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(len(kept)).to_pylist()
                ids = [None if t is None else i for t, i in zip(texts, coder.encode([t or "" for t in texts]), strict=True)]
                columns = [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
                if verify:
                    same = [None if t is None else coder.decode(i.tolist()) == t for t, i in zip(texts, ids, strict=True)]
                    columns.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in (*kept, *added)])

    return docs.select(*[f.name for f in kept], text_col).mapInArrow(encode, T.StructType([*kept, *added]))


def text_of_ids(vocabulary: PieceVocabulary, ids: Column) -> Column:
    """The text that :func:`encode_texts` encoded; null for null."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        coder = _coder(vocabulary)
        return pd.Series([None if r is None else coder.decode(r.tolist()) for r in rows], dtype=object)

    return decoded(ids)
