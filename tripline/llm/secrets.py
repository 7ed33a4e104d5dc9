"""Credentials in text: fixed patterns, and formats learned as probabilistic automata."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.shared import settled

#: Pattern, the group whose length counts, and the least length, in the order in which ties are listed.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
LEARNED = "format"
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
CLASSES = str.maketrans(
    "".join([string.digits, string.ascii_lowercase, string.ascii_uppercase]), "9" * 10 + "h" * 6 + "l" * 20 + "H" * 6 + "U" * 20
)
END = "$"  # stands in no token
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _symbols(token: str) -> str:
    """A token as character classes: digits, hexadecimal letters and other letters by case; marks stay."""
    return token.translate(CLASSES)


def _shares(ahead: Counter) -> tuple[int, dict[str, float]]:
    """How many visits there were, and the share of each next symbol and of each next two."""
    n, shares = ahead.total(), Counter()
    for symbols, times in ahead.items():
        for part in {symbols[:1], symbols}:
            shares[part] += times
    return n, {part: times / n for part, times in shares.items()}


def _gap(a: tuple[int, dict[str, float]], b: tuple[int, dict[str, float]]) -> float:
    """The largest difference of two states' shares, in units of what chance allows for so many visits."""
    (m, left), (n, right) = a, b
    return max(abs(left.get(s, 0) - right.get(s, 0)) for s in left.keys() | right.keys()) / (1 / math.sqrt(m) + 1 / math.sqrt(n))


@dataclass
class FormatAutomaton:
    """A probabilistic automaton of token formats.

    Learned by merging states that what follows them doesn't tell apart (after ALERGIA;
    Carrasco and Oncina, 1994). State 0 starts. ``passed`` counts the tokens' visits to each
    state, ``taken`` the symbols that they went on with.
    """

    passed: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])
    taken: list[Counter] = field(default_factory=lambda: [Counter()])

    def visits(self, token: str) -> Iterator[tuple[int, str, str]]:
        """Each state on a token's way with the next two symbols; the first move that is missing ends it.

        That move comes as the state that lacks it, its symbol and the two symbols after it.
        """
        symbols, state = _symbols(token) + END, 0
        yield state, "", symbols[:2]
        for i, symbol in enumerate(symbols[:-1], 1):
            if symbol not in self.moves[state]:
                yield state, symbol, symbols[i : i + 2]
                return
            state = self.moves[state][symbol]
            yield state, "", symbols[i : i + 2]

    def grow(self, visits: dict[tuple[int, str], Counter], certainty: float = 0.05, states: int = 64) -> bool:
        """Take over the counts of all tokens' visits and add the moves that they missed; false if none was.

        A move leads to the state most like its own target. If none could have the same
        probabilities, it leads to a new state, as long as there are fewer than ``states``.
        """
        bound = math.sqrt(0.5 * math.log(2 / certainty))
        known = [_shares(visits.get((state, ""), Counter())) for state in range(len(self.moves))]
        self.passed = [n for n, _ in known]
        self.taken = [Counter({s: round(share * n) for s, share in shares.items() if len(s) == 1}) for n, shares in known]
        missing = sorted(edge for edge in visits if edge[1])
        for state, symbol in missing:
            target = _shares(visits[state, symbol])
            gap, like = min((_gap(target, other) / bound, k) for k, other in enumerate(known))
            if gap > 1 and len(known) < states:
                like = len(known)
                known.append(target)
                self.moves.append({})
            self.moves[state][symbol] = like
        return bool(missing)

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood a character; a character that no example had there is nearly impossible."""
        state, total = 0, 0.0
        for symbol in _symbols(token):
            total += math.log((self.taken[state][symbol] + 0.01) / (self.passed[state] + 0.12))
            state = self.moves[state].get(symbol, state)
        return total / max(len(token), 1)


@dataclass
class SecretFormats:
    """Automata of credentials and of ordinary long tokens, and what tells them apart.

    ``floor`` is the least likelihood of any credential seen, ``margin`` a
    log-likelihood ratio that 99 of 100 ordinary tokens seen don't exceed; the others may be
    credentials that no pattern knows.
    """

    secret: FormatAutomaton
    ordinary: FormatAutomaton
    floor: float = -math.inf
    margin: float = 0.0

    def score(self, token: str) -> float:
        """Above 0: of a known format, and likelier a credential than nearly all ordinary tokens seen."""
        secret = self.secret.likelihood(token)
        return min(secret - self.floor, secret - self.ordinary.likelihood(token) - self.margin)


def find_secrets(text: str | None, formats: SecretFormats | None = None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text by start, in code points, end exclusive.

    The fixed patterns come first: leftmost, non-overlapping matches of each kind. Of
    the other long tokens, those that ``formats`` finds likelier to be a credential
    follow as kind ``format``.
    """
    text = text or ""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign":
            found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    tokens = [m.span() for m in TOKEN.finditer(text)]
    for start, end in tokens:
        # The other kinds are at least as long as a token and made of the same characters.
        for rank, kind in ((1, "access"), (2, "hex")):
            pattern, group, least = PATTERNS[kind]
            found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text, start, end) if len(m[group]) >= least]
    if formats:
        taken = [(start, end) for start, _, _, end in found]
        found += [
            (start, len(PATTERNS), LEARNED, end)
            for start, end in tokens
            if not any(a < end and start < b for a, b in taken) and formats.score(text[start:end]) > 0
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def learn_formats(docs: DataFrame) -> SecretFormats | None:
    """Learn credential formats from what the fixed patterns find in all documents.

    The different values that the patterns mark are the labelled credentials, all other
    long tokens the ordinary ones. None if either kind is missing. Only counts leave the
    tasks: they are bounded by the size of the automata, not by the number of tokens.
    """

    @F.pandas_udf("array<struct<secret:boolean,token:string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = find_secrets(text)
            marked = [PATTERNS[k][0].match(text, a, b)[PATTERNS[k][1]] for k, a, b in spans]
            rest = [m.span() for m in TOKEN.finditer(text or "")]
            rest = {text[a:b] for a, b in rest if not any(s < b and a < e for _, s, e in spans)}
            out.append([{"secret": True, "token": t} for t in marked] + [{"secret": False, "token": t} for t in rest])
        return pd.Series(out)

    tokens = settled(docs.select(F.explode(labelled("text")).alias("x")).select("x.*").distinct())
    automata = {True: FormatAutomaton(), False: FormatAutomaton()}
    growing = True
    while growing:
        visits = _all_visits(tokens, automata)
        if not all(visits.values()):
            return None
        growing = any([automaton.grow(visits[secret]) for secret, automaton in automata.items()])
    return _with_thresholds(tokens, SecretFormats(automata[True], automata[False]))


def _all_visits(tokens: DataFrame, automata: dict[bool, FormatAutomaton]) -> dict[bool, dict[tuple[int, str], Counter]]:
    """For each kind of token, how often each two symbols follow each state or missing move of its automaton."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter((s, *v) for s, t in zip(frame["secret"], frame["token"], strict=True) for v in automata[s].visits(t))
            yield pd.DataFrame([(*visit, n) for visit, n in seen.items()], columns=["secret", "state", "symbol", "ahead", "n"])

    counted = tokens.mapInPandas(count, "secret boolean, state int, symbol string, ahead string, n long")
    found: dict[bool, dict[tuple[int, str], Counter]] = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for r in counted.groupBy("secret", "state", "symbol", "ahead").agg(F.sum("n").alias("n")).collect():
        found[r.secret][r.state, r.symbol][r.ahead] = r.n
    return found


def _with_thresholds(tokens: DataFrame, formats: SecretFormats) -> SecretFormats:
    """Set ``floor`` and ``margin`` from all tokens; the margin is rounded up to thousandths."""

    @F.pandas_udf("double")
    def measure(secret: pd.Series, token: pd.Series) -> pd.Series:
        return pd.Series([formats.secret.likelihood(t) if s else formats.score(t) for s, t in zip(secret, token, strict=True)], dtype=float)

    measured = tokens.select("secret", measure("secret", "token").alias("x"))
    floor = measured.filter("secret").agg(F.min("x")).first()[0]
    steps = measured.filter("not secret").groupBy(F.ceil(F.col("x") * 1000).alias("step")).count().orderBy("step").collect()
    left = 0.99 * sum(r["count"] for r in steps)
    for r in steps:
        left -= r["count"]
        if left <= 0:
            break
    return SecretFormats(formats.secret, formats.ordinary, floor, max(0.0, r.step / 1000))


def secret_spans(text: Column, formats: SecretFormats | None = None) -> Column:
    """Spans of credentials in each text, as :func:`find_secrets` lists them; none in a null text."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, formats)] for t in texts])

    return spans(text)


def redacted(text: Column, formats: SecretFormats | None = None, mark: str = "[secret]") -> Column:
    """Each text with every credential, overlapping ones together, replaced by ``mark``; null stays null."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_secrets(text, formats):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)

    return replace(text)
