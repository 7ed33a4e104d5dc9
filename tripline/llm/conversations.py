"""Repairs the turns of conversations by the cheapest edits, found as shortest paths with prices."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
#: How far a repaired conversation is: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What completing a conversation costs at its end, and the edits for it.
ENDINGS, ENDS = (0, 4, 2, 0), ("", "II", "I", "")
DELETE, INSERT, RENAME = 3, 2, 2
COSTS = {"K": 0, "D": DELETE, "I": INSERT, "R": RENAME}
#: Turns that one search covers. Longer conversations are searched from their end, piece by piece.
PIECE = 48
TURN = "conv_id string, at long, turn string, role string, text string, fault string, gap long, illegal long"
EDITS = "conv_id string, step long, edit string, turn string, role string, text string, fault string, gap long, illegal long"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _due(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, after: tuple[int, ...], first: bool) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The cheapest edits of a run of turns, from each state in which it may be met.

    A turn's code is the initial of its role, ``x`` if that is none of s, u and a, in upper
    case if its text is cut off, or ``d`` if it has to go. ``after`` has the cost of all that
    follows, by state; it is empty if nothing follows. Returns the whole costs by state, and the edits' initials, of equally
    cheap ones the first in ASCII order; for the ``first`` turns of a conversation only
    from its start.

    An auction finds the paths. Every node of the lattice (turns done, state) has a price that
    never exceeds the true cost from there. A path grows along arcs that its end's price
    pays for; where none does, the price rises to the least that would, and the path
    withdraws a step. A path that arrives has made its first node's price exact.
    """
    size, goal = len(codes), 4 * len(codes) + 4
    price = [0] * (goal + 1)
    behind = after or ENDINGS
    least = min(behind)
    for i in range(size, -1, -1):
        if i < size:
            least += DELETE if codes[i] == "d" else codes[i].isupper()
        price[4 * i : 4 * i + 4] = [least] * 4

    def arcs(node: int) -> list[tuple[str, int, int]]:
        i, state = divmod(node, 4)
        if i == size:
            return [("", behind[state], goal)]
        code, due = codes[i], _due(state)
        out = [("D", DELETE, node + 4), ("I", INSERT, 4 * i + due)]
        if code != "d":
            cut, role = int(code.isupper()), code.lower()
            if role == ("a" if due == ASSISTANT else "u"):
                out.append(("K", cut, 4 * i + 4 + due))
            elif role == "s" and state == START:
                out.append(("K", cut, 4 * i + 4 + SYSTEM))
            out.append(("R", RENAME + cut, 4 * i + 4 + due))
        return out

    def settle(origin: int) -> int:
        path = [origin]
        while path[-1] != goal:
            here = path[-1]
            cost, way = min((c + price[to], to) for _, c, to in arcs(here))
            if cost <= price[here]:
                path.append(way)
                continue
            price[here] = cost
            if len(path) > 1:
                path.pop()
        return price[origin]

    def trace(state: int) -> str:
        node, edits = state, ""
        settle(node)
        while node < 4 * size:
            for edit, cost, way in arcs(node):
                # An exact price is paid by every cheapest way on, once that way's own price is exact.
                if price[node] == cost + price[way] and price[node] == cost + settle(way):
                    edits, node = edits + edit, way
                    break
        return edits + ("" if after else ENDS[node % 4])

    states = [START] if first else range(4)
    edits = tuple(trace(s) for s in states)
    return tuple(price[s] for s in states), edits


def _planned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``plan`` to turns that come last ones first: at the first turn of each piece, its edits by state."""
    after: tuple[int, ...] = ()
    for frame in frames:
        codes, places = frame["code"].tolist(), frame["at"].tolist()
        plans: list[tuple[str, ...] | None] = [None] * len(codes)
        start = 0
        for i, at in enumerate(places):
            if at > 1 and i + 1 - start < PIECE and i + 1 < len(places):
                continue
            costs, plans[i] = cheapest_edits("".join(codes[start : i + 1][::-1]), after, at == 1)
            # Only differences between the costs behind matter for the edits before.
            after, start = () if at == 1 else tuple(c - min(costs) for c in costs), i + 1
        yield frame.drop(columns="code").assign(plan=plans)


def _edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the plans to turns in their order: one row for each edit."""
    state, step, tokens = START, 0, iter(())
    for frame in frames:
        rows = []
        for conv_id, at, turn, role, text, fault, gap, illegal, plan in frame.itertuples(index=False, name=None):
            if at == 1:
                state, step = START, 0
            if plan is not None:
                # Each turn's edit with the insertions behind it; the first has those before it too.
                tokens = iter(re.findall("I*[DKR]I*", plan[state]))
            for edit in next(tokens):
                step += 1
                if edit == "I":
                    state = _due(state)
                    rows.append((conv_id, step, edit, None, ROLES[state], "", None, 0, 0))
                    continue
                if edit == "R":
                    state = _due(state)
                    role = ROLES[state]
                elif edit == "K":
                    state = SYSTEM if role[0] == "s" else _due(state)
                rows.append((conv_id, step, edit, turn, role, text, fault, gap, illegal))
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in EDITS.split(", ")], dtype=object)


def _summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, of which only running totals are held."""
    held: tuple | None = None
    close = lambda conv_id, counts, audit, digest: (conv_id, *counts.values(), "".join(audit), digest.hexdigest())
    table = lambda rows: pd.DataFrame(rows, columns=["conv_id", *COUNTS, "audit", "repaired_sha256"], dtype=object)
    for frame in frames:
        rows = []
        for conv_id, step, edit, _, role, text, fault, gap, illegal in frame.itertuples(index=False, name=None):
            if step == 1:
                if held:
                    rows.append(close(*held))
                held = conv_id, dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
                between = ""
            _, counts, audit, digest = held
            counts["gaps"] += gap
            counts["illegal"] += illegal
            if fault:
                counts[fault] += 1
            counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        if rows:
            yield table(rows)
    if held:
        yield table([close(*held)])


def _edits(turns: DataFrame, then=lambda frames: frames, schema: str = EDITS) -> DataFrame:
    given = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    placed = given.withColumn("seen", F.row_number().over(alike))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "seen")
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(said == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    facts = placed.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.row_number().over(order).cast("long").alias("at"),
        F.col("turn").cast("string").alias("turn"),
        "role",
        "text",
        fault.alias("fault"),
        F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce((~F.concat(before, initial).isin("su", "ua", "au")).cast("long"), F.lit(0)).alias("illegal"),
        initial.alias("code"),
    )
    known = F.when(F.col("code").isin("s", "u", "a"), F.col("code")).otherwise("x")
    coded = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    # Python functions leave rows in their partitions, so that each sort below stays within a task and spills if it must.
    planned = (
        facts.withColumn("code", coded)
        .sortWithinPartitions("conv_id", F.desc("at"))
        .mapInPandas(_planned, f"{TURN}, plan array<string>")
        .sortWithinPartitions("conv_id", "at")
    )
    return planned.mapInPandas(lambda frames: then(_edited(frames)), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Edit conversations at least cost so that user and assistant alternate, after an optional system turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by number (nulls first), then role and text. Roles count by their initials;
    null roles and texts count as empty. A turn has to be deleted if its text is blank, or if
    its role and text stood earlier in the conversation. Deleting costs 3, giving a turn the
    role user or assistant 2, inserting an empty one 2, and a text that stays although it
    does not end in ``.``, ``!`` or ``?`` costs 1. Of equally cheap repairs the one whose edits'
    initials come first in ASCII order is taken.

    Returns a row for each edit, in the order of ``step``: ``conv_id``, ``step``, ``edit`` (``K``
    keep, ``R`` rename, ``D`` delete, ``I`` insert), ``turn``, ``role``, ``text`` and ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or null). Without the ``D`` rows, it is the repaired conversation.
    Conversations of any length are read as a stream; those without an id count as one.
    """
    kinds = dict(turns.dtypes)
    return _edits(turns).select(
        F.col("conv_id").cast(kinds["conv_id"]).alias("conv_id"), "step", "edit", F.col("turn").cast(kinds["turn"]).alias("turn"), "role", "text", "fault"
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Sum up, for each conversation, its faults and the edits of ``repaired_turns``.

    Returns ``conv_id``; ``gaps``, how many turn numbers are missing between the least and the
    largest; how many turns are ``blank``, ``duplicate`` and ``truncated`` (the first that holds
    counts); ``illegal``, how many neighbours' roles may not follow each other; the ``cost`` of
    the repair, ``audit``, its edits' initials, and ``repaired_sha256``, a digest of the repaired
    turns as lines ``role:text``. Conversations that only ``conversations`` lists (by
    ``conv_id``) have zeros and empty texts.
    """
    schema = f"conv_id string, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
    kind = dict(turns.dtypes)["conv_id"]
    summed = _edits(turns, _summed, schema).withColumn("conv_id", F.col("conv_id").cast(kind))
    if conversations is None:
        return summed
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    return asked.join(summed, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
