"""Repaired conversations against a search of all short edit sequences. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pandas as pd

from tripline.llm import conversations


def slow_repair(rows):
    """Plain dynamic programming over the least (cost, edits) of each number of turns done and output so far."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {(0, ""): (0, "", ())}
    for i in range(len(rows) + 1):
        for _ in range(3):  # insertions after this many turns
            for (done, out), (cost, edits, kept) in sorted(best.items()):
                if done == i:
                    for who in ("user", "assistant"):
                        add(best, (i, tail(out + who[0])), (cost + 2, edits + "I", (*kept, f"{who}:")))
        if i == len(rows):
            break
        _, role, text = rows[i]
        for (done, out), (cost, edits, kept) in sorted(best.items()):
            if done != i:
                continue
            add(best, (i + 1, out), (cost + 3, edits + "D", kept))
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                add(best, (i + 1, tail(out + (role or " ")[0])), (cost + cut, edits + "K", (*kept, f"{role}:{text}")))
                for who in ("user", "assistant"):
                    add(best, (i + 1, tail(out + who[0])), (cost + cut + 2, edits + "R", (*kept, f"{who}:{text}")))
    cost, edits, kept = min(v for (done, out), v in best.items() if done == len(rows) and out in ("", "a"))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def tail(roles):
    """What matters of the roles so far: the last one, or ``!`` if they can't begin a sound conversation."""
    sound = re.fullmatch(r"s?|s?u|.*au|.*ua|[ua]", roles) and roles != "a"
    return roles[-1:] if sound else "!"


def add(best, key, value):
    if key[1] != "!" and value[:2] < best.get(key, (999,))[:2]:
        best[key] = value


def conversation(rng):
    roles = ["system", "user", "assistant", "user", "assistant", "User", "bot", None, ""]
    texts = ["One.", "Two!", "three", "four ", "Five? ", "", " \n", None, "ok ", "日本."]
    return [(rng.choice([None, *range(8)]), rng.choice(roles[: rng.choice([5, 9])]), rng.choice(texts)) for _ in range(rng.randint(1, 9))]


def test_repairs_equal_dynamic_programming(spark):
    rng = random.Random(3)
    chats = {i: conversation(rng) for i in [*range(400), None]}
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string")
    asked = spark.createDataFrame([*[(i,) for i in chats], (999,), (999,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_repairs(turns, asked).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: slow_repair([(t, r or "", x or "") for t, r, x in turns]) for i, turns in chats.items()}
    kept = conversations.repaired_turns(turns).filter("edit <> 'D' and conv_id = 7").orderBy("step").collect()
    assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest() == got[7][-1]
    assert conversations.conversation_repairs(turns.limit(0)).count() == 0


def test_long_conversations_are_searched_in_pieces_with_equal_results(monkeypatch):
    rng = random.Random(4)
    codes = [rng.choices("suaxSUAXd", k=rng.randint(1, 30)) for _ in range(300)]
    rows = [(i, at + 1, turn[at]) for i, turn in enumerate(codes) for at in reversed(range(len(turn)))]
    turns = pd.DataFrame(rows, columns=["conv_id", "at", "code"])

    def edits(piece, frame_rows):
        monkeypatch.setattr(conversations, "PIECE", piece)
        frames = [turns.iloc[i : i + frame_rows] for i in range(0, len(turns), frame_rows)]
        planned = pd.concat(conversations._planned(iter(frames))).sort_values(["conv_id", "at"])
        role = planned.pop("plan")
        planned = planned.assign(turn=1, role=[c.lower() for i in codes for c in i], text="", fault=None, gap=0, illegal=0, plan=role)
        done = pd.concat(conversations._edited(iter([planned])))
        return done.groupby("conv_id")["edit"].sum().tolist()

    assert edits(3, 7) == edits(30, len(turns))
