"""Conversation repair against a plain search over all edits, compared as (cost, audit) pairs."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache
from itertools import product

import pytest

from barcast.llm import repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def best_edits(rows):
    """rows: (initial, fault). Returns the least (cost, audit, resulting initials, - where deleted)."""
    @lru_cache(None)
    def go(i, last, inserted):
        ways = [(0, "", "")] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            for role in set(FOLLOWS[last]) & {"u", "a"}:
                cost, audit, roles = go(i, role, inserted + 1)
                ways.append((cost + 2, "I" + audit, role + roles))
        if i < len(rows):
            initial, fault = rows[i]
            cost, audit, roles = go(i + 1, last, 0)
            ways.append((cost + 3, "D" + audit, "-" + roles))
            if fault in ("", "truncated"):
                for edit, role, price in (("K", initial, 0), ("R", "u", 2), ("R", "a", 2)):
                    if role and role in FOLLOWS[last]:
                        cost, audit, roles = go(i + 1, role, 0)
                        ways.append((cost + price + (fault != ""), edit + audit, role + roles))
        return min(ways, default=(10**9, "", ""))

    return go(0, "", 0)


def expected(turns):
    """The report and digest of one conversation's (turn, role, text) rows."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, rows = set(), []
    for _, _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role[:1], fault))
    cost, audit, roles = best_edits(tuple(rows))
    lines, at = [], 0
    for edit, role in zip(audit, roles):
        if edit in "KR":
            lines.append(f"{turns[at][2] if edit == 'K' else NAMES[role]}:{turns[at][3]}")
        elif edit == "I":
            lines.append(f"{NAMES[role]}:")
        at += edit != "I"
    known = {t for has, t, *_ in turns if has}
    counts = [sum(f == name for _, f in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return [max(known) - min(known) + 1 - len(known) if known else 0, *counts, illegal, cost, audit, digest]


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_equals_plain_search(spark, monkeypatch, block):
    # Made-up conversations with blank, repeated, cut and misplaced turns, nulls and gaps.
    monkeypatch.setattr(repair, "BLOCK_ROWS", block)
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?  ", "cut", "", " \n", None, "More. And", "Zoë.\n"]
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "system", None, "", "tool"]
    chats = {c: [(rng.choice([None, *range(12)]) if rng.random() < 0.2 else i, rng.choice(roles), rng.choice(texts))
                 for i in range(rng.choice([1, 2, 3, 6, 14, 40]))] for c in range(90)}
    chats[None] = [(0, "user", "Yes."), (0, "user", "Yes."), (1, "user", "No!")]
    rows = [(c, *turn, 0) for c, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at int").repartition(3)
    report, repaired = repair.repair(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests(repaired).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {r.conv_id: [*[r[c] for c in names], digests.get(r.conv_id)] for r in report.collect()}
    assert found == {c: expected(turns) for c, turns in chats.items()}


def test_all_short_runs_of_rows():
    for codes in product("0148c2", repeat=4):
        rows = tuple(("sua?"[int(c, 16) // 4], ["", "truncated", "blank"][int(c, 16) % 4]) for c in codes)
        text = "".join(codes)
        assert repair.cheapest([(repair.weigh(text), 4)]) == best_edits(rows)[:2]
        assert repair.cheapest([(repair.weigh(c), 1) for c in codes]) == best_edits(rows)[:2]


def test_no_rows(spark):
    report, repaired = repair.repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.collect() == [] and repair.digests(repaired).collect() == []
