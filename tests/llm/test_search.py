"""Ranked search against scoring every pair of document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from barcast.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def rank_all(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    held = [(doc_id, found, found.total()) for doc_id, found in held if found]
    n, total = len(held), sum(size for *_, size in held)
    known = Counter(t for _, found, _ in held for t in found)
    out = []
    for item_id, text in items:
        best = []
        for doc_id, found, size in held:
            m = 25 + 75 * size * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * known[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, times in terms(text).items())
            if score:
                best.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if null else doc_id, -score)
                for rank, (score, null, doc_id) in enumerate(sorted(best)[:k], 1)]
    return out


def key(row):
    return tuple((v is None, v or 0) for v in row)


def found(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS item")
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS rank")
    return sorted((tuple(r) for r in search.search(docs, items, k).collect()), key=key)


def made_up():
    """Made-up texts: frequent and rare words, repeated rows, ties, empty texts and a very long one."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)] + ["Émile", "été", "naïve7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda size: rng.choice([" ", "-", ". "]).join(rng.choices(words, weights, k=size))
    docs = [(i, text(rng.choice([1, 3, 20, 60]))) for i in range(400)]
    docs += [(i + 1000, t) for i, t in docs[:80]] + docs[:5] + [(2000, None), (2001, " .-"), (None, text(30)), (2002, text(9000))]
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(30)] + [(3, "W1 w1 w250"), (40, None), (41, "unknownword"), (None, "w9")]
    return docs, items


def test_equals_scoring_every_pair(spark):
    docs, items = made_up()
    assert found(spark, docs, items, 7) == sorted(rank_all(docs, items, 7), key=key)


def test_query_sets_in_blocks_find_the_same(spark, monkeypatch):
    docs, items = made_up()
    monkeypatch.setattr(search, "ITEM_BYTES", 900)
    assert found(spark, docs, items, 3) == sorted(rank_all(docs, items, 3), key=key)


def test_empty_tables(spark):
    docs, items = made_up()
    assert found(spark, [], items, 3) == []
    assert found(spark, docs, [], 3) == []
    assert found(spark, [(1, None)], [(1, "w1")], 3) == []
