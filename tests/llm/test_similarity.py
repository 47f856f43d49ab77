"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from barcast.llm import caps, overlap
from barcast.llm.components import connected_components
from corpus_pipeline import keep_one_of_each_group


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_paths_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)] + [(200, x) for x in range(190, 220)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable(found, links)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_documents_equal_brute_force(spark):
    # Made-up texts: copies with edits, short ones, a passage that most texts share, nulls and exact repeats.
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=40)
    base = [rng.choices(words, k=n) for n in (3, 5, 8, 9, 12, 16, 30, 60, 150, 400) for _ in range(3)]
    texts = [None, "", "  ", "One", "one"]
    for text in base:
        for edits in (0, 0, 1, 2, len(text) // 40, len(text) // 25):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" \n" + " ".join(passage) if len(text) > 20 else ""))
    rows = list(enumerate(texts, start=10))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if b < a and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 60
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    groups = smallest_reachable(sets, links)
    assert found == {i: (len(sets[i]), groups[i]) for i in sets}


def test_a_document_delivered_twice_is_kept_once(spark):
    text = "a made-up text of nine words for this test"
    rows = [(1, text, "en"), (1, text, "en"), (2, text, "en"), (3, "another text", "en"), (3, "another text", "de"), (4, "a third one", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[4], rows[5]]


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    # One key that 300 sets share: a group of 200, one of 40 and 60 sets that aren't linked yet.
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 32)
    ids = range(300)
    group = {i: 0 if i < 200 else 200 if i < 240 else i for i in ids}
    lists = spark.createDataFrame([(7, i, 10) for i in ids] + [(8, 1, 10), (8, 250, 10)], "key long, id long, n long")
    links = spark.createDataFrame([(i, group[i]) for i in ids if group[i] != i], "a long, b long")
    sets = spark.createDataFrame([(i, bytearray(overlap.PLACES // 8)) for i in ids], "id long, bits binary")
    entries = overlap.mixed_lists(lists, links, sets).checkpoint()
    assert max(r["count"] for r in entries.groupBy("key").count().collect()) <= 4 * 32
    pairs = {(r.a, r.b) for r in overlap.cross_pairs(entries, closest=False).collect()}
    assert pairs == {(a, b) for a in ids for b in range(a) if group[a] != group[b]}


def test_no_documents(spark):
    assert overlap.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0.0, 0.0, 0.05, 0.1, 0.2)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0, None]), (904, [float("inf")] * 24), (905, [1.0]), (906, [2.0])]
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= caps.COSINE
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a > b] + [(906, 905)]
    found = {r.vec_id: r for r in caps.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    counted = sum(found[i].n_links for i in range(len(vectors)))
    assert 0.97 * (near.sum() - len(vectors)) <= counted <= near.sum() - len(vectors)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905)) and found[906].component_id == 905
    groups = smallest_reachable(found, links)
    assert np.mean([found[i].component_id == groups[i] for i in found]) > 0.97


def test_a_large_group_of_near_copies_is_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK_ROWS", 300)
    monkeypatch.setattr(caps, "TILE", 64)
    rng = np.random.default_rng(10)
    vectors = np.concatenate([rng.standard_normal(16) + 0.03 * rng.standard_normal((1500, 16)), rng.standard_normal((200, 16))])
    vectors[100:120] = vectors[100]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = (units @ units.T >= caps.COSINE).sum(1) - 1
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in caps.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in found] == [counts[i] for i in found]
    assert {found[i].component_id for i in range(1500)} == {0}


def test_no_vectors(spark):
    assert caps.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_vectors_with_dominant_dimensions_share_filters():
    rng = np.random.default_rng(8)
    dims, size, pairs = 64, 256, 400
    reach = caps.threshold(dims, size)
    for dominant in (3, 32):
        # Each pair has its own dominant dimensions, all in the first half.
        strong = rng.permuted(np.tile(np.arange(dims // 2), (pairs, 1)), axis=1) < dominant
        a, b = rng.standard_normal((2, pairs, dims)) * np.where(np.pad(strong, ((0, 0), (0, dims // 2))), 1, 0.01)
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b *= np.sqrt(1 - caps.COSINE**2) / np.linalg.norm(b, axis=1, keepdims=True)
        (a1, a2), (b1, b2) = caps.halves(a, size), caps.halves(caps.COSINE * a + b, size)
        shared = [np.minimum(a1[i][:, None] + a2[i], b1[i][:, None] + b2[i]).max() >= reach for i in range(pairs)]
        assert np.mean(shared) > 0.97, (dominant, np.mean(shared))
