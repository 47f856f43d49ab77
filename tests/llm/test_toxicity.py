"""Toxicity: the word automaton against edit distances, and scores of texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from barcast.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances():
    # Made-up terms; a dollar sign ends a whole word.
    terms = ["blork$", "grumfle", "grumpy$", "zorp$", "éblat"]
    rng = random.Random(13)
    words = []
    for _ in range(4000):
        word = list(rng.choice(terms).rstrip("$"))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "o", "r"])
        words.append("".join(word) + rng.choice(["", "", "ing"]))
    words = [w for w in words if w]
    text = " ".join(words).encode()
    found = toxicity.find_matches(np.frombuffer(text, np.uint8), np.array([0, len(text)]), toxicity.compile_terms(terms))
    edits = np.full(len(words), -1)
    edits[found.place] = found.code % 2

    def least(word):
        best = []
        for term in terms:
            plain = term.rstrip("$")
            forms = [word] if term.endswith("$") else [word[:n] for n in range(len(word) + 1)]
            best.append(min(distance(form, plain) for form in forms) if len(plain) > 4 else 2 * (word != plain))
        return min(best) if min(best) < 2 else -1

    assert edits.tolist() == [least(w) for w in words]


def made_up(spark, n, seed):
    """Made-up texts: abusive ones hold several words of a made-up list, one in three misspelled; some clean ones quote one."""
    rng = random.Random(seed)
    bad = ["blorkish", "grumflet", "vexnoid", "splorty"]
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 200))
        label = int(i % 5 == 0)
        for _ in range(rng.randint(3, 6) if label else i % 5 == 1):
            word = rng.choice(bad)
            if label and rng.random() < 0.3:
                word = word[:3] + "q" + word[4:]
            words.insert(rng.randrange(len(words)), word if label else f'they said "{word}" once')
        rows.append((i, " ".join(words), label))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_unseen_texts_are_told_apart(spark):
    model = toxicity.fit(made_up(spark, 1500, 1))
    rows = toxicity.score(made_up(spark, 800, 2).withColumn("x", F.lit(1)), model).collect()
    wrong = [r for r in rows if (r.score >= 0.5) != r.label]
    assert len(wrong) <= 8, wrong[:5]


def test_odd_rows(spark):
    known = made_up(spark, 600, 3)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " .\n"), (None, "blorkish " * 30000), (4, "x" * 300000)],
                                "doc_id long, text string").withColumn("code", F.lit("mine"))
    model = toxicity.fit(known.union(spark.createDataFrame([(9, None, None), (10, None, 0)], known.schema)))
    scores = {r.doc_id: r.score for r in toxicity.score(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] == scores[4] == min(scores.values()) < 0.1 and scores[None] > 0.9
    assert toxicity.score(odd.limit(0), model).collect() == []
    for rows in (known.limit(0), known.filter("label = 0")):
        assert toxicity.score(odd, toxicity.fit(rows)).agg(F.max("score")).first()[0] < 0.01
