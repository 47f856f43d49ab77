"""Toxicity scores: abusive words, also misspelled or inflected, weighed by the words around them.

The lexicon is learnt from labelled texts: whole words and word beginnings
that are found in far more toxic texts than chance allows. Its trie is
intersected with the Levenshtein automaton of one edit, which gives a single
table of states; a block of words runs through it letter by letter, all words
at once. What a match of each term weighs, exact or misspelled, is learnt from
the same texts, so a misspelling that is a common harmless word weighs
nothing.

A lone match is often a quotation or a chance; abuse comes in numbers. So each
match is judged in a window of words: matches between quotation marks are
summed apart, and matches near each other strengthen each other. A logistic
regression turns these sums into a score.

Defined cases: a null text is empty; a text without a match gets the lowest
score; without labelled rows every score is nearly 0. Null labels are
ignored. Words are runs of letters and digits; only terms of at least five
letters may be misspelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import documents, in_fold, text_blocks
from barcast.session import ensure_checkpoint_dir, ship_package

#: The model is fitted on about this many labelled texts, chosen by a hash of their ids.
SAMPLE = 6000
MAX_TERMS = 200
TERM_LETTERS = range(4, 25)
#: Words on each side of a match that are its context.
WINDOW = 10
CUTOFF = 0.5

_END = "$"  # marks a term that must be the whole word; never part of a word
_LETTER = np.array([chr(c).isalnum() for c in range(0xFFFF)] + [False])
_QUOTE = np.isin(np.arange(0x10000), [ord(c) for c in "\"“”„‟«»‹›"])


def find_terms(known: DataFrame) -> list[str]:
    """Words (with an end mark) and word beginnings that mark toxic texts in ``known`` (text, label).

    A term's share of toxic texts is compared with that of all texts by a
    likelihood ratio, which must outweigh the number of terms tried. Of terms
    that begin alike, the most telling one is kept.
    """
    tried = Observation()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    last = F.lit(TERM_LETTERS[-1])
    terms = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) >= TERM_LETTERS[0]), lambda w: F.concat(
        F.transform(F.sequence(F.lit(TERM_LETTERS[0]), F.least(F.length(w), last)), lambda k: F.substring(w, F.lit(1), k)),
        F.when(F.length(w) <= last, F.array(F.concat(w, F.lit(_END)))).otherwise(F.array().cast("array<string>")))))
    counted = known.select("label", F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).observe(tried, F.count(F.lit(1)).alias("n"))
    share = known.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return []
    toxic, n = F.col("toxic"), F.col("n")
    clean = n - toxic
    ratio = 2 * (toxic * F.log(toxic / (n * share)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - share)))).otherwise(0))
    telling = counted.filter((toxic > 2) & (toxic > 2 * share * n)).select("term", ratio.alias("ratio"))
    best = telling.orderBy(F.desc("ratio"), F.desc(F.length("term")), "term").limit(50 * MAX_TERMS).collect()
    kept: list[str] = []
    for term, ratio in best:
        plain = term.rstrip(_END)
        if ratio > 2 * np.log(tried.get["n"]) and not any(plain.startswith(k.rstrip(_END)) or k.startswith(plain) for k in kept):
            kept.append(term)
    return kept[:MAX_TERMS]


@dataclass
class Automaton:
    """A table of states that recognises the terms with up to one edit.

    ``letters`` maps code points to columns of ``table``; 0 is no letter.
    ``match`` gives, for the state at a word's end, 2 * term + edits, or -1.
    No letter changes the match of a ``settled`` state.
    """

    letters: np.ndarray
    table: np.ndarray
    match: np.ndarray
    settled: np.ndarray


def compile_terms(terms: list[str], fuzzy_letters: int = 5) -> Automaton:
    children: list[dict[str, int]] = [{}]
    ends: dict[int, tuple[int, bool, bool]] = {}
    for i, term in enumerate(terms):
        node = 0
        for c in term.rstrip(_END):
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends[node] = i, term.endswith(_END), len(term.rstrip(_END)) >= fuzzy_letters

    def close(reached: dict[int, int], match):
        """Adds the nodes reached by letters that the word leaves out; a finished beginning stays a match."""
        for node, edits in list(reached.items()):
            if edits == 0:
                for child in children[node].values():
                    reached.setdefault(child, 1)
        for node, edits in reached.items():
            if node in ends:
                term, whole, fuzzy = ends[node]
                if not whole and (edits == 0 or fuzzy):
                    match = min(match, (edits, term)) if match else (edits, term)
        if match:
            reached = {node: edits for node, edits in reached.items() if edits < match[0]}
        return frozenset(reached.items()), match

    def step(state, c: str):
        nodes, match = state
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            after[node] = min(edits, after.get(node, 2))

        for node, edits in nodes:
            if c in children[node]:
                reach(children[node][c], edits)
            if edits == 0:
                reach(node, 1)
                for child in children[node].values():
                    reach(child, 1)
        return close(after, match)

    alphabet = sorted({c for term in terms for c in term.rstrip(_END)})
    column = {c: i + 2 for i, c in enumerate(alphabet)}
    letters = _LETTER.astype(np.int64)
    for c in alphabet:
        for form in {c, c.upper()}:
            if len(form) == 1:
                letters[min(ord(form), 0xFFFF)] = column[c]
    start = close({0: 0}, None)
    number, states, rows = {start: 0}, [start], []
    for state in states:
        near = {c for node, _ in state[0] for c in children[node]}
        row = {}
        for c in ["", *near]:
            after = step(state, c)
            if after not in number:
                number[after] = len(states)
                states.append(after)
            row[c] = number[after]
        line = np.full(len(alphabet) + 2, row.pop(""), np.int32)
        for c, after in row.items():
            line[column[c]] = after
        rows.append(line)

    def outcome(state) -> int:
        nodes, match = state
        found = [match] if match else []
        for node, edits in nodes:
            if node in ends:
                term, _, fuzzy = ends[node]
                if edits == 0 or fuzzy:
                    found.append((edits, term))
        return min((2 * term + edits for edits, term in [min(found)]), default=-1) if found else -1

    return Automaton(letters, np.stack(rows), np.array([outcome(s) for s in states], np.int32),
                     np.array([not s[0] for s in states]))


@dataclass
class Matches:
    """The matches in a block of texts: their text, term code, place among all words, and whether they are quoted."""

    text: np.ndarray
    code: np.ndarray
    place: np.ndarray
    quoted: np.ndarray
    words: np.ndarray  # number of words of each text


def find_matches(data: np.ndarray, offsets: np.ndarray, automaton: Automaton) -> Matches:
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    points = np.minimum(points, 0xFFFF)
    edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = automaton.letters[points]
    inside = np.concatenate([[False], letters > 0, [False]])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = edges[(edges > 0) & (edges < len(points))]
    begins[cuts] |= letters[cuts] > 0
    stops[cuts - 1] |= letters[cuts - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    before = np.searchsorted(starts, edges)
    state = np.zeros(len(starts), np.int32)
    running, letter = np.arange(len(starts)), starts.copy()
    while len(running):
        state[running] = automaton.table[state[running], letters[letter]]
        letter += 1
        more = (letter < ends[running]) & ~automaton.settled[state[running]]
        running, letter = running[more], letter[more]
    place = np.flatnonzero(automaton.match[state] >= 0)
    text = np.searchsorted(before, place, side="right") - 1
    marks = np.concatenate([[-1], np.flatnonzero(_QUOTE[points]), [len(points) + 1]])
    after = np.searchsorted(marks, starts[place])
    first = starts[np.maximum(place - WINDOW, before[text])] if len(place) else place
    last = ends[np.minimum(place + WINDOW, before[text + 1] - 1)] if len(place) else place
    # a mark just before the window's first word or just after its last belongs to it
    quoted = (marks[after - 1] >= np.maximum(first - 1, edges[text])) & (marks[after] <= np.minimum(last, edges[text + 1] - 1))
    return Matches(text, automaton.match[state[place]], place, quoted, np.diff(before))


def features(found: Matches, weights: np.ndarray) -> np.ndarray:
    """Per text: what its matches weigh, unquoted and quoted, their strongest window, and their share of the words."""
    value = weights[found.code]
    held = value > 0
    text, place, value, quoted = found.text[held], found.place[held], value[held], found.quoted[held]
    n = len(found.words)
    plain = np.bincount(text, value * ~quoted, n)
    cited = np.bincount(text, value * quoted, n)
    sums = np.concatenate([[0.0], np.cumsum(value * ~quoted)])
    first = np.maximum(np.searchsorted(place, place - WINDOW), np.searchsorted(text, text))
    last = np.minimum(np.searchsorted(place, place + WINDOW, side="right"), np.searchsorted(text, text, side="right"))
    window = np.zeros(n)
    np.maximum.at(window, text, sums[last] - sums[first])
    share = 100 * np.bincount(text, ~quoted, n) / np.maximum(found.words, 1)
    return np.log1p(np.stack([plain, cited, window, share], 1))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, an intercept, which is the only one without a penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (len(w) - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += change * min(1.0, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-8:
            break
    return w


@dataclass
class Model:
    automaton: Automaton
    weights: np.ndarray  # of each term, exact and misspelled
    logistic: np.ndarray


def _run(rows: DataFrame, automaton: Automaton, column: str, kind: str, describe) -> DataFrame:
    """Replaces the text by ``column``: the arrays that ``describe`` makes of the matches in each block."""
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def run(batches):
        for batch in batches:
            parts = [describe(find_matches(data, offsets, automaton))
                     for _, data, offsets in text_blocks(batch.column("text"))]
            values = pa.concat_arrays(parts) if parts else pa.array([], kinds[kind])
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], values],
                                             [*[f.name for f in kept], column])

    kinds = {"double": pa.float64(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64())}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{schema}, `{column}` {kind}")


def fit(known: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``known`` rows of (doc_id, text, label 0 or 1)."""
    ensure_checkpoint_dir(known.sparkSession)
    known = known.select("doc_id", F.col("label").cast("int").alias("label"), "text").filter("label is not null")
    share = min(1.0, sample / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).select("label", "text").checkpoint()
    terms = find_terms(known)
    automaton = compile_terms(terms)

    def codes(found: Matches) -> pa.Array:
        pairs = np.unique(np.stack([found.text, found.code], 1), axis=0)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(found.words) + 1))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(pairs[:, 1], pa.int32()))

    base = known.agg(F.avg("label")).first()[0] or 0.0
    toxic, total = np.zeros(2 * len(terms)), np.zeros(2 * len(terms))
    for code, a, b in _run(known, automaton, "code", "array<int>", codes).select("label", F.explode("code").alias("code")) \
            .groupBy("code").agg(F.sum("label"), F.count(F.lit(1))).collect():
        toxic[code], total[code] = a, b
    # an unseen misspelling weighs half of what its term does
    odds = np.log((toxic + 2 * base + 1e-9) / (total - toxic + 2 * (1 - base) + 1e-9)) - np.log((base + 1e-9) / (1 - base + 1e-9))
    weights = np.maximum(odds, 0)
    weights[1::2] = np.where(total[1::2] > 0, weights[1::2], weights[0::2] / 2)

    def describe(found: Matches) -> pa.Array:
        x = features(found, weights)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))

    table = _run(known, automaton, "x", "array<double>", describe).toArrow()
    if not table.num_rows:
        return Model(automaton, weights, np.array([0, 0, 0, 0, -30.0]))
    x = table.column("x").combine_chunks().flatten().to_numpy().reshape(-1, 4)
    return Model(automaton, weights, fit_logistic(x, table.column("label").to_numpy()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, and drops the text."""
    def describe(found: Matches) -> pa.Array:
        z = features(found, model.weights) @ model.logistic[:-1] + model.logistic[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return _run(docs, model.automaton, "score", "double", describe)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", in_fold("doc_id", 5, 0).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(F.col("toxic").isNotNull())
    known = docs.filter(~F.col("held_out")).join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return score(docs.select("doc_id", "held_out", "text"), fit(known)).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))
