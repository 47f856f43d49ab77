"""Rules, classifiers, language identification, language model and page texts on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import language, quality, rules, suffix_tree
from barcast.llm.pages import extract, main_text

WORD = r"[^\x20\x09-\x0D]+"
#: Made-up texts with nulls, white space alone, repeats, control characters and a very long line.
ODD = [None, "", " \n\t ", "one", "a b c a b c a b c", "Étude à Paris\nÉtude à Paris\n\n#$%", "x " * 3000, "same\nsame\n same",
       "\x0bA\x0cB   c", "日本語 テスト 日本語 テスト 日本語 テスト"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_features_match_plain_python(spark):
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD)], "doc_id long, text string, h string")
    for r in rules.quality_features(rows).collect():
        text = ODD[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 500), (9, 500), (0, 5000), (40, 5000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.withColumn("p", rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(exact, rel=1e-9)


def test_cutoffs_spare_good_documents(spark):
    # 2,000 good documents with measures up to 0.3 and too few of the second stratum to prove anything.
    good = [(i, "a", True, *[0.3 * (i % 100) / 100] * 4) for i in range(2000)] + [(9000, None, True, *[0.0] * 4)]
    frame = spark.createDataFrame(good, "doc_id long, s string, good boolean, " + ", ".join(f"{m} double" for m in rules.MEASURES))
    sets = [(c,) * 4 for c in (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02)]
    cutoffs = rules.fit_cutoffs(frame, "s", "good", rule_sets=sets)
    assert {(r.stratum, r.cutoff) for r in cutoffs.collect()} == {("a", 0.3)}
    judged = rules.apply_cutoffs(frame, cutoffs, "s")
    assert judged.count() == 2001 and judged.filter("not passed").count() == 0


def test_all_rules_together_keep_their_promise(spark):
    # 300 made-up corpora in which each measure of a good document is above x with probability (1 - x)**12.
    rng = np.random.default_rng(2)
    n, corpora, error = 700, 300, 0.1
    values = 1 - rng.random((corpora * n, 4)) ** (1 / 12)
    rows = spark.createDataFrame([(i // n, True, *map(float, v)) for i, v in enumerate(values)],
                                 "s long, good boolean, " + ", ".join(f"{m} double" for m in rules.MEASURES))
    found = {}
    for r in rules.fit_cutoffs(rows, "s", "good", error=error * corpora).collect():
        found.setdefault(r.stratum, []).append(1 - (1 - r.cutoff) ** 12)
    broken = sum(1 - np.prod(kept) > 0.01 for kept in found.values())
    assert len(found) > 250 and broken <= 1.5 * error * corpora


def letters(rng, alphabet, n):
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_language_model_is_right_on_unseen_texts_and_majority_wins(spark):
    rng = random.Random(3)
    sets = {"aa": "abcde", "bb": "fghij", "cc": "klmnoé"}
    rows = [(i, letters(rng, sets[lang], 40), lang) for i, lang in enumerate(list(sets) * 40)]
    model = language.fit(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    unseen = [(i, letters(rng, sets[lang], 30), lang) for i, lang in enumerate(list(sets) * 10)]
    unseen += [(100, letters(rng, "abcde", 200) + " " + letters(rng, "fghij", 60), "aa"), (101, None, "und"), (102, "12 !?", "und")]
    found = language.predict(spark.createDataFrame(unseen, "doc_id long, text string, truth string"), model).collect()
    assert all(r.truth == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == len(unseen)


def test_languages_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit(empty) is None
    one = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language.predict(one, None).first().lang_pred == "und"


@pytest.mark.parametrize("n", [2, 4, 5, 9, 30])
def test_codewords_are_apart(n):
    code = language.codebook(n).astype(int)
    gaps = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
    assert min(gaps) >= (1 if n == 2 else 2 if n < 4 else 4)


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(4)

    def text(bad):
        words = letters(rng, "abcdefgh", rng.randint(20, 80)).split()
        return " | ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."

    rows = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 > 0)) for i in range(400)], "doc_id long, text string, label int")
    weights = quality.fit(rows)
    test = [(i, text(i % 2 == 0), i % 2) for i in range(60)] + [(99, None, 1), (98, "", 1)]
    scored = quality.score(spark.createDataFrame(test, "doc_id long, text string, truth int"), weights).collect()
    assert all((r.score >= quality.CUTOFF) == bool(r.truth) for r in scored if r.doc_id < 60)
    assert len({r.score for r in scored if r.doc_id >= 98}) == 1


def test_quality_can_depend_on_word_order_alone(spark):
    # Made-up texts: the same words, forwards in good texts and backwards in bad ones.
    words = [a + b for a in "bcdfg" for b in "aeiou"]
    rows = [(i, " ".join((words[i % 25:] + words[:i % 25])[::1 if i % 2 else -1]), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = quality.score(docs, quality.fit(docs.filter("doc_id < 150"))).filter("doc_id >= 150").collect()
    assert all((r.score >= quality.CUTOFF) == bool(r.label) for r in scored)


def test_word_frequency_score_and_proper_model(spark):
    texts = [(i, bool(i % 3 == 2), t) for i, t in enumerate([*ODD, "The cat sat", "the CAT ran", "the dog"] * 2)]
    out = {r.doc_id: r for r in suffix_tree.score_documents(
        spark.createDataFrame(texts, "doc_id long, held_out boolean, text string")).collect()}
    tokens = {i: [*re.findall(WORD, lower(t)), None] for i, _, t in texts}
    counts = Counter(w for i, held, _ in texts if not held for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, held, _ in texts:
        r = out[i]
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r.score < 0


def test_suffix_tree_probabilities_add_up_to_one():
    import numpy as np
    text = np.frombuffer(b"abracadabra abracadabra " * 50, np.uint8).astype(np.uint64)
    keys = text[1:] | text[:-1] << np.uint64(8)
    levels = []
    for bits in (8, 16):
        seen, n = np.unique(keys & np.uint64(2**bits - 1), return_counts=True)
        states, first, = np.unique(seen >> np.uint64(8), return_index=True)
        levels.append((states, np.add.reduceat(n, first).astype(float), np.diff(np.append(first, len(seen))), seen, n.astype(float)))
    tree = suffix_tree.SuffixTree(levels)
    for context in (ord("a"), ord("b"), ord("z")):
        every = np.arange(256, dtype=np.uint64) | np.uint64(context << 8)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1)


#: A made-up page with every kind of boilerplate, unclosed tags and character references.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header>Site name</header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>The  title</h1></header><p>First &amp; <b>bold</b>ly long paragraph of the article text.<p>Short.
<div class="ad">Buy now</div><p>Another long paragraph that belongs to the article &eacute;.</p>
<section id="comments"><p>A reader wrote a rather long comment here as well.</p></section></article>
<aside>More to read</aside><form>Name <input></form><footer>&copy; someone</footer></body></html>"""


def test_main_text(spark):
    expected = "The title First & boldly long paragraph of the article text. Short. Another long paragraph that belongs to the article é."
    assert main_text(PAGE) == expected
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>x</nav>"), (5, "plain &lt; text")], "page_id long, html string")
    assert {r.page_id: r.text for r in extract(rows).collect()} == {1: expected, 2: "", 3: "", 4: "", 5: "plain < text"}


#: Made-up paragraphs, the second much shorter than the others.
PARTS = ["A long first paragraph of the page, which goes on for quite a few words. " * 6, "A short ending.", "One more long paragraph, with its own words. " * 8]
LONG, SHORT, MORE = (" ".join(x.split()) for x in PARTS)
AROUND = '<nav><a href="/">Home</a></nav>{}<div class="comments"><p>A made-up comment.</p></div><footer>Someone</footer>'


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", '<div class="content has-sidebar">{}</div>', '<form><div id="page-with-menu">{}</div></form>'])
@pytest.mark.parametrize("inner", ["{}", "<article>{}</article>", "<main>{}</main>"])
def test_a_wrapper_that_looks_like_boilerplate_keeps_its_page(wrapper, inner):
    body = inner.format(f"<p>{LONG}</p><p>{SHORT}</p><p>{MORE}</p>")
    assert main_text(f"<body>{AROUND.format(wrapper.format(body))}</body>") == f"{LONG} {SHORT} {MORE}"
    assert main_text(f"<body>{wrapper.format(AROUND.format(body))}</body>") == f"{LONG} {SHORT} {MORE}"


@pytest.mark.parametrize("tag", ["div", "section"])
def test_short_parts_beside_the_longest_container_stay(tag):
    parts = [f"<p>{SHORT}</p>", f"<p>{LONG}</p><p>{MORE}</p><p>{LONG}</p>", f"<p>{SHORT}</p>"]
    body = "".join(f"<{tag}>{p}</{tag}>" for p in parts)
    menu = '<div><a href="/a">One</a> <a href="/b">Two</a></div>'
    assert main_text(f"<body>{menu}<div>{body}</div></body>") == f"{SHORT} {LONG} {MORE} {LONG} {SHORT}"
    assert main_text(f"<body>{AROUND.format(body)}</body>") == f"{SHORT} {LONG} {MORE} {LONG} {SHORT}"


def plain_long_contexts(texts):
    """A plain statement of the long contexts: gain of a word after another one, and what is left to spelling."""
    words = [re.findall(WORD, lower(t)) for t in texts]
    usual = Counter(w for text in words for w in text)
    pairs = Counter(p for text in words for p in zip(text, text[1:]))
    ratios, left = {}, {}
    for word, total in usual.items():
        after = {b: n for (a, b), n in pairs.items() if a == word and n >= 2}
        if not after:
            continue
        rest = 1 - sum(n - 0.75 for n in after.values()) / total
        saved = (sum(n * math.log2((n - 0.75) / total / (usual[b] / usual.total())) for b, n in after.items())
                 + (total - sum(after.values())) * math.log2(rest))
        if saved >= 10:
            left[word] = math.log10(rest)
            ratios |= {(word, b): (n - 0.75) / total / rest for b, n in after.items()}
    return ratios, left


@pytest.mark.parametrize("frequent", [0.0, 2.0])
def test_long_contexts_match_plain_python(spark, monkeypatch, frequent):
    # Made-up texts. With a least share of 0 every word and pair is sent to the tasks; with 2 all are looked up by the join.
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    rng = random.Random(5)
    names = [a + b for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti")]
    texts = [" ".join(w for _ in range(12) for w in rng.choice([("Golden", "gate"), ("silver", "spoon"), (rng.choice(names),)])) for _ in range(60)]
    learnt, asked = texts[:40], [*texts[40:], *ODD, texts[50]]
    rows = [(i, False, t) for i, t in enumerate(learnt)] + [(100 + i, True, t) for i, t in enumerate(asked)] + [(100, True, asked[0])]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")
    long = {}
    for r in suffix_tree.score_documents(docs).filter("held_out").collect():
        assert long.setdefault(r.doc_id, r.score) == pytest.approx(r.score)

    ratios, left = plain_long_contexts(learnt)
    assert ("golden", "gate") in ratios
    # The tree of short contexts, asked for every word by itself, gives the spelling that long contexts fall back on.
    seen = suffix_tree.count_corpus(docs.filter("not held_out")).filter("kind = 0")
    tree = suffix_tree.grow(seen.select("key", "n"), seen.agg(F.sum("n")).first()[0])
    for i, text in enumerate(asked):
        words, stream = re.findall(WORD, lower(text)), b""
        score = 0.0
        for k, word in enumerate([*words, "\0"]):
            spelled = 0.0
            for byte in (word if word == "\0" else word + " ").encode():
                context = stream[-suffix_tree.DEPTH:][::-1]
                key = byte | sum(c << 8 * (j + 1) for j, c in enumerate(context))
                spelled += tree.log10(np.array([key], np.uint64))[0]
                stream += bytes([byte])
            before = words[k - 1] if k else None
            score += left.get(before, 0.0) + math.log10(10**spelled + ratios.get((before, word), 0.0))
        assert long[100 + i] == pytest.approx(score, rel=1e-5)


def test_language_model_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, held_out boolean, text string")
    assert suffix_tree.score_documents(empty).collect() == []
    alone = spark.createDataFrame([(1, True, "a b"), (2, True, None)], empty.schema)
    assert {r.doc_id: round(r.score / math.log10(256)) for r in suffix_tree.score_documents(alone).collect()} == {1: -5, 2: -1}
