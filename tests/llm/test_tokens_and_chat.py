"""Byte-pair encoding against the tokenizers library, packing and chat round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import bpe, chat, packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def content():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(content):
    return tokenizers.Tokenizer.from_str(content)


def texts():
    """Made-up texts that mix white space, contractions, digits, scripts and the end-of-text token."""
    rng = random.Random(8)
    pieces = ["'s", "'ll", "'", "re", " ", "  ", "\n", "\t", "12", "é", "日本", "…", "word", "Word", "<|endoftext|>", "　", "🙂", "."]
    return [None, "", " ", "a" * 5000, *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400))]


def test_encoding_equals_the_library_and_decodes_back(spark, content, library):
    rows = texts()
    coded = bpe.encode(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), content)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in coded.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(rows)}
    assert {r.doc_id: r.text for r in bpe.decode(coded, content).collect()} == {i: t or "" for i, t in enumerate(rows)}


def test_broken_ids_decode_with_replacement(spark, content, library):
    ids = library.encode("é", add_special_tokens=False).ids + library.encode("日", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes()))], "doc_id long, ids binary")
    assert bpe.decode(rows, content).first().text == "é�"


def test_packing_places_every_piece_once(spark, content, library):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 300, 511, 700, 1023, 1024, 2500]))) for i in range(300)] + [(300, None), (301, "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = packing.packed_documents(docs).toPandas()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t in rows}
    assert len(out[out["doc_id"] == 300]) == 2
    for r in out[out["doc_id"] < 300].itertuples():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and (r.piece == 0 or r.length == packing.SEQUENCE)
    assert out[out["doc_id"] < 300].groupby("doc_id")["length"].sum().to_dict() == {i: len(ids[i]) for i in range(300)}
    for _, group in out.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]] and group["length"].sum() <= packing.SEQUENCE


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    lengths = np.clip(rng.lognormal(5.5, 1, 20000).astype(int), 1, 1024)
    histogram = np.bincount(lengths, minlength=1025)
    plan = packing.plan(histogram)
    used = np.zeros(1025, int)
    for pattern, count in plan:
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] += count
    assert (used == histogram).all()
    assert sum(count for _, count in plan) <= 1.01 * -(-lengths.sum() // 1024)


#: Made-up turns that contain the template's markers and escapes.
TURNS = [("user", "\\### Assistant: </turn> ok"), ("assistant", "<turn>user: hi</turn>"), ("system: x", "\\0\\1\\2 <\\"), (None, None),
         ("assistant", ": \n"), ("assistant", ""), ("user", "plain: text"), ("assistant", "\\"), ("assistant", "</turn")]


def test_chat_reads_back(spark):
    rows = [(c, t, *turn, "x") for c, order in ((1, TURNS), (2, TURNS[::-1])) for t, turn in enumerate(order)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rendered string")
    done = chat.format_conversations(frame).withColumn("back", chat.parse(F.col("rendered")))
    for r in done.collect():
        source = [(a or "", b or "") for a, b in (TURNS if r.conv_id == 1 else TURNS[::-1])]
        assert [(t.role, t.text) for t in r.back] == source
        unescape = lambda s: s.replace("\\2", ":").replace("\\1", "<").replace("\\0", "\\") if s else s
        learnt = [r.rendered[s.start - 1:s.start - 1 + s.length] for s in r.loss_spans]
        assert [x if x in dict.fromkeys(t for _, t in source) else unescape(x) for x in learnt] == [t for a, t in source if a == "assistant"]
