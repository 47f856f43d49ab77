"""Byte-level byte-pair encoding and decoding of whole text columns.

Texts are split into words by character class, as byte-level BPE
tokenizers do. Each distinct word is merged once per task: a priority
queue holds the merge rank of every adjacent pair of a doubly linked
symbol list, and entries whose symbols have changed meanwhile are skipped.
Decoding concatenates the vocabulary's byte strings.

Token ids travel as binary columns of little-endian unsigned 32-bit
integers. Defined cases: a null text is empty and has no ids; added tokens
of the vocabulary in a text get their own id; ids that don't form valid
UTF-8 decode with U+FFFD in place of the broken bytes.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import HashCache, documents, span_hashes, text_blocks
from barcast.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Distinct words whose ids a task keeps before it starts anew, and words handed to the encoder at a time.
KEPT_WORDS = 600_000
GIVEN_WORDS = 4096


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    # Characters with the Unicode property White_Space.
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def split_words(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Start bytes of the words of a block; ``edges`` are the bytes where a text begins.

    A word is a run of letters, of digits or of other signs, with the one
    space before it; an English contraction after an apostrophe; or white
    space, of which the last character is left to the next word.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = (data & 0xC0) != 0x80
    if data.max() < 0x80:
        kind = _classes()[:256][data]
    else:
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        kind = _classes()[points][np.cumsum(lead) - 1]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    edge = np.zeros(len(data), bool)
    edge[edges[edges < len(data)]] = True
    begins |= edge
    after_space = np.flatnonzero(begins[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:]) + 1
    leads = np.flatnonzero(lead)
    last = leads[np.searchsorted(leads, after_space) - 1]
    start = begins
    start[last] = True
    start[after_space[data[after_space - 1] == 0x20]] = False
    quotes = np.flatnonzero((data == 0x27) & start)
    for at in quotes.tolist():
        tail = bytes(data[at + 1:at + 3])
        size = 1 if tail[:1] in (b"s", b"t", b"m", b"d") else 2 if tail in (b"re", b"ve", b"ll") else 0
        end = at + 1 + size
        if size and not edge[at + 1:end].any():
            start[at + 1] = False
            if end < len(data) and kind[end] == LETTER:
                start[end] = True
    return np.flatnonzero(start)


class Vocabulary:
    """Ids, byte strings and merge ranks of a tokenizer file's content."""

    def __init__(self, content: str) -> None:
        parts = json.loads(content)
        ids, merges = parts["model"]["vocab"], parts["model"]["merges"]
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.added = {t["content"].encode(): t["id"] for t in parts.get("added_tokens", [])}
        size = max([*ids.values(), *self.added.values()]) + 1
        self.strings = [b""] * size
        for text, i in ids.items():
            self.strings[i] = bytes(byte[c] for c in text if c in byte)
        for text, i in self.added.items():
            self.strings[i] = text
        self.of_byte = [0] * 256
        for c, b in byte.items():
            self.of_byte[b] = ids[c]
        self.merges = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))

    def encode_word(self, word: bytes) -> list[int]:
        if word in self.added:
            return [self.added[word]]
        ids = [self.of_byte[b] for b in word]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(found[0], i, ids[i], ids[i + 1], found[1]) for i in range(n - 1)
                 if (found := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            _, i, left, right, merged = heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heappush(queue, (found[0], i, merged, ids[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heappush(queue, (found[0], h, ids[h], merged, found[1]))
        return [i for i in ids if i >= 0]


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """flat[start:start + size] of each item, end to end."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return flat[at]


class BlockEncoder:
    """Encodes blocks of texts; ``encode_words`` maps a list of distinct words to their ids."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[list[int]]], added: list[bytes]) -> None:
        self._encode, self._added = encode_words, added
        self._clear()

    def _clear(self) -> None:
        self._cache, self._known = HashCache(19, np.int32), {}
        self._flat, self._used = np.zeros(1 << 20, np.uint32), 0
        self._starts, self._sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _store(self, keys: list[int], found: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        while self._used + len(flat) > len(self._flat):
            self._flat = np.concatenate([self._flat, np.zeros_like(self._flat)])
        n = len(self._known)
        while n + len(keys) > len(self._sizes):
            self._starts, self._sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self._starts, self._sizes))
        self._flat[self._used:self._used + len(flat)] = flat
        self._sizes[n:n + len(keys)] = sizes
        self._starts[n:n + len(keys)] = self._used + np.cumsum(sizes) - sizes
        self._used += len(flat)
        self._known.update(zip(keys, range(n, n + len(keys))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where each text's ids begin and the last one's end."""
        if len(self._known) > KEPT_WORDS:
            self._clear()
        edges, inside = offsets[:-1], []
        content = data.tobytes()
        for token in self._added:
            at = content.find(token)
            while at >= 0:
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right"):
                    inside.append((at, at + len(token)))
                at = content.find(token, at + len(token))
        if inside:
            edges = np.union1d(edges, np.array(inside).ravel())
        starts = split_words(data, edges)
        for a, b in inside:
            starts = starts[(starts <= a) | (starts >= b)]
        ends = np.append(starts[1:], len(data))[:len(starts)]

        def resolve(keys: np.ndarray, where: np.ndarray) -> np.ndarray:
            new = [(k, i) for k, i in zip(keys.tolist(), where.tolist()) if k not in self._known]
            for lo in range(0, len(new), GIVEN_WORDS):
                part = new[lo:lo + GIVEN_WORDS]
                self._store([k for k, _ in part], self._encode([content[starts[i]:ends[i]] for _, i in part]))
            return np.fromiter((self._known[k] for k in keys.tolist()), np.int32, len(keys))

        words = self._cache.get(span_hashes(data, starts, ends, fold=False), resolve)
        sizes = self._sizes[words]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return _gather(self._flat, self._starts[words], sizes), total[np.searchsorted(starts, offsets)]


@cache
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


@cache
def block_encoder(content: str) -> BlockEncoder:
    """This process's encoder for a vocabulary; it lives on between tasks."""
    v = vocabulary(content)
    return BlockEncoder(lambda words: [v.encode_word(w) for w in words], list(v.added))


def binary_column(flat: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A binary or string column of the bytes of ``flat`` between neighbouring ``ends``."""
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])


def read_vocabulary(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as fh:
        return fh.read()


def _mapped(df: DataFrame, without: str, added: str, run: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]]) -> DataFrame:
    """Replaces column ``without`` by the columns ``added``; ``run`` yields them after the others, block by block."""
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name != without]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), added])
    names = [*(f.name for f in kept), *(x.split()[0] for x in added.split(", "))]

    def blocks(batches):
        for batch in batches:
            rest = batch.select([f.name for f in kept])
            for first, columns in run(batch.column(without)):
                part = rest.slice(first, len(columns[0]))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    return df.mapInArrow(blocks, schema)


def encode(docs: DataFrame, content: str, text: str = "text") -> DataFrame:
    """Replaces the text column by ``ids``. ``content`` is what a tokenizer file of byte-level BPE holds."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(column):
        encoder = block_encoder(shared.value)
        for first, data, offsets in text_blocks(column):
            ids, ends = encoder.encode(data, offsets)
            yield first, [binary_column(ids, ends * 4, pa.binary())]

    return _mapped(docs, text, "ids binary", run)


def decode(rows: DataFrame, content: str, ids: str = "ids") -> DataFrame:
    """Replaces the id column by ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(content)

    def run(column):
        strings = vocabulary(shared.value).strings
        flat = np.frombuffer(b"".join(strings), np.uint8)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        starts = np.cumsum(sizes) - sizes
        for first, data, offsets in text_blocks(column):
            token = np.frombuffer(data.tobytes(), "<u4")
            told = _gather(flat, starts[token], sizes[token])
            ends = np.concatenate([[0], np.cumsum(sizes[token])])[offsets // 4]
            out = binary_column(told, ends, pa.string())
            try:
                out.validate(full=True)
            except pa.ArrowInvalid:
                parts = [told[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                out = pa.array(parts, pa.string())
            yield first, [out]

    return _mapped(rows, ids, "text string", run)


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token counts and digests of the ids and the decoded text."""
    content = read_vocabulary(vocabulary_path)
    coded = encode(documents(spark, data_dir).select("doc_id", "text"), content)
    coded = coded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    return decode(coded, content).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
