"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. How often each piece length
occurs is all that the packing plan needs: patterns of up to three lengths
that fill a sequence exactly are enumerated, non-negative least squares
finds how often to use each so that the histogram is met, the repeats are
rounded down, and what is left is packed by best fit on the histogram. The
plan's size depends on the sequence length, not on the number of
documents. Pieces then take the plan's places in parallel.

Defined cases: a null or empty text has only its end token; an empty table
gives an empty result; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.blocks import documents, text_blocks
from barcast.llm.bpe import BlockEncoder, read_vocabulary
from barcast.session import ensure_checkpoint_dir, ship_package

SEQUENCE = 1024
END = 2
#: Pieces that one task ranks at a time, about.
PER_GROUP = 200_000


@cache
def _library_encoder(content: str) -> BlockEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    return BlockEncoder(lambda words: [e.ids for e in tokenizer.encode_batch_fast(
        [w.decode() for w in words], add_special_tokens=False)], added)


def pieces(docs: DataFrame, content: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of each text of (doc_id, text): piece, start, length and ids_crc32.

    A text's ids are followed by ``end``. Of a text that is cut, every
    piece but the first is a full sequence.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches):
        encoder = _library_encoder(shared.value)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_blocks(batch.column("text")):
                ids, ends = encoder.encode(data, offsets)
                ids = np.insert(ids, ends[1:], end).astype("<u4")
                ends = ends + np.arange(len(ends))
                raw, rows = ids.tobytes(), []
                for doc, a, b in zip(doc_ids[first:], ends[:-1].tolist(), ends[1:].tolist()):
                    at, stop = a, a + ((b - a - 1) % sequence + 1)
                    k = 0
                    while at < b:
                        rows.append((doc, k, at - a, stop - at, zlib.crc32(raw[4 * at:4 * stop])))
                        at, stop, k = stop, stop + sequence, k + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def full_patterns(lengths: np.ndarray, sequence: int) -> np.ndarray:
    """Rows of three lengths (0: none), the longest first, that fill a sequence exactly."""
    there = np.zeros(sequence + 1, bool)
    there[lengths] = True
    there[0] = True
    choice = np.flatnonzero(there)
    a, b = np.meshgrid(choice[1:], choice, indexing="ij")
    c = sequence - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    ok[ok] = there[c[ok]]
    return np.stack([a[ok], b[ok], c[ok]], 1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths add up to the histogram, by least squares.

    Each step moves the one repeat count that lowers the error most to its
    best value, which keeps the solution on few patterns.
    """
    a, b, c = (np.ascontiguousarray(patterns[:, i]) for i in range(3))
    # Squared length of each pattern's column: a length used k times counts k * k.
    first, last = (a == b) & (b > 0), (b == c) & (c > 0)
    weight = (patterns > 0).sum(1) + 2.0 * first + 2.0 * last + 2.0 * (first & last)
    repeats, rest = np.zeros(len(a)), histogram.astype(float)
    for _ in range(steps):
        move = np.maximum((rest[a] + rest[b] + rest[c]) / weight, -repeats)
        gain = move * move * weight
        best = int(gain.argmax())
        if gain[best] < 0.25:
            break
        repeats[best] += move[best]
        for length in patterns[best]:
            rest[length] -= move[best]
        rest[0] = 0
    return repeats


def best_fit(histogram: np.ndarray, sequence: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing packing of a length histogram: patterns and their repeats."""
    free: dict[int, dict[tuple[int, ...], int]] = {}

    def put(pattern: tuple[int, ...], count: int) -> None:
        space = free.setdefault(sequence - sum(pattern), {})
        space[pattern] = space.get(pattern, 0) + count

    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            space = min((s for s in free if s >= length), default=None)
            if space is None:
                each = min(sequence // length, left)
                put((length,) * each, left // each)
                left -= left // each * each
                continue
            pattern, count = free[space].popitem()
            if not free[space]:
                del free[space]
            each = min(space // length, left)
            taken = min(count, left // each)
            if taken < count:
                put(pattern, count - taken)
            put((*pattern, *[length] * each), taken)
            left -= taken * each
    return [(pattern, count) for group in free.values() for pattern, count in group.items()]


def plan(histogram: np.ndarray, sequence: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and their repeats that hold every piece of the histogram exactly once.

    Pieces under a quarter of a sequence are left out of the fit: they fill
    the gaps that the rest leaves.
    """
    rest = histogram.astype(np.int64).copy()
    target = np.where(np.arange(len(rest)) < sequence // 4, 0, rest)
    patterns = full_patterns(np.flatnonzero(target), sequence)
    out = []
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, target) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())].tolist():
            pattern = tuple(int(x) for x in patterns[i] if x)
            count = min(int(repeats[i]), *(int(rest[x]) // pattern.count(x) for x in pattern))
            if count > 0:
                out.append((pattern, count))
                for x in pattern:
                    rest[x] -= count
    return out + best_fit(rest, sequence)


def _places(packed: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of places for each length: the rank of the first, its sequence and its offset there."""
    rows, base, seen = [], 0, {}
    for pattern, count in packed:
        offset = 0
        for length in pattern:
            rank = seen.get(length, 0)
            rows.append((length, rank, base, offset))
            seen[length] = rank + count
            offset += length
        base += count
    table = np.array(sorted(rows) or np.zeros((0, 4)), np.int64)
    return {"key": (table[:, 0] << 44) + table[:, 1], "rank": table[:, 1], "base": table[:, 2], "offset": table[:, 3]}


def pack(parts: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to pieces of (doc_id, piece, length, ...).

    ``parts`` is read three times, so pass a written or checkpointed table.
    Pieces of one length are ranked in groups of a hash of their ids; the
    groups' sizes give the rank at which each begins, so no length, however
    common, has to pass through one task.
    """
    ship_package(parts.sparkSession)
    sizes = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    histogram = np.zeros(sequence + 1, np.int64)
    for length, count in sizes.items():
        histogram[length] = count
    places = parts.sparkSession.sparkContext.broadcast(_places(plan(histogram, sequence)))
    groups = max(64, int(histogram.max()) // PER_GROUP)
    salted = parts.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = salted.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_rank", F.row_number().over(inside) - 1).join(begins, ["length", "_group"])
    ranked = ranked.select(*parts.columns, (F.col("_rank") + F.col("_begin")).alias("_rank"))

    names = parts.columns

    def place(batches):
        table = places.value
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(table["key"], (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            kept = batch.select(names)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(table["base"][at] + rank - table["rank"][at]), pa.array(table["offset"][at])],
                [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema.fields)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The place of every piece of every text of (doc_id, text)."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(pieces(docs, read_vocabulary(vocabulary_path)).checkpoint())


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into sequences of 1,024 tokens."""
    return packed_documents(documents(spark, data_dir))
