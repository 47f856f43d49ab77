"""Text quality classifier: logistic regression over hashed word n-grams.

A text is described by how often it uses each word, each pair of
neighbouring words, each word shape and each pair of neighbouring shapes,
hashed into a fixed number of buckets. A
shape keeps the order of character kinds in a word (capitals, small
letters, digits, each punctuation mark) and whether the word repeats the
one before. Weights are learnt by follow-the-regularised-leader updates,
which leave rare buckets at zero; a score is one sparse dot product.

Defined cases: a null text is empty; an empty text gets the score of the
intercept alone; without labelled rows every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import documents, in_fold, mix, span_hashes, text_blocks, word_spans
from barcast.session import ship_package

BUCKET_BITS = 18
#: The weights are fitted on about this many labelled texts, chosen by a hash of their ids.
SAMPLE = 6000
#: Scores from here on count as good.
CUTOFF = 0.3

_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_STEP = mix(np.arange(1, 65537, dtype=np.uint64))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word of a block (one column per kind of n-gram), and the words before each document."""
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    kind = _KIND[data].astype(np.int64)
    steps = np.zeros(len(data) + 1, np.uint64)
    if len(data):
        changes = np.where(kind[1:] != kind[:-1], _STEP[kind[:-1] * 256 + kind[1:]], np.uint64(0))
        steps[1] = 0
        np.cumsum(changes, out=steps[2:])
    shape = mix(steps[ends] - steps[starts + 1] + _STEP[kind[starts]]) if len(starts) else words
    before = np.roll(words, 1)
    first = counts[:-1][np.diff(counts) > 0]
    before[first] = 0
    shape = shape + (words == before)
    previous = np.roll(shape, 1)
    previous[first] = 0
    pair = mix(shape * np.uint64(3) + previous)
    columns = np.stack([words, mix(shape), pair, mix(words * np.uint64(3) + before)], 1)
    columns = mix(columns + np.arange(1, 5, dtype=np.uint64))
    return (columns >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), counts


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.3, l2: float = 1.0) -> np.ndarray:
    """Follow-the-regularised-leader weights from (buckets, values, label) examples; the last weight is the intercept."""
    size = (1 << BUCKET_BITS) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    for _ in range(passes):
        for at, x, label in examples:
            za, na = z[at], n[at]
            wa = np.where(np.abs(za) <= l1, 0.0, (np.sign(za) * l1 - za) / ((beta + np.sqrt(na)) / alpha + l2))
            p = 1 / (1 + np.exp(-np.clip(wa @ x, -30, 30)))
            g = (p - label) * x
            z[at] = za + g - (np.sqrt(na + g * g) - np.sqrt(na)) / alpha * wa
            n[at] = na + g * g
    np.divide(np.sign(z) * l1 - z, (beta + np.sqrt(n)) / alpha + l2, out=w, where=np.abs(z) > l1)
    return w.astype(np.float32)


#: Shares of a text are scaled up to this length, so that a pattern that fills a text weighs the same in any.
SCALE = 30.0


def fit(rows: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights from labelled ``rows`` of (doc_id, text, label 0 or 1)."""
    ship_package(rows.sparkSession)
    total = rows.count()
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(total, 1)))

    def describe(batches):
        for batch in batches:
            found = []
            for _, data, offsets in text_blocks(batch.column("text")):
                buckets, counts = _features(data, offsets)
                for a, b in zip(counts[:-1], counts[1:]):
                    at, times = np.unique(buckets[a:b], return_counts=True)
                    found.append((at.astype("<i4").tobytes(), (times * (SCALE / max(b - a, 1))).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([x[0] for x in found], pa.binary()),
                 pa.array([x[1] for x in found], pa.binary())], ["doc_id", "label", "at", "x"])

    table = chosen.select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        describe, "doc_id bigint, label int, at binary, x binary").toArrow().sort_by("doc_id")
    examples = []
    for label, at, x in zip(*(table.column(c).to_pylist() for c in ("label", "at", "x"))):
        at = np.append(np.frombuffer(at, "<i4"), 1 << BUCKET_BITS)
        examples.append((at, np.append(np.frombuffer(x, "<f4"), np.float32(1)), label))
    order = np.random.default_rng(11).permutation(len(examples))
    return train([examples[i] for i in order])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds ``score``, the probability that a text is good, and drops the text."""
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def run(batches):
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, data, offsets in text_blocks(batch.column("text")):
                buckets, counts = _features(data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(weights[buckets].sum(1, dtype=np.float64))])
                size = np.diff(counts)
                out[first:first + len(size)] = (sums[counts[1:]] - sums[counts[:-1]]) * SCALE / np.maximum(size, 1)
            p = 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(p)],
                                             [*[f.name for f in kept], "score"])

    return docs.mapInArrow(run, f"{schema}, score double")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", in_fold("doc_id", 5, 0).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(F.col("quality").isNotNull())
    known = docs.filter(~F.col("held_out")).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = score(docs.select("doc_id", "held_out", "text"), fit(known))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
