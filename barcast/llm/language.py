"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit
weighs the hashed character n-grams (three UTF-8 bytes, case folded) of a
text: its weight for an n-gram is the log ratio of how often languages
with and without the bit use it. Decoding takes the codeword with the
least loss, each bit weighted by how well its classifier did on the
training texts. Codewords differ in many bits, so a few wrong bits don't
change the answer.

Defined cases: a text that is null or has no letter is ``und`` with score
0; training ignores rows without text or language; without any training
row every text is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import LOWER, documents, in_fold, text_blocks
from barcast.session import ship_package

BUCKET_BITS = 15
#: The classifiers are fitted on about this many texts of each language, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 4000
#: Passages of this many bytes vote for themselves, so that the language of most of a text wins over a
#: quotation in another; a passage votes with full weight from a mean margin of 1 / FIRM a byte.
PASSAGE, FIRM = 128, 8.0
#: A text counts as ambiguous when its best language has less than this probability.
CLEAR = 0.6


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each byte of a block."""
    x = LOWER[data].astype(np.uint32)
    h = x * np.uint32(0x9E3779B1)
    h[1:] += x[:-1] * np.uint32(0x85EBCA6B)
    h[2:] += x[:-2] * np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)


def codebook(n: int, seed: int = 7) -> np.ndarray:
    """n codewords of +1 and -1 bits, every bit splitting the languages.

    Up to five languages get every possible split once; more get random
    halves, the closest pair of codewords as far apart as found.
    """
    if n <= 5:
        splits = np.arange(1, max(2 ** (n - 1), 2))
        return np.where((splits >> np.arange(n)[:, None]) & 1, -1, 1).astype(np.int8)
    bits = max(15, 6 * int(np.ceil(np.log2(max(n, 2)))))
    rng = np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(200):
        code = np.ones((n, bits), np.int8)
        for b in range(bits):
            code[rng.permutation(n)[: n // 2], b] = -1
        gaps = (bits - code.astype(int) @ code.T) // 2 + bits * np.eye(n, dtype=int)
        if gaps.min() > apart:
            best, apart = code, gaps.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text: the probability of each language."""
        out = np.full((len(column), len(self.languages)), 1 / len(self.languages))
        for first, data, offsets in text_blocks(column):
            size = np.diff(offsets)
            if not len(data):
                continue
            cuts = np.union1d(np.arange(0, len(data), PASSAGE), offsets[:-1][size > 0])
            length = np.diff(cuts, append=len(data))
            votes = np.add.reduceat(self.weights[_buckets(data)], cuts, axis=0)
            votes = np.clip(votes * (FIRM / (length + 10))[:, None], -1, 1) * length[:, None]
            total = np.vstack([np.zeros((1, votes.shape[1])), votes.cumsum(0, dtype=np.float64)])
            at = np.searchsorted(cuts, offsets)
            margin = (total[at[1:]] - total[at[:-1]]) * (8 / (size + 20))[:, None]
            loss = np.stack([(np.logaddexp(0, -margin * word) * self.trust).sum(1) for word in self.code], 1)
            p = np.exp(loss.min(1, keepdims=True) - loss)
            out[first:first + len(size)] = p / p.sum(1, keepdims=True)
        return out


def fit(rows: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits the model on ``rows`` of (doc_id, text, lang).

    Each task sums the n-gram counts of its texts by language, so what
    reaches the driver is one vector of counts per task and language.
    """
    ship_package(rows.sparkSession)
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        totals = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for first, data, offsets in text_blocks(batch.column("text")):
                of = np.repeat(lang[first:first + len(offsets) - 1], np.diff(offsets))
                totals += np.bincount((of << BUCKET_BITS) + _buckets(data), minlength=totals.size).reshape(totals.shape)
        at, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bucket.astype(np.int32)),
                                          pa.array(totals[at, bucket])], ["lang", "bucket", "n"])

    sums = (chosen.select("lang", "text").mapInArrow(count, "lang int, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[sums["lang"], sums["bucket"]] = sums["n"]
    code = codebook(len(languages))
    rate = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    on = (code > 0).T @ rate / np.maximum((code > 0).sum(0), 1)[:, None]
    off = (code < 0).T @ rate / np.maximum((code < 0).sum(0), 1)[:, None]
    weights = (np.log(on + 1e-9) - np.log(off + 1e-9)).T.astype(np.float32)
    # How far each classifier's mean margin on a language falls on the right side, at best 1.
    margins = np.tanh((rate @ weights) * code * 5)
    return LanguageModel(languages, code, weights, np.clip(margins.mean(0), 0.05, 1).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred, score (probability of that language) and ambiguous, and drops the text."""
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in ("text", "_letter")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    names = np.array([*(model.languages if model else []), "und"], object)

    def score(batches):
        for batch in batches:
            p = model.probabilities(batch.column("text")) if model else np.zeros((batch.num_rows, 0))
            p = np.hstack([p, np.zeros((len(p), 1))])
            best = np.where(batch.column("_letter").to_numpy(zero_copy_only=False), p.argmax(1), len(names) - 1)
            top = np.clip(p[np.arange(len(p)), best], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(names[best], pa.string()), pa.array(top), pa.array(top < CLEAR)],
                [*[f.name for f in kept], "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letter", letters).mapInArrow(
        score, f"{schema}, lang_pred string, score double, ambiguous boolean")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", in_fold("doc_id", 4, 2).alias("held_out"))
    model = fit(docs.filter(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model)
