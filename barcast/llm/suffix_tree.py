"""Language-model scores from a probabilistic suffix tree.

A text is read as its words in lower case (A-Z only), each followed by one
space, and an end symbol, all as UTF-8 bytes. The tree has two kinds of
contexts, and each is kept only if what follows it diverges from what
follows its suffix:

- Short contexts of up to five bytes predict the next byte. They must hold a
  fixed share of the corpus, so they fit into every task.
- Long contexts are whole words of any length and predict the next word. Two
  occurrences of a pair of words are enough, so there are the more of them
  the larger the corpus is. They live in a table that texts are joined with;
  only the most frequent ones are sent to every task.

Every distribution is smoothed with that of the suffix: a word that doesn't
follow a long context often enough is spelled with the short ones. A symbol
is scored by the longest kept suffix of what comes before it, so a score is
a probability over all texts.

Defined cases: a null text is empty and consists of the end symbol; without
training texts every byte has the same probability; an empty table gives an
empty result; repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import LOWER, HashCache, documents, in_fold, span_hashes, text_blocks, word_spans
from barcast.session import shared_dir, ship_package

DEPTH = 5
#: Share of all positions that a short context must hold, and the least divergence (bits per position, times its share
#: of the corpus per million) that keeps it.
LEAST_SHARE, LEAST_GAIN = 5e-6, 0.02
#: A word follows a long context if it does so this often; the context is kept if it saves this many bits of the corpus.
LEAST_PAIRS, LEAST_BITS = 2, 10.0
#: Taken off every count and given to the suffix's distribution.
DISCOUNT = 0.75
#: Words and pairs with at least this share of all words are sent to every task: 1 / share of each at most.
FREQUENT = 5e-7
#: Bits of the map of pairs that is sent to every task. Pairs beyond its size cost needless lookups, never a result.
MAP_BITS = 28

POSITION, WORD, PAIR = range(3)
#: Distinct keys of each kind that a task holds before it passes their counts on. Most pairs are rare, so holding more saves little.
HELD = {POSITION: 2_000_000, WORD: 1_000_000, PAIR: 1_000_000}
_HALF = np.uint64(32)
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


class Block(NamedTuple):
    """Some whole texts of a column.

    A position is a 64-bit integer: a byte in the lowest eight bits, the one
    before it in the next, and so on; nothing before a text's beginning
    shows. The words of a text are followed by its end symbol.
    """
    first: int
    positions: np.ndarray
    #: Hash of each word or end symbol, and where its positions begin (with one more entry for the end).
    words: np.ndarray
    begins: np.ndarray
    #: Number of words and end symbols before each text.
    offsets: np.ndarray

    @property
    def real(self) -> np.ndarray:
        """True for words, false for end symbols."""
        real = np.ones(len(self.words), bool)
        real[self.offsets[1:] - 1] = False
        return real

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where a word follows another one of its text, and the pair: half of the hash of each."""
        later = self.real
        later[self.offsets[:-1]] = False
        at = np.flatnonzero(later)
        return at, self.words[at - 1] >> _HALF << _HALF | self.words[at] >> _HALF


def read_blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of a column, about a megabyte at a time."""
    closed = pc.binary_join_element_wise(pc.fill_null(column, ""), pa.scalar("\n\x00", column.type), pa.scalar("", column.type))
    for first, data, offsets in text_blocks(closed):
        gap = _GAP[data]
        keep = ~gap
        keep[1:] |= gap[1:] & ~gap[:-1] & (data[:-1] != 0)
        symbol = np.where(gap, np.uint8(0x20), LOWER[data])[keep]
        key, before = symbol.astype(np.uint64), symbol
        inside = np.ones(len(symbol), bool)
        for k in range(1, DEPTH + 1):
            before = np.concatenate([np.zeros(1, np.uint8), before[:-1]])
            key |= np.where(inside, before, 0).astype(np.uint64) << np.uint64(8 * k)
            inside &= before != 0
        starts, ends, at = word_spans(data, offsets)
        begins = np.append(np.cumsum(keep)[starts] - 1, len(symbol))
        yield Block(first, key, span_hashes(data, starts, ends), begins, at)


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each position, word and pair of neighbouring words occurs in (text)."""
    def merged(parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
        return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts

    def run(batches):
        held = {POSITION: [], WORD: [], PAIR: []}

        def flush(kind):
            keys, counts = merged(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                              ["kind", "key", "n"])

        for batch in batches:
            for block in read_blocks(batch.column("text")):
                for kind, keys in ((POSITION, block.positions), (WORD, block.words[block.real]), (PAIR, block.pairs()[1])):
                    held[kind].append(np.unique(keys, return_counts=True))
                    if len(held[kind]) > 8:
                        held[kind] = [merged(held[kind])]
                    if sum(len(p[0]) for p in held[kind]) > HELD[kind]:
                        yield flush(kind)
        for kind, parts in held.items():
            if parts:
                yield flush(kind)

    return docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """Counts of the kept contexts by depth, sorted.

    A level has its contexts, their totals, how many different bytes follow
    each, and the positions with their counts.
    """
    levels: list[tuple[np.ndarray, ...]]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of the byte of each position after the longest kept suffix of its context."""
        p = np.full(len(keys), 1 / 256)
        for depth, (states, totals, kinds, seen, counts) in enumerate(self.levels):
            if not len(states):
                break
            part = keys & np.uint64(2 ** (8 * depth + 8) - 1)
            state = part >> np.uint64(8)
            i = np.minimum(np.searchsorted(states, state), len(states) - 1)
            j = np.minimum(np.searchsorted(seen, part), len(seen) - 1)
            count = np.where(seen[j] == part, counts[j], 0)
            smooth = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds[i] * p) / totals[i]
            p = np.where(states[i] == state, smooth, p)
        return np.log10(p)


def grow(positions: DataFrame, total: int) -> SuffixTree:
    """The tree over ``positions`` of (key, n), grown from the root while contexts are frequent and divergent."""
    tree = SuffixTree([])
    for depth in range(DEPTH + 1):
        part = F.col("key").bitwiseAND(2 ** (8 * depth + 8) - 1)
        seen = positions.groupBy(part.alias("key")).agg(F.sum("n").alias("n")).withColumn("state", F.shiftrightunsigned("key", 8))
        often = seen.groupBy("state").agg(F.sum("n").alias("total")).filter(F.col("total") >= max(LEAST_SHARE * total, 2))
        rows = seen.join(often, "state").select("key", "n", "total").toArrow().sort_by("key")
        keys, counts, totals = (column.to_numpy().astype(kind) for column, kind in zip(rows.columns, (np.uint64, float, float)))
        states, first = np.unique(keys >> np.uint64(8), return_index=True)
        keep = np.ones(len(states), bool)
        if depth and len(states):
            shorter = keys & np.uint64(2 ** (8 * depth) - 1)
            gain = counts * (np.log2(counts / totals) - np.log2(10.0) * tree.log10(shorter))
            parent = states & np.uint64(2 ** (8 * depth - 8) - 1)
            keep = (np.add.reduceat(gain, first) / total * 1e6 >= LEAST_GAIN) & np.isin(parent, tree.levels[-1][0])
        kinds = np.diff(np.append(first, len(keys)))
        kept = np.repeat(keep, kinds)
        tree.levels.append((states[keep], totals[first][keep], kinds[keep], keys[kept], counts[kept]))
    return tree


def half(column: str):
    """The half of a word's hash that stands for it in pairs."""
    return F.shiftrightunsigned(column, 32)


def long_contexts(words: DataFrame, pairs: DataFrame, total: int) -> DataFrame:
    """The words kept as contexts, from the (key, n) of words and pairs.

    Returns (code, left, base): the context's half hash, the log10 of the
    share left to its suffix, and that share times the context's count.
    """
    codes = words.groupBy(half("key").alias("code")).agg(F.sum("n").alias("total"))
    pairs = pairs.select(half("key").alias("code"), F.col("key").bitwiseAND(2**32 - 1).alias("next"), "n")
    usual = codes.select(F.col("code").alias("next"), (F.col("total") / total).alias("usual"))
    kept = pairs.join(usual, "next").groupBy("code").agg(
        F.sum(F.col("n") - DISCOUNT).alias("held"), F.sum("n").alias("counted"),
        F.sum(F.col("n") * F.log2((F.col("n") - DISCOUNT) / F.col("usual"))).alias("bits")).join(codes, "code")
    left = 1 - F.col("held") / F.col("total")
    saved = F.col("bits") - F.col("counted") * F.log2("total") + (F.col("total") - F.col("counted")) * F.log2(left)
    return kept.filter(saved >= LEAST_BITS).select("code", F.log10(left).alias("left"), (left * F.col("total")).alias("base"))


def long_pairs(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """The pairs that a kept context begins, with their ratio: the pair's own share over the share left to the suffix."""
    return pairs.withColumn("code", half("key")).join(states, "code").select("key", "n", ((F.col("n") - DISCOUNT) / F.col("base")).alias("ratio"))


def map_slots(keys: np.ndarray) -> np.ndarray:
    """The bit of the map that stands for each pair; ``pair_map`` states the same for columns."""
    return (keys >> _HALF ^ (keys & np.uint64(2**32 - 1)) >> np.uint64(3)) & np.uint64(2**MAP_BITS - 1)


def pair_map(pairs: DataFrame) -> np.ndarray:
    """A map of fixed size whose bits show which pairs may be in the table."""
    slot = half("key").bitwiseXOR(F.shiftright(F.col("key").bitwiseAND(2**32 - 1), 3)).bitwiseAND(2**MAP_BITS - 1)
    rows = pairs.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(2 ** (MAP_BITS - 6), np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


class Lookup(NamedTuple):
    """Sorted keys with their values."""
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Of a table of (key, value...)."""
        keys, *values = (column.to_numpy() for column in rows.toArrow().columns)
        order = np.argsort(keys.view(np.uint64))
        return cls(keys.view(np.uint64)[order], np.column_stack(values)[order].astype(float))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or the number of rows if there is none."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))


def score_texts(docs: DataFrame, tree: SuffixTree, words: Lookup, pairs: Lookup, rarer: np.ndarray) -> DataFrame:
    """What is known of each text of (row, doc_id, held_out, text), and what is left to look up.

    ``words`` has the count and the share left to the suffix of frequent
    words, ``pairs`` the ratio of frequent pairs, and ``rarer`` maps the other
    pairs. Returns (row, key, spelled, known). Each text has one row in which
    ``known`` has its ids, score so far, number of words, number of frequent
    ones and the sum of log10(count + 1) over them. Its other rows are rarer
    words (key alone) and pairs (key, and the log10 probability of the second
    word by its spelling).
    """
    shared = docs.sparkSession.sparkContext.broadcast((tree, tuple(words), tuple(pairs), rarer))
    ids = ["doc_id", "held_out"]
    schema = ", ".join(f"{name}: {docs.schema[name].dataType.simpleString()}" for name in ids)

    def run(batches):
        model, words, pairs, rarer = shared.value
        words, pairs = Lookup(*words), Lookup(*pairs)
        logs = np.append(np.log10(words.values[:, 0] + 1), 0.0)
        left = np.append(words.values[:, 1], 0.0)
        known_ratios = np.append(pairs.values[:, 0], 0.0)
        spelled, slots, ratios = HashCache(20, np.float64), HashCache(20, np.int32), HashCache(20, np.float64)

        def ratio(keys, _):
            """The ratio of a frequent pair, -1 for one to look up, else 0."""
            slot = map_slots(keys)
            asked = rarer[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
            at = pairs.find(keys)
            return np.where(at == len(pairs.keys), -asked.astype(float), known_ratios[at])

        for batch in batches:
            for block in read_blocks(batch.column("text")):
                total = np.concatenate([[0.0], np.cumsum(spelled.get(block.positions, lambda k, _: model.log10(k)))])[block.begins]
                real, texts = block.real, len(block.offsets) - 1
                slot = np.full(len(real), len(words.keys))
                slot[real] = slots.get(block.words[real], lambda k, _: words.find(k))
                at, pair = block.pairs()
                share = ratios.get(pair, ratio)
                gain = left[slot]
                often = share > 0
                gain[at[often]] += np.logaddexp(0, np.log(share[often]) - np.log(10) * (total[at + 1] - total[at])[often]) / np.log(10)

                def sums(values):
                    whole = np.concatenate([[0], np.cumsum(values)])[block.offsets]
                    return whole[1:] - whole[:-1]

                rare, asked = np.flatnonzero(real & (slot == len(words.keys))), share < 0
                row = batch.column("row").to_numpy()[block.first:block.first + texts]
                text = np.searchsorted(block.offsets, np.concatenate([rare, at[asked]]), side="right") - 1
                order = np.argsort(text, kind="stable")
                spelling = np.concatenate([np.zeros(len(rare)), (total[at + 1] - total[at])[asked]])[order].astype(np.float32)
                known = pa.StructArray.from_arrays(
                    [*batch.select(ids).slice(block.first, texts).columns,
                     pa.array(total[block.offsets[1:]] - total[block.offsets[:-1]] + sums(gain)), pa.array(sums(real.astype(np.int64))),
                     pa.array(sums((slot < len(words.keys)).astype(np.int64))), pa.array(sums(logs[slot]))],
                    [*ids, "score", "n_words", "n_found", "log_counts"])
                # A text's own row is looked up too, under a key of its own that spreads such rows; what it meets is ignored.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([row, row[text[order]]])),
                     pa.array(np.concatenate([row.view(np.uint64), np.concatenate([block.words[rare], pair[asked]])[order]]).view(np.int64)),
                     pa.array(np.concatenate([np.zeros(texts, np.float32), spelling]), mask=np.concatenate([np.ones(texts, bool), order < len(rare)])),
                     pa.concat_arrays([known, pa.nulls(len(order), known.type)])], ["row", "key", "spelled", "known"])

    return docs.mapInArrow(run, f"row bigint, key bigint, spelled float, known struct<{schema}, score: double, n_words: bigint, "
                                "n_found: bigint, log_counts: double>")


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all rows of (doc_id, held_out, text), learnt from those that aren't held out.

    ``base_score`` is the score by word frequencies alone, with one added to
    every count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{shared_dir(spark)}/suffix-tree-{uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    seen = docs.filter(~F.col("held_out"))
    counts = stored(count_corpus(seen).filter((F.col("kind") != PAIR) | (F.col("n") >= LEAST_PAIRS)), "counts")
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()}
    texts = seen.count()
    total, distinct, positions = (sums[k][c] if k in sums else 0 for k, c in ((WORD, "n"), (WORD, "distinct"), (POSITION, "n")))
    of = {kind: counts.filter(F.col("kind") == kind).select("key", "n") for kind in (POSITION, WORD, PAIR)}
    tree = grow(of[POSITION], positions)

    states = stored(long_contexts(of[WORD], of[PAIR], total), "contexts")
    pairs = stored(long_pairs(of[PAIR], states), "pairs")
    words = stored(of[WORD].withColumn("code", half("key")).join(states, "code", "left").select(
        "key", "n", F.coalesce("left", F.lit(0.0)).alias("left")), "words")
    often = F.col("n") >= FREQUENT * total
    asked = score_texts(docs.withColumn("row", F.monotonically_increasing_id()), tree, Lookup.of(words.filter(often)),
                        Lookup.of(pairs.filter(often).select("key", "ratio")), pair_map(pairs.filter(~often)))

    # The rarer words and pairs of each text are looked up by a join.
    rarer = words.filter(~often).select("key", "n", "left", F.lit(None).cast("double").alias("ratio")).unionByName(
        pairs.filter(~often).select("key", "ratio"), allowMissingColumns=True)
    over = F.ln("ratio") - F.col("spelled") * float(np.log(10))
    gain = (F.greatest(over, F.lit(0.0)) + F.log1p(F.exp(-F.abs(over)))) / float(np.log(10))
    word = F.col("known").isNull() & F.col("spelled").isNull()
    every = np.log10(total + texts + distinct + (1 if texts else 0) + 1)
    return asked.join(rarer, "key", "left").groupBy("row").agg(
        F.max("known.doc_id").alias("doc_id"), F.max("known.held_out").alias("held_out"), (F.max("known.n_words") + 1).alias("n_tokens"),
        (F.sum(F.coalesce("known.n_found", F.when(word & F.col("n").isNotNull(), 1).otherwise(0))) + int(texts > 0)).alias("n_known"),
        F.lit(total + texts).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("known.log_counts", F.when(word, F.log10(F.col("n") + 1)), F.lit(0.0))).alias("log_counts"),
        F.sum(F.coalesce("known.score", F.when(word, F.col("left")).otherwise(gain), F.lit(0.0))).alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
             (F.col("log_counts") + float(np.log10(texts + 1)) - F.col("n_tokens") * float(every)).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learnt from six sevenths of them."""
    docs = documents(spark, data_dir).select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "text")
    return score_documents(docs)
