"""Ranked lexical search: the best documents for each text of a query set, found with two trees.

Both the query texts (items) and the documents are vectors over the items'
terms. Items are split into a tree once; each task splits its documents into
trees. A node holds the largest value of each term among its members, so the
product of two nodes is at least the score of every pair below them. When it
is less than the weakest k-th best score of the node's items, the whole pair
of branches is left out. All scores are sums of 64-bit integers, so the
result is that of scoring every pair.

A term's occurrences in a document count with diminishing returns, more so in
documents of more than average length; rare terms weigh more.

Defined cases: terms are runs of ASCII letters and digits and of all
characters beyond ASCII, with A-Z lower-cased. A null or empty text has no
term; such a document is never found and doesn't count as one, such an item
finds nothing. Repeated item rows are ranked each on their own. A document
with a null id ranks last among equals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.blocks import documents, span_hashes, text_blocks, word_spans
from barcast.session import ensure_checkpoint_dir, ship_package

#: Bytes that separate terms: ASCII other than letters and digits.
_GAPS = np.zeros(256, bool)
_GAPS[:128] = [not chr(c).isalnum() for c in range(128)]
#: Items are searched for in blocks of about this many bytes of text, which every task holds.
ITEM_BYTES = 1 << 20
ITEM_LEAF, DOCUMENT_LEAF = 4, 32
NO_ID = 2**63 - 1


@dataclass
class Vectors:
    """Sparse integer vectors: the terms and values of vector i lie from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def at(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all terms of ``rows``, and where each row begins among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        return np.arange(begins[-1]) + np.repeat(self.starts[rows] - begins[:-1], sizes), begins

    def dot(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Product of each of ``rows`` with a dense vector, or with each row of a dense matrix."""
        places, begins = self.at(rows)
        products = self.values[places] * dense[..., self.terms[places]]
        sums = np.concatenate([np.zeros((*products.shape[:-1], 1), np.int64), np.cumsum(products, axis=-1)], -1)
        return sums[..., begins[1:]] - sums[..., begins[:-1]]

    def peaks(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The largest value of each term among ``rows``."""
        out = np.zeros(width, np.int64)
        places, _ = self.at(rows)
        np.maximum.at(out, self.terms[places], self.values[places])
        return out

    def halves(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Splits ``rows`` into two equal halves, each near one of two vectors that have little in common."""
        def dense(row):
            out = np.zeros(width, np.int64)
            out[self.terms[self.starts[row]:self.starts[row + 1]]] = 1
            return out

        first = dense(rows[np.argmin(self.dot(rows, dense(rows[0])))])
        near = self.dot(rows, first)
        order = np.argsort(near - self.dot(rows, dense(rows[np.argmin(near)])), kind="stable")
        return rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]


class ItemTree:
    """The items in a binary tree; ``peaks`` holds the largest value of each term below each node."""

    def __init__(self, items: Vectors, width: int) -> None:
        self.items, self.width = items, width
        self.members, self.children = [], []
        tops = []
        todo = [np.arange(len(items.starts) - 1)]
        while todo:
            rows = todo.pop()
            self.members.append(rows)
            tops.append(items.peaks(rows, width))
            self.children.append(None)
            node = len(self.members) - 1
            if len(rows) > ITEM_LEAF:
                self.children[node] = items.halves(rows, width)
                todo.extend(self.children[node])
            terms = np.flatnonzero(tops[-1])
            tops[-1] = (terms, tops[-1][terms])
        at = {rows.tobytes(): node for node, rows in enumerate(self.members)}
        self.children = [pair and [at[rows.tobytes()] for rows in pair] for pair in self.children]
        self.peaks = Vectors(np.concatenate([[0], np.cumsum([len(t) for t, _ in tops])]),
                             np.concatenate([t for t, _ in tops]), np.concatenate([v for _, v in tops]))


class Ranking:
    """The best ``k`` (score, id) of each item so far."""

    def __init__(self, tree: ItemTree, k: int) -> None:
        self.tree, self.k = tree, k
        n = len(tree.items.starts) - 1
        self.scores = np.zeros((n, k), np.int64)
        self.ids = np.full((n, k), NO_ID)

    def offer(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each id and a column for each item."""
        better = (scores >= np.maximum(self.scores[items, -1], 1)).any(0)
        items, scores = items[better], scores[:, better].T
        scores = np.concatenate([self.scores[items], scores], 1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[items] = np.take_along_axis(scores, order, 1)
        self.ids[items] = np.take_along_axis(ids, order, 1)

    def search(self, found: Vectors, ids: np.ndarray) -> None:
        """Takes in the documents ``found``, branch by branch of both trees."""
        todo = [(np.arange(len(ids)), np.zeros(1, np.int64))] if len(ids) and len(self.scores) else []
        while todo:
            rows, nodes = todo.pop()
            bound = self.tree.peaks.dot(nodes, found.peaks(rows, self.tree.width))
            weakest = np.array([self.scores[self.tree.members[node], -1].min() for node in nodes])
            nodes = nodes[(bound > 0) & (bound >= weakest)]
            if not len(nodes):
                continue
            if len(rows) > DOCUMENT_LEAF:
                below = np.array([child for node in nodes for child in self.tree.children[node] or [node]])
                todo.extend((half, below) for half in found.halves(rows, self.tree.width))
                continue
            items = np.concatenate([self.tree.members[node] for node in nodes])
            dense = np.zeros((len(rows), self.tree.width), np.int64)
            places, begins = found.at(rows)
            dense[np.repeat(np.arange(len(rows)), np.diff(begins)), found.terms[places]] = found.values[places]
            self.offer(items, self.tree.items.dot(items, dense), ids[rows])


def count_terms(column: pa.Array, known: np.ndarray | None = None):
    """Yields (texts' numbers of terms, starts, terms, counts) for blocks of texts.

    Terms are places in the sorted hashes ``known``, or, without it, hashes.
    """
    for _, data, offsets in text_blocks(column):
        starts, ends, before = word_spans(data, offsets, _GAPS)
        terms = span_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        if known is not None:
            place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            held = known[place] == terms if len(known) else np.zeros(len(terms), bool)
            text, terms = text[held], place[held]
        order = np.lexsort((terms, text))
        text, terms = text[order], terms[order]
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])[:len(text)])
        counts = np.diff(np.append(first, len(text)))
        yield np.diff(before), np.searchsorted(text[first], np.arange(len(before))), terms[first], counts


def encode(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document (doc_id, n_terms, terms, counts): how often it holds each of the ``known`` terms."""
    def run(batches):
        for batch in batches:
            first = 0
            for sizes, starts, terms, counts in count_terms(batch.column("text"), known):
                starts = pa.array(starts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(starts, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(starts, pa.array(counts, pa.int64()))],
                    ["doc_id", "n_terms", "terms", "counts"])
                first += len(sizes)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    table = items.toArrow()
    texts = table.column("text").combine_chunks()
    blocks = list(count_terms(texts))
    known, terms = np.unique(np.concatenate([b[2] for b in blocks] or [np.zeros(0, np.uint64)]), return_inverse=True)
    counts = np.concatenate([b[3] for b in blocks] or [np.zeros(0, np.int64)])
    sizes = np.concatenate([np.diff(b[1]) for b in blocks] or [np.zeros(0, np.int64)])
    encoded = encode(docs, known).filter("n_terms > 0").checkpoint()
    n, total = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(encoded.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(known))],
                       np.int64)
    ids = table.column("item_id").combine_chunks()
    schema = f"item int, item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    vectors = Vectors(np.concatenate([[0], np.cumsum(sizes)]), terms, counts * weights[terms])
    tree = ItemTree(vectors, len(known))

    def run(batches):
        best = Ranking(tree, k)
        for batch in batches:
            starts, counts = batch.column("terms").offsets.to_numpy(), batch.column("counts").flatten().to_numpy()
            length = 25 + 75 * batch.column("n_terms").to_numpy() * n // total
            length = np.repeat(length, np.diff(starts))
            found = Vectors(starts.astype(np.int64) - starts[0], batch.column("terms").flatten().to_numpy(),
                            1_000_000_000 * counts // (1000 * counts + 8 * length))
            best.search(found, batch.column("doc_id").fill_null(NO_ID).to_numpy())
        item, place = np.nonzero(best.scores)
        doc_ids = best.ids[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), ids.take(pa.array(item)), pa.array(doc_ids, mask=doc_ids == NO_ID),
             pa.array(best.scores[item, place])], ["item", "item_id", "doc_id", "score"])

    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return encoded.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best_first)).filter(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Large query sets are dealt to blocks that a task can hold, and the documents are searched once for each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    items = items.select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = _search_block(docs, part, k)
        found = part if found is None else found.union(part)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
