"""Similarity join of documents on their sets of five-word shingles.

Two documents link when their sets have a Jaccard similarity of at least
three quarters. The join treats sets by size:

* Equal sets are one set from the start.
* Small sets meet in hashes of their fixed-size subsets: two similar sets
  share a subset of three quarters of the larger one.
* Large sets meet in inverted lists of single shingles. A set posts the
  rarest quarter of its shingles and one more, so two similar sets share a
  posted one; a passage that many texts quote is not posted by texts that
  have enough words of their own.
* The boundary between small and large is the size up to which subsets
  cost less than reading the lists, whose mean length is measured.

Texts without a possible partner are set aside first: of the 32 smallest
shingle hashes, similar sets share 24 on average. A set of which fewer
than 9 are in any other set is skipped; for a pair at the threshold the
probability of that is under 1e-8, and less above it.

Candidates are checked exactly on the whole sets. First each set is
compared with one common partner and then with its closest one in another
group, which joins most copies of a text; every other candidate then counts
only where it would link two separate groups. Before that, a bitmap with
the parity of the set's hashes in each of 2,048 places rules pairs out: two
bitmaps never differ in more places than the sets differ in shingles. A long
list is dealt to blocks that are compared two at a time, so a task holds two
blocks at most, however many texts share a shingle.

Defined cases: texts without words have an empty set and link with
nothing; texts of one to four words have one shingle, the whole text; null
texts are empty; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import documents, mix, span_hashes, text_blocks, window_hashes, word_spans
from barcast.llm.components import connected_components
from barcast.session import ensure_checkpoint_dir, ship_package

SHINGLE = 5
SKETCH = 32
#: A set needs this many hashes of a full sketch in common with others.
SHARED = 9
#: Bits of the parity bitmap of a set.
PLACES = 2048
#: Tables of ids with this many rows at most (16 bytes each) are sent to every task; longer ones are shuffled.
SENT_ROWS = 2_000_000
#: Entries of an inverted list that are compared as one block; one takes about 300 bytes.
BLOCK_ROWS = 1 << 15
#: No set above this size counts as small.
MOST_SMALL = 12


def block_shingles(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, SHINGLE)
    out = []
    for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()):
        found = np.sort(windows[a:b - SHINGLE + 1] if b - a >= SHINGLE else window_hashes(words[a:b], max(b - a, 1)))
        out.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return out


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """n_shingles, a 128-bit fingerprint of the set (f1, f2) and its smallest hashes, for each text of (doc_id, text)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = block_shingles(data, offsets)
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                ends = np.cumsum(sizes)
                flat = np.concatenate([*sets, np.zeros(1, np.uint64)])
                marks = []
                for salt in (1, 2):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat + np.uint64(salt)))])
                    marks.append(pa.array((total[ends] - total[ends - sizes]).view(np.int64)))
                sketch = _list_column([s[:SKETCH] for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)), pa.array(sizes), *marks, sketch],
                    ["doc_id", "n_shingles", "f1", "f2", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, sketch array<bigint>")


def subset_count(n: int) -> int:
    """How many subset hashes a small set of n shingles posts."""
    return sum(comb(n, c) for c in range(ceil(0.75 * n), n + 1))


def small_boundary(mean_list: float) -> int:
    """The largest set size for which posting subsets costs no more than reading the lists of its shingles."""
    return max((n for n in range(1, MOST_SMALL + 1) if subset_count(n) <= max(n * mean_list, 1)), default=1)


def subset_keys(sets: DataFrame) -> DataFrame:
    """(key, id, n) for every subset of a size that a similar set could share, of small sets of (id, n, items)."""
    def run(batches):
        for batch in batches:
            rows = []
            for i, n, items in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "items"))):
                for size in range(ceil(0.75 * n), n + 1):
                    rows += [(hash((size, *part)), i, n) for part in combinations(sorted(items), size)]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "id", "n"])

    return sets.select("id", "n", "items").mapInArrow(run, "key bigint, id bigint, n bigint")


def shared_items(sets: DataFrame, items: str) -> DataFrame:
    """(id, n, key, df) for each item of a set that df > 1 sets have."""
    each = sets.select("id", "n", F.explode(items).alias("key"))
    return each.join(each.groupBy("key").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "key")


def with_possible_partner(sets: DataFrame) -> DataFrame:
    """The ids of sets of (id, n, sketch) that share enough of their sketch with others."""
    found = shared_items(sets, "sketch").groupBy("id", "n").agg(F.count(F.lit(1)).alias("found"))
    return found.filter(F.col("found") > F.least("n", F.lit(SKETCH)) - SKETCH + SHARED - 1).select("id", "n")


def postings(sets: DataFrame) -> DataFrame:
    """(key, id, n) for sets of (id, n, items): similar sets share a key."""
    shared = shared_items(sets, "items").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "key"))).alias("found"), F.avg("df").alias("reach")).checkpoint()
    boundary = small_boundary(shared.agg(F.avg("reach")).first()[0] or 1.0)
    # Shingles that no other set has are the rarest; only what they leave of the quota needs a list.
    quota = F.col("n") - F.ceil(F.lit(3) * F.col("n") / 4) + 1 - (F.col("n") - F.size("found"))
    large = shared.filter(F.col("n") > int(0.75 * boundary)).filter(quota > 0).select(
        "id", "n", F.explode(F.slice("found", F.lit(1), quota.cast("int"))).alias("x"))
    return large.select("x.key", "id", "n").union(subset_keys(sets.filter(F.col("n") <= boundary)))


def _list_column(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, n, items, bits): the whole shingle set of each text of (id, n, text), and its parity bitmap."""
    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = block_shingles(data, offsets)
                odd = [np.bincount((s % np.uint64(PLACES)).astype(np.int64), minlength=PLACES) & 1 for s in sets]
                bits = pa.array([np.packbits(x.astype(np.uint8)).tobytes() for x in odd], pa.binary())
                rest = batch.select(["id", "n"]).slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([*rest.columns, _list_column(sets), bits], ["id", "n", "items", "bits"])

    return docs.select("id", "n", "text").mapInArrow(run, "id bigint, n bigint, items array<bigint>, bits binary")


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, joined without moving the rows where the ids are few."""
    ids = ids.checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_ROWS else ids, "id")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets have a Jaccard similarity of at least 0.75."""
    def run(batches):
        for batch in batches:
            keep = []
            (xs, xo), (ys, yo) = ((c.values.to_numpy(), c.offsets.to_numpy()) for c in (batch.column("x"), batch.column("y")))
            for i in range(batch.num_rows):
                both = np.sort(np.concatenate([xs[xo[i]:xo[i + 1]], ys[yo[i]:yo[i + 1]]]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= 75 * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    sets = only(sets.select("id", "items"), pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def cross_pairs(entries: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) of sets that share a key, lie in different groups and may be similar by size and bitmap.

    ``entries`` has key, id, n, group and bits. Each task reads its keys in
    order of group and compares every set with those of later groups only.
    With ``closest``, each set a comes with the closest b of any key alone.
    """
    def compare(key, group, ids, n, bits):
        new_key = np.flatnonzero(np.append(key[1:] != key[:-1], True)) + 1
        new_group = np.flatnonzero(np.append((key[1:] != key[:-1]) | (group[1:] != group[:-1]), True)) + 1
        at = np.arange(len(key))
        begin, end = new_group[np.searchsorted(new_group, at, "right")], new_key[np.searchsorted(new_key, at, "right")]
        step = max(1, (1 << 18) // int(np.max(end - begin, initial=1)))
        for lo in range(0, len(key), step):
            b, sizes = begin[lo:lo + step], (end - begin)[lo:lo + step]
            left = np.repeat(at[lo:lo + step], sizes)
            right = np.arange(len(left)) + np.repeat(b - np.cumsum(sizes) + sizes, sizes)
            ok = 4 * np.minimum(n[left], n[right]) >= 3 * np.maximum(n[left], n[right])
            left, right = left[ok], right[ok]
            apart = np.bitwise_count(bits[left] ^ bits[right]).sum(1, dtype=np.int64)
            ok = 7 * apart <= n[left] + n[right]
            a, b, apart = ids[left[ok]], ids[right[ok]], apart[ok]
            if closest:
                a, b, apart = np.append(a, b), np.append(b, a), np.append(apart, apart)
                order = np.lexsort((b, apart, a))
                order = order[np.unique(a[order], return_index=True)[1]]
                a, b, apart = a[order], b[order], apart[order]
            else:
                a, b = np.maximum(a, b), np.minimum(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(apart)], ["a", "b", "apart"])

    def run(batches):
        held = None
        for batch in batches:
            part = [batch.column(c).to_numpy() for c in ("key", "group", "id", "n")]
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(-1, PLACES // 64)
            rows = [*part, bits] if held is None else [np.concatenate(x) for x in zip(held, [*part, bits])]
            # The last key may go on in the next batch.
            cut = int(np.flatnonzero(np.append(-1, rows[0]) != np.append(rows[0], -1))[-2]) if len(rows[0]) else 0
            held = [x[cut:] for x in rows]
            yield from compare(*[x[:cut] for x in rows])
        if held is not None:
            yield from compare(*held)

    # Dealt by a hash of the key, since Spark drops a repartition by the key itself where a join has just dealt by
    # it, and may then still split that join's partitions.
    ordered = entries.select("key", "group", "id", "n", "bits").repartition(F.xxhash64("key")).sortWithinPartitions("key", "group")
    pairs = ordered.mapInArrow(run, "a bigint, b bigint, apart bigint")
    if closest:
        return pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    return pairs.select("a", "b").distinct()


def in_blocks(entries: DataFrame, long: DataFrame, rows: int) -> DataFrame:
    """The entries (key, group, id, n) with the lists of the keys ``long`` replaced by lists of two blocks of about ``rows``.

    A group above that size has blocks of its own, which needn't meet each
    other; smaller groups stay whole and share blocks. Each two blocks that
    hold different groups make a list, in which they count as two groups.
    """
    held = entries.join(F.broadcast(long), "key")
    sizes = held.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.filter(F.col("size") > rows).select("key", "group", F.ceil(F.col("size") / rows).alias("parts")).checkpoint()
    small = sizes.filter(F.col("size") <= rows).groupBy("key").agg(F.ceil(F.sum("size") / rows).alias("shared")).checkpoint()

    def block(own, group, part):
        return F.struct(own.alias("own"), group.cast("long").alias("group"), part.cast("long").alias("part"))

    names = large.select("key", "group", F.explode(F.sequence(F.lit(1), "parts")).alias("part")).select(
        "key", block(F.lit(True), F.col("group"), F.col("part") - 1).alias("x")).union(
        small.select("key", F.explode(F.sequence(F.lit(1), "shared")).alias("part")).select(
            "key", block(F.lit(False), F.lit(0), F.col("part") - 1).alias("x")))
    meet = names.join(names.withColumnRenamed("x", "y"), "key").filter(
        (F.col("x") <= F.col("y")) & ~(F.col("x.own") & F.col("y.own") & (F.col("x.group") == F.col("y.group"))))
    task = F.xxhash64("key", "x", "y").alias("task")
    sides = meet.select("key", task, F.col("x").alias("block"), F.when(F.col("x") != F.col("y"), 0).alias("side")).union(
        meet.filter("x != y").select("key", task, F.col("y").alias("block"), F.lit(1).alias("side")))
    dealt = held.join(F.broadcast(large), ["key", "group"], "left").join(F.broadcast(small), "key", "left").withColumn(
        "block", F.when(F.col("parts").isNotNull(), block(F.lit(True), F.col("group"), F.pmod(F.xxhash64("id"), "parts")))
        .otherwise(block(F.lit(False), F.lit(0), F.pmod(F.xxhash64("group"), "shared"))))
    return entries.join(F.broadcast(long), "key", "left_anti").select("key", "group", "id", "n").union(
        dealt.join(F.broadcast(sides), ["key", "block"]).select(
            F.col("task").alias("key"), F.coalesce("side", "group").alias("group"), "id", "n"))


def mixed_lists(lists: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """The posted entries of keys that still hold more than one group of linked sets."""
    groups = connected_components(links).withColumnRenamed("node", "id")
    placed = lists.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    mixed = placed.groupBy("key").agg(F.min("group").alias("g1"), F.max("group").alias("g2"),
                                        F.count(F.lit(1)).alias("size")).filter("g1 != g2").select("key", "size").checkpoint()
    found = placed.join(mixed.select("key"), "key", "left_semi")
    long = mixed.filter(F.col("size") > BLOCK_ROWS).select("key").checkpoint()
    if not long.isEmpty():
        found = in_blocks(found, long, BLOCK_ROWS)
    return found.join(sets.select("id", "bits"), "id")


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for each row of (doc_id, text)."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = shingle_sketches(docs).checkpoint()
    some = sketches.filter("n_shingles > 0")
    sets = some.groupBy("f1", "f2", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min_by("sketch", "doc_id").alias("sketch")).withColumnRenamed("n_shingles", "n")
    sets = sets.checkpoint()
    texts = only(docs.select(F.col("doc_id").alias("id"), "text"), with_possible_partner(sets))
    whole = shingle_sets(texts).checkpoint()
    lists = postings(whole).checkpoint()

    # One partner for each set: of the first sets of its lists, the one that it meets most often.
    heads = lists.groupBy("key").agg(F.min("id").alias("head"))
    met = lists.join(heads, "key").filter("id != head").groupBy("id", "head").count()
    partner = met.groupBy("id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b")).select(F.col("id").alias("a"), "b")
    first = similar(partner, whole).checkpoint()
    second = first.union(similar(cross_pairs(mixed_lists(lists, first, whole), closest=True), whole)).checkpoint()
    links = second.union(similar(cross_pairs(mixed_lists(lists, second, whole), closest=False), whole))
    found = connected_components(links)
    copies = sets.join(found, F.col("id") == F.col("node"), "left").select(
        "f1", "f2", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    return sketches.drop("sketch").join(copies, ["f1", "f2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the corpus."""
    return link_documents(documents(spark, data_dir))
