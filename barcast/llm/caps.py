"""Near-duplicate vectors found with spherical-cap filters.

Space is halved into two random subspaces at right angles, so that vectors
with a few dominant dimensions are spread over both like any other. Each
half has a random code of unit vectors. A filter is one code vector of either half, and a vector falls in
every filter with which its inner product reaches a threshold. That
product is a sum over the halves, so all filters of a vector are found by
list decoding: a first half is only carried on where the best second half
could still reach the threshold. Vectors that share a filter are compared
exactly. The code grows with the square root of the number of vectors, and
the threshold is set so that 99 of 100 pairs at cosine 0.95 share a filter;
closer pairs do so more often still.

Vectors meet in one group per first half (a cell), which tasks compare in
blocks of bounded size. Links are never written as pairs: a pair counts only
in the first filter that it shares, so each block adds up its vectors' links,
and ties its linked vectors together with one link each. Equal vectors are one
vector with a count from the start, so a vector that is very common costs no
more than a rare one.

Defined cases: vectors that are null, zero, or hold a null or non-finite
component link with nothing; only vectors of the same length link; repeated
rows count as vectors of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.session import ensure_checkpoint_dir, ship_package

COSINE = 0.95
RECALL = 0.99
#: Code vectors of each half at least.
LEAST_CODES = 32
#: Rows compared with each other at a time, and rows of a cell that a task takes from either side.
TILE, BLOCK_ROWS = 1024, 32768


@cache
def code_vectors(dims: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of both halves; a filter, one vector of each, has length 1."""
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    codes = [rng.standard_normal((size, len(half))) @ half for half in np.split(axes, [dims - dims // 2])]
    return tuple(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for c in codes)


def halves(units: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of unit vectors with the codes of either half."""
    first, second = code_vectors(units.shape[1], size)
    return units @ first.T, units @ second.T


def threshold(dims: int, size: int, pairs: int = 400) -> float:
    """The inner product at which RECALL of random pairs at cosine COSINE share a filter."""
    rng = np.random.default_rng(9)
    a, b = rng.standard_normal((2, pairs, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= np.sqrt(1 - COSINE**2) / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    (a1, a2), (b1, b2) = halves(a, size), halves(COSINE * a + b, size)
    best = [np.minimum(a1[i][:, None] + a2[i], b1[i][:, None] + b2[i]).max() for i in range(pairs)]
    return float(np.quantile(best, 1 - RECALL))


def decode(units: np.ndarray, size: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) pairs in order; filter i * size + j is code vector i of the first half and j of the second."""
    found = []
    step = max(1, (1 << 21) // size)
    for lo in range(0, len(units), step):
        first, second = halves(units[lo:lo + step], size)
        row, i = np.nonzero(first + second.max(1, keepdims=True) >= reach)
        for at in range(0, len(row), step):
            r, c = row[at:at + step], i[at:at + step]
            pair, j = np.nonzero(second[r] >= reach - first[r, c][:, None])
            found.append(np.stack([r[pair] + lo, c[pair] * size + j]))
    row, code = np.concatenate(found or [np.zeros((2, 0), np.int64)], 1)
    return row, code


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a`` and ``b`` pair by pair; ``root`` names each member's set by its smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def compare(units: np.ndarray, copies: np.ndarray, side: np.ndarray | None, starts: np.ndarray, filters: np.ndarray,
            cell: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of a cell, or only those between its sides 0 and 1: (copies linked to each row, its set).

    The filters of row i, in order, lie from starts[i] to starts[i + 1].
    """
    near, root = np.zeros(len(units)), np.arange(len(units))
    short = units.astype(np.float32)
    row = np.repeat(np.arange(len(units)), np.diff(starts))
    mine = np.flatnonzero(filters // size == cell)
    mine = mine[np.argsort(filters[mine], kind="stable")]
    for group in np.split(mine, np.flatnonzero(np.diff(filters[mine])) + 1):
        if len(group) < 2:
            continue
        code, members = filters[group[0]], row[group]
        sides = [members] if side is None else [members[side[members] == 0], members[side[members] == 1]]
        tiles = [_tiles(rows, starts, filters, code) for rows in sides]
        for i, (a, seen_a) in enumerate(tiles[0]):
            for b, seen_b in tiles[-1][:i + 1 if side is None else None]:
                if seen_a & seen_b:  # all of these pairs met before
                    continue
                cosine = short[a] @ short[b].T
                linked = cosine >= COSINE
                x, y = np.nonzero(np.abs(cosine - COSINE) < 1e-5)
                linked[x, y] = (units[a[x]] * units[b[y]]).sum(1) >= COSINE
                if a is b:
                    linked = np.tril(linked, -1)
                up, down = linked.any(1), linked.any(0)
                if not up.any():
                    continue
                a_, b_, linked = a[up], b[down], linked[up][:, down]
                linked &= ~_share_earlier(a_, b_, starts, filters, code)
                near[a_] += linked @ copies[b_]
                near[b_] += copies[a_] @ linked
                x, y = np.nonzero(linked & (root[a_][:, None] != root[b_]))
                unite(root, a_[x], b_[y])
    return near, root


def _earlier(rows: np.ndarray, starts: np.ndarray, filters: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in rows, filter) of all filters before ``code`` that ``rows`` are in."""
    sizes = starts[rows + 1] - starts[rows]
    row = np.repeat(np.arange(len(rows)), sizes)
    codes = filters[np.arange(len(row)) + np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes)]
    return row[codes < code], codes[codes < code]


def _tiles(rows: np.ndarray, starts: np.ndarray, filters: np.ndarray, code: int) -> list[tuple[np.ndarray, set]]:
    """``rows`` in tiles, each with the earlier filters that all of its rows share; rows with like filters lie together."""
    if len(rows) > TILE:
        row, codes = _earlier(rows, starts, filters, code)
        common, times = np.unique(codes, return_counts=True)
        common = common[np.argsort(-times)][:16]
        held = np.zeros((len(common), len(rows)), bool)
        for k, c in enumerate(common):
            held[k, row[codes == c]] = True
        rows = rows[np.lexsort(held[::-1])]
    out = []
    for at in range(0, len(rows), TILE):
        tile = rows[at:at + TILE]
        codes, times = np.unique(_earlier(tile, starts, filters, code)[1], return_counts=True) if len(rows) > TILE else ([], 0)
        out.append((tile, set(np.asarray(codes)[times == len(tile)].tolist())))
    return out


def _share_earlier(a: np.ndarray, b: np.ndarray, starts: np.ndarray, filters: np.ndarray, code: int) -> np.ndarray:
    """Whether each of rows ``a`` and each of ``b`` share a filter before ``code``."""
    held = [_earlier(rows, starts, filters, code) for rows in (a, b)]
    common = np.intersect1d(held[0][1], held[1][1])
    tables = []
    for rows, (row, codes) in zip((a, b), held):
        table = np.zeros((len(rows), len(common)), np.float32)
        known = np.isin(codes, common)
        table[row[known], np.searchsorted(common, codes[known])] = 1
        tables.append(table)
    return tables[0] @ tables[1].T > 0


def link_groups(vectors: DataFrame) -> DataFrame:
    """(id, near, tie) rows from distinct, finite, non-zero vectors of (id, copies, embedding).

    ``near`` adds up to the number of rows linked to a vector, and the links
    from ``id`` to ``tie`` connect the same vectors as all links do.
    """
    ship_package(vectors.sparkSession)
    count = vectors.groupBy(F.size("embedding").alias("dims")).count().collect()
    size = max(int(np.sqrt(sum(r["count"] for r in count) / 4)), LEAST_CODES)
    reach = {r["dims"]: threshold(r["dims"], size) for r in count}

    def units_of(values: np.ndarray, dims: int) -> np.ndarray:
        units = values.astype(np.float64).reshape(-1, dims)
        units = units / np.abs(units).max(1, keepdims=True)
        return units / np.linalg.norm(units, axis=1, keepdims=True)

    def find_filters(batches):
        for batch in batches:
            column = batch.column("embedding")
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            rows, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for dims in np.unique(np.diff(ends)).tolist():
                at = np.flatnonzero(np.diff(ends) == dims)
                row, code = decode(units_of(values[ends[at][:, None] + np.arange(dims)], dims), size, reach[dims])
                rows.append(at[row])
                codes.append(code)
            row, code = np.concatenate(rows), np.concatenate(codes)
            order = np.lexsort((code, row))
            starts = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(code[order]))],
                [*batch.schema.names, "filters"])

    def compare_block(key, table):
        dims, cell = key[0].as_py(), key[1].as_py()
        units = units_of(table.column("embedding").combine_chunks().flatten().to_numpy(), dims)
        filters = table.column("filters").combine_chunks()
        starts = np.concatenate([[0], np.cumsum(filters.value_lengths().to_numpy())])
        ids = table.column("id").to_numpy()
        side = table.column("side").to_numpy() if key[2] != key[3] else None
        near, root = compare(units, table.column("copies").to_numpy().astype(np.float64), side, starts,
                             filters.flatten().to_numpy(), cell, size)
        held = near > 0
        return pa.table({"id": ids[held], "near": near[held].astype(np.int64), "tie": ids[root[held]]})

    kind = vectors.schema["embedding"].dataType.simpleString()
    filtered = vectors.select("id", "copies", "embedding").mapInArrow(
        find_filters, f"id bigint, copies bigint, embedding {kind}, filters array<bigint>")
    cells = F.explode(F.array_distinct(F.transform("filters", lambda f: F.floor(f / size))))
    dealt = filtered.select(F.size("embedding").alias("dims"), cells.alias("cell"), "id", "copies", "embedding", "filters")
    # Cells of more than a block's rows are dealt to parts, and every two parts are compared in a task of their own.
    large = dealt.groupBy("dims", "cell").count().filter(F.col("count") > BLOCK_ROWS).select(
        "dims", "cell", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts")
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high"), (part > other).cast("int").alias("side")))
    dealt = dealt.join(large, ["dims", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "dims", "cell", "id", "copies", "embedding", "filters", F.explode(tasks).alias("task")).select("*", "task.*").drop("task")
    return dealt.groupBy("dims", "cell", "low", "high").applyInArrow(compare_block, "id bigint, near bigint, tie bigint")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """n_links, component_id and kept for each row of (vec_id, embedding)."""
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.col("embedding")
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    marked = rows.withColumn("mark", F.sha2(F.to_json(F.struct("embedding")), 256))
    classes = marked.filter("embedding is not null").groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")).checkpoint()
    links = link_groups(classes).checkpoint()
    others = links.groupBy("id").agg(F.sum("near").alias("near"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("tie").alias("b"))).withColumnRenamed("node", "id")
    known = classes.select("mark", "id", "copies").join(others, "id", "left").join(groups, "id", "left").select(
        "mark", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = marked.select("vec_id", F.when(F.col("embedding").isNotNull(), F.col("mark")).alias("mark")).join(known, "mark", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
