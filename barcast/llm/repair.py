"""Repairs the turn order of conversations at the least cost, with an audit of every edit.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Rows may be kept (K), given another
role (R), deleted (D), and empty turns inserted (I). What a row costs depends
on its first fault: a blank or repeated row has to go, a truncated one may
stay at a price.

Each way through a conversation has a weight, one big integer: the high
digits hold its cost, the low digits the letters of its edits from the left,
filled up with zeros. The least integer is therefore the cheapest repair, and
among equally cheap ones that whose audit sorts first. A dynamic program over
(row, state of the turn order) takes minima of such integers and nothing else.

Rows are put in order by a range partitioning and weighed in blocks of
bounded size, each for every pair of states at its ends. Blocks of one
conversation are then joined pair by pair, so a conversation may be spread
over many tasks.

Defined cases: a null role or text is one space; rows without a turn come
first; rows of the same turn are ordered by role and text. A role counts by
its first letter. Rows with a null conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import ensure_checkpoint_dir, ship_package

#: Rows weighed at once.
BLOCK_ROWS = 1024
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

_SPACE = " \t\n\x0b\f\r"
_EDITS = "DIKR"  # digits 1 to 4, in the order of their letters
_D, _I, _K, _R = 1, 2, 3, 4
# States: nothing yet, after a system, a user, an assistant turn. The only user or assistant turn that can follow:
_NEXT = (2, 2, 3, 2)
#: (state, role class) -> state; classes are system, user, assistant, other.
_KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}
_ROLES = "sua?"
# Faults of a row; a row's code is the hexadecimal digit 4 * role class + fault.
_WHOLE, _CUT, _BLANK, _REPEATED = range(4)


def _prepend(weight: int | None, bits: int, cost: int, edit: int) -> int | None:
    """The weight of the same way with one more edit in front; None is no way."""
    if weight is None:
        return None
    return (weight >> bits) + cost << bits | edit << bits - 4 | (weight & (1 << bits) - 1) >> 4


def _least(weights) -> int | None:
    return min((w for w in weights if w is not None), default=None)


def _inserts(after: list, bits: int) -> list:
    """Adds the ways that begin with one or two inserted turns."""
    one = [_prepend(w, bits, INSERT, _I) for w in after]
    two = [_prepend(w, bits, INSERT, _I) for w in one]
    return [_least((after[q], one[_NEXT[q]], two[_NEXT[_NEXT[q]]])) for q in range(4)]


@lru_cache(1 << 16)
def weigh(codes: str) -> list[list]:
    """The least weight of the edits of a run of rows, for each state before and after it.

    A weight has room for three edits a row. Inserted turns belong to the row they precede.
    """
    bits = 12 * len(codes)
    columns = []
    for end in range(4):
        after = [0 if q == end else None for q in range(4)]
        for code in reversed(codes):
            role, fault = divmod(int(code, 16), 4)
            ways = []
            for q in range(4):
                found = [_prepend(after[q], bits, DELETE, _D)]
                if fault <= _CUT:
                    price = TRUNCATED * (fault == _CUT)
                    found.append(_prepend(after[_NEXT[q]], bits, REROLE + price, _R))
                    if (q, role) in _KEPT:
                        found.append(_prepend(after[_KEPT[q, role]], bits, KEEP + price, _K))
                ways.append(_least(found))
            after = _inserts(ways, bits)
        columns.append(after)
    return [list(row) for row in zip(*columns)]


def join(left: list[list], n_left: int, right: list[list], n_right: int) -> list[list]:
    """The weights of two neighbouring runs of ``n_left`` and ``n_right`` rows taken as one."""
    a, b = 12 * n_left, 12 * n_right

    def both(x, y):
        if x is None or y is None:
            return None
        low = x & (1 << a) - 1
        room = ((low & -low).bit_length() - 1) // 4 * 4 if low else a  # zeros after the left letters
        return ((x >> a) + (y >> b) << a + b) | low << b | (y & (1 << b) - 1) << room

    return [[_least(both(left[q][m], right[m][end]) for m in range(4)) for end in range(4)] for q in range(4)]


def cheapest(spans: list[tuple[list[list], int]]) -> tuple[int, str]:
    """Cost and audit of a conversation from the weights and lengths of its blocks."""
    while len(spans) > 1:
        pairs = [(join(a[0], a[1], b[0], b[1]), a[1] + b[1]) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2:]
    table, n = spans[0]
    # a row's worth of letters for turns inserted at the end
    end = _inserts([0, None, None, 0], 12)
    weight = join(table, n, [[end[q]] * 4 for q in range(4)], 1)[0][0]
    bits = 12 * (n + 1)
    letters = f"{weight & (1 << bits) - 1:0{bits // 4}x}".rstrip("0")
    return weight >> bits, letters.translate(str.maketrans("1234", _EDITS))


def _settle(blocks: list[dict]) -> list[dict]:
    """One row per block: its edits, and the source row and role letter of each turn that they leave."""
    codes = "".join(b["codes"] for b in blocks)
    spans = [([[None if w is None else int(w, 16) for w in b["weights"][4 * q:4 * q + 4]] for q in range(4)],
              len(b["codes"])) for b in blocks]
    cost, audit = cheapest(spans)
    roles = "".join(_ROLES[int(c, 16) >> 2] for c in codes)
    low = min((b["low"] for b in blocks if b["low"] is not None), default=None)
    turns = sum(b["turns"] for b in blocks) - sum(
        a["high"] is not None and a["high"] == b["low"] for a, b in zip(blocks, blocks[1:]))
    gaps = 0 if low is None else max(b["high"] for b in blocks if b["high"] is not None) - low + 1 - turns
    out, at, state, row, place = [], 0, 0, 0, 0
    for b in blocks:
        done, begin, source, kinds = 0, at, [], []
        last = b is blocks[-1]
        while at < len(audit) and (done < len(b["codes"]) or last):
            edit = audit[at]
            if edit != "D":
                state = _KEPT[state, _ROLES.index(roles[row])] if edit == "K" else _NEXT[state]
                source.append(None if edit == "I" else b["first"] + done)
                kinds.append("" if edit == "K" else _ROLES[state - 1])
            done, row, at = done + (edit != "I"), row + (edit != "I"), at + 1
        faults = [int(c, 16) % 4 for c in b["codes"]]
        out.append({"first": b["first"], "place": place, "audit": audit[begin:at], "source": source, "kinds": kinds,
                    "blank": faults.count(_BLANK), "duplicate": faults.count(_REPEATED), "truncated": faults.count(_CUT),
                    "illegal": 0, "gaps": 0, "cost": 0})
        place += len(source)
    out[0] |= {"cost": cost, "gaps": gaps,
               "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))}
    return out


def _blocks(rows: DataFrame) -> DataFrame:
    """The codes of up to BLOCK_ROWS neighbouring rows of a conversation, with their turns' span and number."""
    text = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(text == "", _BLANK).when(F.col("at") > F.col("earliest"), _REPEATED).when(
        F.right(text, F.lit(1)).isin(".", "!", "?"), _WHOLE).otherwise(_CUT)
    role = F.coalesce(F.nullif(F.instr(F.lit(_ROLES[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    marked = rows.select("conv_id", "turn", "role", "text", "at", same.alias("same"))
    repeated = marked.groupBy("conv_id", "same").agg(F.min("at").alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = repeated.select(F.col("conv_id").alias("id"), F.col("same").alias("known"), "earliest")
    marked = marked.join(repeated, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("same") == F.col("known")), "left")
    code = F.lower(F.hex((role * 4 + fault).cast("long")))
    return marked.select("conv_id", "turn", "at", code.alias("code")).groupBy(
        "conv_id", F.expr(f"at div {BLOCK_ROWS}").alias("block")).agg(
        F.min("at").alias("first"), F.sort_array(F.collect_list(F.struct("at", "code"))).alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")).select(
        "conv_id", "first", F.array_join("codes.code", "").alias("codes"), "low", "high", "turns")


_BLOCK = "first long, codes string, low long, high long, turns int, weights array<string>"
_PLAN = ("first long, place int, audit string, source array<long>, kinds array<string>, blank long, duplicate long, "
         "truncated long, illegal long, gaps long, cost long")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns`` of (conv_id, turn, role, text).

    Returns a report per conversation (conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit) and the repaired turns (conv_id, place,
    role, text).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ship_package(turns.sparkSession)
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 64), F.xxhash64("text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()).checkpoint()
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def add_weights(batches):
        for batch in batches:
            tables = [[w if w is None else f"{w:x}" for row in weigh(codes) for w in row]
                      for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.list_(pa.string()))],
                                             [*batch.schema.names, "weights"])

    def settle(batches):
        for batch in batches:
            plans = [_settle(blocks) for blocks in batch.column("blocks").to_pylist()]
            which = pa.array([i for i, plan in enumerate(plans) for _ in plan], pa.int32())
            table = pa.array([row for plan in plans for row in plan], pa.struct(fields))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(which), *table.flatten()],
                                             ["conv_id", *[f.name for f in fields]])

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
             "array<string>": pa.list_(pa.string())}
    fields = [pa.field(name, kinds[kind]) for name, kind in (part.split() for part in _PLAN.split(", "))]
    blocks = _blocks(rows).mapInArrow(add_weights, f"conv_id {id_type}, {_BLOCK}")
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("first", "codes", "low", "high", "turns", "weights"))).alias("blocks"))
    plan = whole.mapInArrow(settle, f"conv_id {id_type}, {_PLAN}").checkpoint()
    report = plan.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    left = plan.select("conv_id", "place", F.posexplode(F.arrays_zip("source", "kinds")).alias("i", "turn")).select(
        "conv_id", (F.col("place") + F.col("i")).alias("place"), "turn.source", "turn.kinds")
    names = F.when(F.col("kinds") == "u", "user").when(F.col("kinds") == "a", "assistant").otherwise(F.col("role"))
    repaired = left.join(rows.select("at", "role", "text"), F.col("source") == F.col("at"), "left").select(
        "conv_id", "place", names.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of each conversation's ``role:text`` lines.

    A digest needs its rows one after the other; each task reads sorted rows and keeps only the digest so far.
    """
    def run(batches):
        current, digest, started = None, None, False
        for batch in batches:
            ids, sums = [], []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if not started or key != current:
                    if started:
                        ids.append(current)
                        sums.append(digest.hexdigest())
                    current, digest, started = key, hashlib.sha256(), True
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(sums, pa.string())],
                                             ["conv_id", "repaired_sha256"])
            kind = batch.schema.field("conv_id").type
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
