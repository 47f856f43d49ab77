"""Chat transcripts rendered as training text that reads back to the same turns.

A turn is rendered as ``<turn>role: text</turn>``. The grammar is
deterministic: the two control strings stand only around turns, the first
``: `` ends the role, and a backslash with a digit is an escape. Each turn is rendered as it is, parsed again
and compared with its source; where the two differ, its role and text are
escaped, after which neither ``<`` nor a bare backslash is left in them.

Defined cases: a null text or role is empty; turns are ordered by turn,
role and text, so repeated rows stay and ties have one order; a null turn
number comes first; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
#: What an escaped text has for each character that the grammar uses. The backslash comes first when
#: escaping and last when reading back.
ESCAPES = (("\\", "\\0"), ("<", "\\1"), (":", "\\2"))


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(": "), text, F.lit(CLOSE))


def parse(rendered: Column) -> Column:
    """The turns of a rendered transcript: array of (role, text)."""
    def read(body):
        at = F.locate(": ", body)
        return F.struct(unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substring(body, at + 2, F.length(body))).alias("text"))

    parts = F.split(rendered, f"{OPEN}|{CLOSE}")
    return F.transform(F.filter(parts, lambda x, i: i % 2 == 1), read)


def format_conversations(rows: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One rendered transcript per conversation.

    ``rows`` has conv_id, turn, role and text. Returns conv_id, rendered
    and loss_spans: array of (start, length), in characters, of the texts
    of ``learn_role`` in ``rendered``, which a trainer puts under the loss.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    plain = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    back = parse(_turn(F.col("role"), F.col("text")))
    same = (F.size(back) == 1) & (back[0]["role"] == F.col("role")) & (back[0]["text"] == F.col("text"))
    shown = plain.withColumn("_same", F.coalesce(same, F.lit(False)))
    shown = shown.withColumn("_role", F.when(F.col("_same"), F.col("role")).otherwise(escape(F.col("role"))))
    shown = shown.withColumn("_text", F.when(F.col("_same"), F.col("text")).otherwise(escape(F.col("text"))))
    turns = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", "text", _turn(F.col("_role"), F.col("_text")).alias("shown"),
        F.length("_role").alias("before"), F.length("_text").alias("chars")))).alias("turns"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(acc, t):
        start = acc["at"] + len(OPEN) + t["before"] + 2 + 1
        span = F.array(F.struct(start.cast("int").alias("start"), t["chars"].cast("int").alias("length")))
        spans = F.when(t["role"] == learn_role, F.concat(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct((acc["at"] + F.length(t["shown"])).cast("int").alias("at"), spans.alias("spans"))

    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("rendered"),
        F.aggregate("turns", empty, place, lambda acc: acc["spans"]).alias("loss_spans"))


def transcript_digest(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from the rendered text.

    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 the unescaped text under the loss, with nothing between.
    """
    told = F.array_join(F.transform(parse(F.col("rendered")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("rendered"), s["start"], s["length"]))), "")
    return formatted.select(
        "conv_id", F.size(parse(F.col("rendered"))).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.length("rendered").cast("long").alias("formatted_chars"))
