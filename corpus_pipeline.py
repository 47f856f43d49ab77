"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) that works on all
documents its predecessor kept and returns a DataFrame. ``run`` writes
each stage's result to the shared checkpoint folder and reads it again, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import language, overlap, packing, rules
from barcast.llm.blocks import documents
from barcast.session import ensure_checkpoint_dir, shared_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows whose text the quality rules accept; rows with a null id can't be judged and go.

    Rows that share an id are judged each by its own text and language.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    mark = F.sha2(F.to_json(F.struct("text", "lang")), 256)
    rows = docs.select("doc_id", "text", "lang", mark.alias("mark"))
    kept = rules.judge(rows, labels, keep=("mark",)).filter(~rules.base_failed() & F.col("passed"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("mark").alias("kept_mark")).distinct()
    return docs.join(kept, (docs["doc_id"] == kept["kept_id"]) & (mark == kept["kept_mark"]), "left_semi")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter; their lang is what the identifier finds."""
    found = language.predict(docs.select(F.struct("*").alias("row"), "text"), language.fit(docs))
    return found.filter(F.col("lang_pred") != "und").select(
        *[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"row.{c}") for c in docs.columns])


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Each doc_id once: of the rows that share it, the one whose other columns sort first."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.groupBy("doc_id").agg(F.min(F.struct(*[c for c in docs.columns if c != "doc_id"])).alias("row"))
    return rows.select(*[F.col(c if c == "doc_id" else f"row.{c}") for c in docs.columns]).checkpoint()


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once however often it was delivered."""
    ensure_checkpoint_dir(spark)
    docs = one_row_per_id(docs)
    groups = overlap.link_documents(docs).filter("doc_id = component_id")
    return docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_identified),
    ("near-duplicates", keep_one_of_each_group),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
