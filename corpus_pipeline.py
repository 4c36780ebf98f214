"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and writes its own result, so a run
can be followed and any stage run again on its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, packing, simhash, substrings, toxicity
from shoplens.llm.words import table
from shoplens.session import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples don't make them toxic; null and empty texts stay."""
    near = toxicity.fit_neighbours(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "toxic")
    return docs.where(toxicity.toxicity("text", near).getField("score") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows without an id can't be told apart and stay; rows that repeat an id stay or go together.
    """
    groups = simhash.near_duplicates(docs, words=3, distance=2)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes that stand earlier; a text of which nothing is left goes."""
    rest = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    marked = docs.withColumn("_missing", F.col("text").isNull())
    cut = substrings.remove_repeats(marked, window=100, whole_characters=True, carry=("_missing", *rest))
    left = cut.where((F.size("spans") == 0) | (F.length("kept") > 0))
    left = left.withColumn("text", F.when(~F.col("_missing"), F.col("kept").cast("string")))
    if "n_chars" in rest:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(decontaminate.leaked_items("text", table(spark, sf_dir, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to shared storage and read again."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
