"""The operators bound to the tables of a data folder.

Each function takes the session and a folder holding ``<table>.parquet`` and
returns one DataFrame. Vocabulary files come from ``vocabularies``, which defaults
to the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    clusters,
    decontaminate,
    language_model,
    packing,
    quality,
    quality_rules,
    simhash,
    spelling,
    substrings,
    token_count,
    toxicity,
    vectors,
    warc,
)
from shoplens.llm.words import table
from shoplens.session import work_root


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count.token_count(text, _vocabulary("byte_bpe_50k.json", vocabularies)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def pack_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json", vocabularies))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at three words a shingle and two bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that stand earlier."""
    cut = substrings.remove_repeats(table(spark, folder, "documents"), window=100)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _taught(rows: DataFrame) -> DataFrame:
    """The labelled rows that models learn from; the fifth that is left out measures them."""
    return rows.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def _judged(scored: DataFrame, threshold: float, *more: str) -> DataFrame:
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *more,
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with the labelled examples that speak for it."""
    docs = table(spark, folder, "documents")
    near = toxicity.fit_neighbours(docs, _taught(table(spark, folder, "labels")), "toxic")
    return _judged(docs.select("doc_id", toxicity.toxicity("text", near).alias("t")).select("doc_id", "t.*"), 0.5, "evidence")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every benchmark item found in a document, and how much of it is there."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = docs.select("doc_id", F.explode(decontaminate.leaked_items("text", items)).alias("leak"))
    return found.select("doc_id", "leak.*")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and the passage that decided most."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, _taught(table(spark, folder, "labels")), "quality")
    return _judged(docs.select("doc_id", quality.quality("text", model).alias("q")).select("doc_id", "q.*"), 0.3, "passage")


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and survivor among all vectors with a cosine of at least 0.95."""
    linked = vectors.similar_vectors(table(spark, folder, "embeddings"), cosine=0.95)
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files on shared storage and report each capture as read back."""
    archives = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), archives)
    read = warc.captures(warc.read_records(spark, archives, payloads=False))
    return read.select(
        F.col("capture_id").alias("page_id"),
        F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.col("response.refers_to").alias("refers_to"),
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the other six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cluster_vectors(spark: SparkSession, folder: str, components: int = 64, seed: int = 3) -> DataFrame:
    """The cluster of every embedding of 64 components among 8, in steps of 1/1024, after 10 rounds."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    whole = clusters.whole_vectors(rows, "embedding", components, scale=1024)
    found = clusters.cluster(whole, clusters.start_hash(seed, F.col("vec_id")), "embedding", clusters=8, rounds=10)
    return found.select(
        "vec_id",
        F.col("cluster.number").alias("cluster"),
        "cluster.distance",
        F.col("cluster.inertia").alias("cluster_inertia"),
        F.col("cluster.total_inertia").alias("inertia"),
        F.sha2(F.array_join(F.col("cluster.centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more frequent spelling that each is probably a variant of."""
    words = table(spark, folder, "documents").select(F.explode(spelling.words_in(F.col("text"))).alias("word"))
    return spelling.spelling_variants(spelling.word_counts(words))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, the quality rules it breaks, and whether it is kept."""
    judged = table(spark, folder, "documents").select("doc_id", quality_rules.judge("text").alias("j"))
    basic = [F.array_contains("j.broken", r.name) for r in (quality_rules.LENGTH, quality_rules.REPEATS)]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *[F.col(f"j.measures.{c}").alias(c) for c in counts],
        (basic[0] | basic[1]).alias("base_failed"),
        (F.size("j.broken") == 0).alias("kept"),
        F.col("j.broken").alias("broken_rules"),
    )
