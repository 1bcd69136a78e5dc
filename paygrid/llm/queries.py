"""Corpus jobs over a folder of tables.

Each job reads its tables whole, applies one operator with its production
parameters and returns a compact result per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm import (
    fingerprints,
    language_model,
    merkle,
    mixing,
    packing,
    page_text,
    passages,
    quality,
    repeats,
    search,
    simhash,
    token_counts,
    toxicity,
)
from paygrid.session import materialize


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Stable fold of a document, from 0 to parts - 1; null without doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned outside fold 1 of 3."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = toxicity.train_toxicity(docs, table(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document under a byte-level vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document by SimHash."""
    return simhash.near_groups(table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of a half-replaced version of it."""
    return fingerprints.fingerprint_edits(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned outside fold 2 of 7."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measured faults of every document and whether it is worth keeping."""
    docs = table(spark, root, "documents")
    model = quality.train_quality(docs, table(spark, root, "labels"))
    return quality.judge_quality(docs, model)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes,
    and the output shard of each time it is drawn."""
    docs = materialize(table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix(docs).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("copies")).alias("taken"), F.col("copies").alias("shards"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing long repeated passages leaves of every document."""
    return repeats.measure_repeats(table(spark, root, "documents"))


def main_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(table(spark, root, "pages"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digest, proof and check of every document against the dataset's root.

    The check recomputes the root for a version of the table in which the text
    of every third document, by a stable hash of its id, lost its capitals.
    """
    docs = table(spark, root, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [*columns[:-1], F.translate("text", capitals, capitals.lower())]
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(columns).alias("leaf"),
                         F.when(fold(3) == 0, merkle.leaf_digest(changed)).alias("changed"))
    proved = merkle.prove(leaves, "lang", "doc_id")
    folded = merkle.fold(F.coalesce("changed", "leaf"), F.col("steps"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("steps")).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match the text of each benchmark item best."""
    index = search.build_index(table(spark, root, "documents"))
    items = table(spark, root, "benchmark").select("item_id", "text")
    return search.search(index, items).select("item_id", "rank", "doc_id", "score")


def passage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its passages, learned outside fold 1 of 3."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = passages.train(docs.where(~held_out), table(spark, root, "labels"))
    return passages.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
