"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor wrote, so a stopped run that is given its
folder again goes on after the last finished stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm import mixing, packing, quality, repeats, simhash
from paygrid.llm.queries import table, tokenizer
from paygrid.session import checkpoint_root
from paygrid.sources.sinks import published_version, read_published, write_tables


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.train_quality(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that repeat earlier text."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' target weights; some come twice."""
    sized = docs.select(F.struct(*docs.columns).alias("document"), "source",
                        mixing.word_count(F.col("text")).alias("size"))
    return mixing.shuffled(mixing.mix(sized)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), keep_ids=True)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    Each stage's result is written below ``folder`` and read back by the next.
    To continue a stopped run, name its folder again, with the same tables:
    finished stages are read, not repeated.  By default every run takes a new
    folder below the shared checkpoint folder.  Nothing is removed.
    """
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        name = f"stage-{number}"
        if published_version(spark, folder, name) is None:
            write_tables(spark, {name: stage(spark, docs, sf_dir)}, folder)
        docs = read_published(spark, folder, name)
    return docs
