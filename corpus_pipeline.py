"""From raw documents to packed training sequences, in five stages.

Each stage works on everything that the one before it kept, and its result is written as Parquet and
read again, so a lost executor costs no more than the stage that runs. Give a stage's function the
session, the documents and the folder of the input tables (``labels`` trains the quality classifier).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm import mixing, overlap, packing, quality, secrets
from millstone.llm.text import table
from millstone.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Without the documents that the quality classifier holds more likely bad than good."""
    network = quality.fit_quality(docs, table(spark, source, "labels"))
    return quality.score_quality(docs, network, "_quality").filter("_quality >= 0.5").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return overlap.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Live-looking credentials replaced by a mask."""
    return secrets.redacted_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, source, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source))
    return docs
