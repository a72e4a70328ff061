"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return rows of ``documents`` with the input schema unchanged. See the
operators' docstrings for null and duplicate handling. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverpay.llm.exact_dedup import drop_exact_duplicates
from silverpay.llm.language import filter_by_language, train_language_model
from silverpay.llm.mixing import resample
from silverpay.llm.packing import pack_chunks
from silverpay.llm.queries import (
    SEQUENCE_TOKENS,
    chunk_corpus,
    read_table,
    fit_training_mixture,
)
from silverpay.llm.simhash import drop_near_duplicates
from silverpay.storage.scratch import materialize

# Minimum target size of the mixture, as a fraction of the deduplicated tokens. Without this floor,
# meeting the target share of a tiny source or rare domain would discard most of the corpus.
MIX_SIZE = 0.6


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the corpus's languages.

    Texts that are null or contain no letters are dropped. The model is trained on rows with a
    ``lang`` label; if there are none, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of documents with SimHash distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and text resembling low-quality or toxic examples in ``labels``.

    The mixture is as large as its targets allow without upsampling, which would undo deduplication.
    Documents without a source keep their share. Without labels, only the sources are rebalanced.
    """
    labels = read_table(spark, sf_dir, "labels")
    _, mixture = fit_training_mixture(
        docs, labels, size=MIX_SIZE, max_rate=1.0, grow=True
    )
    return resample(docs, mixture)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack each row's token ids into training sequences. Null text counts as empty."""
    return pack_chunks(chunk_corpus(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
