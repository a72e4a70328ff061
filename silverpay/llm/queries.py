"""LLM data operators with production settings. Each query takes a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.llm import mixing
from silverpay.llm.exact_dedup import find_exact_duplicates
from silverpay.llm.language import identify_languages, train_language_model
from silverpay.llm.licenses import scan_licenses
from silverpay.llm.neighbours import nearest_neighbours
from silverpay.llm.packing import chunk_documents, pack_chunks
from silverpay.llm.simhash import find_near_duplicates
from silverpay.llm.token_store import TokenStore
from silverpay.llm.tokens import Vocabulary
from silverpay.storage.scratch import create_scratch_folder

SEQUENCE_TOKENS = 1024

# Target domain weights of the training mixture, and SQL that maps a ``labels`` row to its domain.
DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.06, "toxic": 0.04}
_DOMAIN = """CASE WHEN toxic = 1 THEN 'toxic'
                  WHEN quality = 0 THEN 'low_quality'
                  WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain"""

# A source's mixture weight is proportional to its token count raised to this power.
SOURCE_EXPONENT = 0.5

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the byte-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2
    )


def chunk_corpus(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token ids and checksums."""
    return _with_checksum(
        chunk_documents(documents, load_corpus_vocabulary(), SEQUENCE_TOKENS)
    )


def fit_training_mixture(
    documents: DataFrame,
    labels: DataFrame,
    *,
    size: float,
    max_rate: float,
    grow: bool = False,
) -> tuple[DataFrame, mixing.Mixture]:
    """Return document profiles and a mixture that favours clean text and rebalances sources."""
    model = mixing.train_domain_model(documents, labels.selectExpr("doc_id", _DOMAIN))
    profiles = mixing.profile_documents(documents, model, load_corpus_vocabulary())
    source_weights = mixing.tempered_source_weights(profiles, SOURCE_EXPONENT)
    targets = mixing.MixtureTargets(
        DOMAIN_WEIGHTS, source_weights, size, max_rate, grow
    )
    return profiles, mixing.fit_mixture(profiles, model, targets)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in packed sequences of at most 1,024 tokens."""
    chunks = chunk_corpus(read_table(spark, folder, "documents"))
    return pack_chunks(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def stored_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch token store and read them back."""
    documents = read_table(spark, folder, "documents")
    store = TokenStore.write(
        documents, load_corpus_vocabulary(), create_scratch_folder(spark).url()
    )
    return _with_checksum(store.documents()).drop("token_ids")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other embeddings for each one whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and the usage they permit."""
    return scan_licenses(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    documents = read_table(spark, folder, "documents")
    return find_exact_duplicates(documents, keep="largest").drop("text_hash")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate for a corpus-sized mixture."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    profiles, mixture = fit_training_mixture(documents, labels, size=1.0, max_rate=4.0)
    label_cols = {
        name: F.col("posteriors")[i] for i, name in enumerate(mixture.model.labels)
    }
    posteriors = {
        f"p_{name}": label_cols.get(name, F.lit(0.0)) for name in DOMAIN_WEIGHTS
    }
    return (
        mixing.document_rates(profiles, mixture)
        .withColumns(posteriors)
        .drop("posteriors")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% flagged ``held_out`` are excluded from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids"))
