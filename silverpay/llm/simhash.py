"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from silverpay.llm import tasks
from silverpay.llm.components import connected_components
from silverpay.llm.gray_index import find_near_duplicate_edges
from silverpay.llm.survivors import TEXT_HASH, apply_dedup_decisions
from silverpay.operators.joins import lookup
from silverpay.storage.scratch import materialize

_SEED = 42

# Shingles processed per step, small enough that the per-bit counts fit in uint16.
_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        total = total + len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > total).tobytes(), signed=True)


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Label each row with the smallest ``doc_id`` in its connected component of near duplicates.

    Returns ``doc_id``, a hexadecimal ``fingerprint``, ``component_id`` and ``text_hash``. Null,
    empty and blank texts have fingerprint zero and are matched like any other. Rows that share an
    id form one node, with edges from all of their fingerprints. A row with a null id has no edges
    and a null component. Other columns are ignored, and empty input produces empty output.

    Texts are read once and shuffled only to repartition a small input. Each distinct fingerprint
    is indexed once.
    """

    def compute_fingerprints(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.rebatch_by_text_size(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            simhashes = pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield batch.drop_columns("text").append_column("fingerprint", simhashes)

    texts = tasks.repartition_if_small(tasks.select_id_and_text(documents)).selectExpr(
        "*", f"{TEXT_HASH} AS text_hash"
    )
    hashed = tasks.map_batches(
        texts, compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )
    hashed = materialize(hashed.withColumn("row", F.monotonically_increasing_id()))
    with_id = hashed.filter("doc_id IS NOT NULL")
    fingerprints = materialize(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )

    duplicates = lookup(with_id, fingerprints, "fingerprint", spread_by="row").filter(
        "doc_id > id"
    )
    edges = duplicates.selectExpr("doc_id AS node", "id AS root").distinct()
    roots = connected_components(
        edges.union(materialize(find_near_duplicate_edges(fingerprints, max_distance)))
    )
    joined = lookup(
        hashed, roots.withColumnRenamed("node", "doc_id"), "doc_id", spread_by="row"
    )
    return joined.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(root, doc_id) AS component_id",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    components = find_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return apply_dedup_decisions(
        documents, components.selectExpr("*", "doc_id <=> component_id AS kept")
    )
