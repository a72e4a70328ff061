"""Store a tokenized corpus in compressed files that can be queried without decompression.

A store is a folder of shard files (see ``wavelet``) and a Parquet manifest with each shard's offset
in the token stream. The manifest is written last and lists only files from successful tasks, so
orphan files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.llm import files, tasks
from silverpay.llm.tokens import Vocabulary, as_binary
from silverpay.llm.wavelet import Shard, write_shard
from silverpay.operators.joins import broadcast_if_small
from silverpay.storage.folders import Folder
from silverpay.storage.scratch import materialize

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, start long, tokens long"

# Bin size in tokens. Binning turns the range join of positions to shards into an equi-join.
_SPAN_TOKENS = 1 << 20


class TokenStore:
    """A folder of token shards. Positions are offsets from the start of the first document."""

    def __init__(self, spark: SparkSession, path: str):
        self._url = Folder(spark, path).url()
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._url}/{_MANIFEST}"
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        path: str,
        *,
        shard_tokens: int = 1 << 22,
    ) -> TokenStore:
        """Tokenize documents and write them to a new or empty folder in ascending ``doc_id`` order.

        A shard is closed once it reaches ``shard_tokens``; documents are never split. A null or
        empty text is stored as just the end-of-document id. Every row is stored: null ids sort
        first, and ties are broken by text hash. Other columns are ignored, and empty input produces
        no shards.
        """
        folder = files.create_output_folder(documents.sparkSession, path)
        # The last key acts as a salt, spreading a heavily duplicated row across many tasks.
        sort_keys = ["doc_id", "text_hash", "origin"]
        keyed = tasks.select_id_and_text(documents).selectExpr(
            "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
        )
        ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        shards = tasks.map_batches(
            ordered.select("doc_id", "text"),
            partial(_write_range, folder.url(), vocabulary, shard_tokens),
            "file string, range int, before long, tokens long",
        )
        _with_global_offsets(materialize(shards)).write.parquet(folder.url(_MANIFEST))
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each stored document."""

        def read_documents(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.starts,
                "n_tokens": shard.lengths,
                "token_ids": as_binary(shard.tokens(), shard.lengths),
            }

        return self._per_shard(
            read_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def count(self, token: int) -> int:
        """Count the occurrences of a token in the store."""
        counts = self._per_shard(lambda shard, _: {"n": [shard.count(token)]}, "n long")
        return counts.agg(F.sum("n")).first()[0] or 0

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.positions(token)
            doc_idx = np.searchsorted(shard.starts, positions, side="right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": positions - shard.starts[doc_idx],
            }

        return self._per_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each ``position``, dropping null and out-of-range positions."""
        bins_sql = f"sequence(start DIV {_SPAN_TOKENS}, (start + tokens - 1) DIV {_SPAN_TOKENS})"
        shards = self.manifest.selectExpr("*", f"explode({bins_sql}) AS stretch")
        lookups = (
            positions.selectExpr(
                "bigint(position)", f"position DIV {_SPAN_TOKENS} AS stretch"
            )
            .join(broadcast_if_small(shards), "stretch")
            .filter("position >= start AND position < start + tokens")
            .select("file", "start", "position")
            .hint("rebalance", "file")
            .sortWithinPartitions("position")
        )
        return tasks.map_batches(
            lookups, partial(_lookup_tokens, self._url), "position long, token long"
        )

    def _per_shard(self, func: Callable[[Shard, int], dict], schema: str) -> DataFrame:
        """Apply ``func`` to every shard, a few per task, and return its columns as a DataFrame."""
        url = self._url
        num_cores = self.manifest.sparkSession.sparkContext.defaultParallelism

        def read_shards(batches: tasks.Batches) -> tasks.Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with files.open_file(
                    f"{url}/{entry['file']}", buffer_bytes=1 << 16
                ) as file:
                    yield pa.record_batch(func(Shard(file), entry["start"]))

        partitioned = self.manifest.repartition(
            max(num_cores, self.manifest.count() // 4)
        )
        return tasks.map_batches(partitioned, read_shards, schema)


def _write_range(
    url: str, vocabulary: Vocabulary, shard_tokens: int, batches: tasks.Batches
) -> tasks.Batches:
    """Write one sorted range partition as shards, yielding a metadata row for each shard."""
    range_id = TaskContext.get().partitionId()
    offset = 0
    for shard_idx, parts in enumerate(
        _split_into_shards(vocabulary, shard_tokens, batches)
    ):
        doc_ids, lengths, ids = zip(*parts)
        name = f"{range_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex}.wave"
        tokens = np.concatenate(ids)
        with files.created(f"{url}/{name}") as file:
            write_shard(
                file, pa.concat_arrays(doc_ids), np.concatenate(lengths), tokens
            )
        entry = {
            "file": name,
            "range": np.int32(range_id),
            "before": offset,
            "tokens": len(tokens),
        }
        yield pa.RecordBatch.from_pylist([entry])
        offset += len(tokens)


def _split_into_shards(
    vocabulary: Vocabulary, shard_tokens: int, batches: tasks.Batches
) -> Iterator[list]:
    """Tokenize batches and yield each shard's consecutive (doc ids, lengths, token ids) slices."""
    parts, remaining = [], shard_tokens
    for batch in tasks.rebatch_by_text_size(batches):
        doc_ids, (ids, lengths) = batch["doc_id"], vocabulary.encode(batch["text"])
        while len(lengths):
            num_docs = np.searchsorted(np.cumsum(lengths), remaining) + 1
            num_tokens = lengths[:num_docs].sum()
            parts.append((doc_ids[:num_docs], lengths[:num_docs], ids[:num_tokens]))
            doc_ids = doc_ids[num_docs:]
            lengths = lengths[num_docs:]
            ids = ids[num_tokens:]
            if (remaining := remaining - num_tokens) <= 0:
                yield parts
                parts, remaining = [], shard_tokens
    if parts:
        yield parts


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert per-range offsets to global ones. The unpartitioned window has one row per range."""
    totals = shards.groupBy("range").agg(F.sum("tokens").alias("total"))
    offsets = totals.selectExpr(
        "range", "sum(total) OVER (ORDER BY range) - total AS earlier"
    )
    return shards.join(offsets, "range").selectExpr(
        "file", "earlier + before AS start", "tokens"
    )


def _lookup_tokens(url: str, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for name in batch["file"].unique().to_pylist():
            lookups = batch.filter(pc.field("file") == name)
            local_positions = (
                lookups["position"].to_numpy() - lookups["start"].to_numpy()
            )
            with files.open_file(f"{url}/{name}", buffer_bytes=1 << 14) as file:
                tokens = Shard(file).access(local_positions)
            yield pa.record_batch({"position": lookups["position"], "token": tokens})
