"""Best-fit packing of documents into training sequences, with an optimality certificate.

Chunks are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound from dual-feasible functions certifies the partitions that are packed optimally. The
remaining partitions are paired up, and each pair repacks the chunks of its underfilled sequences.
Packing uses only chunk lengths; the other columns are shuffled once, at the end.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks
from silverpay.llm.tokens import Vocabulary, as_binary
from silverpay.storage.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long,"
    " partition int, partition_sequences long, partition_lower_bound long"
)
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_lower_bound",
)
_HAS_GAP = "partition_sequences > partition_lower_bound"

# The lower bound evaluates the Fekete-Schepers staircase functions with up to this many steps.
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents into chunks, splitting only those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``. The first chunk holds
    the remainder, so all others are full. Null or empty text produces one chunk containing the
    end-of-document token. Every row is a separate document, even if its id is null or duplicated.
    Other columns are dropped.
    """

    def chunk_batches(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.rebatch_by_text_size(batches):
            token_ids, doc_lengths = vocabulary.encode(batch["text"])
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_index = tasks.indices_within_runs(chunk_counts)
            end = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "token_ids": as_binary(token_ids, length),
                }
            )

    return tasks.map_batches(
        tasks.repartition_if_small(tasks.select_id_and_text(documents)),
        chunk_batches,
        _CHUNK_SCHEMA,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, *, partition_size: int = 32_768, rounds: int = 4
) -> DataFrame:
    """Pack chunks by ``length`` into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id``, the chunk's ``offset`` in that sequence (chunks are contiguous), its
    ``partition``, and that partition's optimality certificate: ``partition_sequences`` and
    ``partition_lower_bound``. Existing columns with these names are replaced. A chunk that is full,
    or whose length is null or outside 1 to ``capacity``, gets its own sequence and a null
    partition. Duplicate rows are all kept, chunks of equal length are packed in input order, and
    empty input produces empty output.

    ``partition_size`` is the average number of chunks per task, and ``rounds`` is the maximum
    number of repacking rounds. Repacking never increases the number of sequences.
    """
    payloads = chunks.drop(*_PLACEMENT_COLUMNS).select(F.struct("*").alias("piece"))
    with_ids = materialize(payloads.withColumn("item", F.monotonically_increasing_id()))
    is_packable = F.expr(f"(piece.length BETWEEN 1 AND {capacity - 1}) IS TRUE")
    packable = with_ids.filter(is_packable)
    standalone = with_ids.filter(~is_packable)
    items = packable.selectExpr("item", "CAST(piece.length AS bigint) AS length")
    packed_chunks = packable.join(
        _assign_sequences(items, capacity, partition_size, rounds), "item"
    ).unionByName(
        standalone.selectExpr("piece", "item AS sequence_id", "0L AS offset"),
        allowMissingColumns=True,
    )
    return packed_chunks.select("piece.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the tightest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            remaining = (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[remaining + length].pop()
            if not bins_by_free_space[remaining + length]:
                free_space_mask ^= 1 << (remaining + length)
        else:
            remaining = capacity - length
            best_bin = num_bins
            num_bins = num_bins + 1
        bins[item] = best_bin
        bins_by_free_space[remaining].append(best_bin)
        free_space_mask |= 1 << remaining
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function transforms sizes so that items that fit in one bin still do, which
    means the transformed total also gives a lower bound. This takes the best bound over the
    identity and the staircase functions, each applied after rounding sizes within a margin of zero
    down to zero and sizes within that margin of ``capacity`` up to ``capacity``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    large_item_counts = len(lengths) - np.append(0, np.cumsum(counts))[high]

    def compute_bound(transformed_sizes: np.ndarray) -> int:
        prefix_sums = np.append(0, np.cumsum(transformed_sizes * counts))
        return int(
            np.max(
                large_item_counts
                - (prefix_sums[low] - prefix_sums[high]) // transformed_sizes[capacity]
            )
        )

    def apply_staircase(steps: int) -> np.ndarray:
        step, remainder = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainder == 0, sizes * steps, step * capacity)

    return max(
        compute_bound(sizes),
        *(
            compute_bound(apply_staircase(steps))
            for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
        ),
    )


def _assign_sequences(
    items: DataFrame, capacity: int, partition_size: int, rounds: int
) -> DataFrame:
    """Pack every partition, then repack those with an optimality gap in pairs.

    Each round pairs partitions whose ids differ in one bit.
    """
    num_partitions = tasks.group_count(items.count(), partition_size)
    partitioned = items.selectExpr(
        "*", f"int(pmod(xxhash64(item), {num_partitions})) AS partition"
    )
    pack = partial(_pack_partition, capacity)
    repack = partial(_repack_partition_pair, capacity)
    placements = materialize(
        tasks.map_groups(
            partitioned, "partition", num_partitions, pack, _PLACEMENT_SCHEMA
        )
    )
    optimal_placements = []
    for bit in range(min(rounds, (num_partitions - 1).bit_length())):
        paired = placements.filter(_HAS_GAP).selectExpr(
            "*", f"partition & ~{1 << bit} AS pair"
        )
        if paired.isEmpty():
            break
        optimal_placements.append(placements.filter(f"NOT {_HAS_GAP}"))
        placements = materialize(
            tasks.map_groups(paired, "pair", num_partitions, repack, _PLACEMENT_SCHEMA)
        )
    return reduce(DataFrame.unionByName, optimal_placements, placements)


def _pack_partition(capacity: int, partition: pa.Table) -> pa.Table:
    items, lengths, partition_ids = _sorted_columns(
        partition, "item", "length", "partition"
    )
    return _build_placements(
        capacity,
        partition_ids[0],
        items,
        lengths,
        best_fit_decreasing(lengths, capacity),
    )


def _repack_partition_pair(capacity: int, pair: pa.Table) -> pa.Table:
    """Repack two partitions' underfilled sequences together, unless that needs more sequences.

    Each partition keeps roughly its original chunk count. The first receives the least-filled
    sequences, which concentrates free space where later rounds can use it.
    """
    items, lengths, partition_ids, sequence_ids = _sorted_columns(
        pair, "item", "length", "partition", "sequence_id"
    )
    bins = np.unique(sequence_ids, return_inverse=True)[1]
    underfilled = (np.bincount(bins, lengths) < capacity)[bins]
    new_bins = best_fit_decreasing(lengths[underfilled], capacity)
    if new_bins.max() < len(np.unique(bins[underfilled])):
        first_partition = partition_ids.min()
        second_partition = partition_ids.max()
        bins_by_load = np.argsort(
            np.bincount(new_bins, lengths[underfilled]), kind="stable"
        )
        chunk_quota = np.count_nonzero(partition_ids[underfilled] == first_partition)
        first_partition_bins = bins_by_load[
            np.cumsum(np.bincount(new_bins)[bins_by_load]) <= chunk_quota
        ]
        partition_ids[underfilled] = np.where(
            np.isin(new_bins, first_partition_bins), first_partition, second_partition
        )
        bins[underfilled] = len(bins) + new_bins
    partition_masks = {
        partition_id: partition_ids == partition_id
        for partition_id in np.unique(partition_ids)
    }
    return pa.concat_tables(
        _build_placements(
            capacity, partition_id, items[mask], lengths[mask], bins[mask]
        )
        for partition_id, mask in partition_masks.items()
    )


def _build_placements(
    capacity: int,
    partition: int,
    items: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
) -> pa.Table:
    """Build one partition's placement table. A sequence's id is the item id of its first chunk."""
    order = np.lexsort((items, -lengths, bins))
    items, lengths = items[order], lengths[order]
    _, bin_starts, counts = np.unique(
        bins[order], return_index=True, return_counts=True
    )
    first_in_bin = np.repeat(bin_starts, counts)
    token_offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[first_in_bin],
            "offset": token_offsets - token_offsets[first_in_bin],
            "partition": np.full(len(items), partition, np.int32),
            "partition_sequences": np.full(len(items), len(bin_starts)),
            "partition_lower_bound": np.full(
                len(items), bin_count_lower_bound(lengths, capacity)
            ),
        }
    )


def _sorted_columns(chunks: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns sorted by item id, so task retries produce the same packing."""
    chunks = chunks.sort_by("item")
    return [chunks[name].to_numpy().copy() for name in names]
