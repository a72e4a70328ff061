"""Merkle tree integrity audit for replicas of a WARC archive.

Each file in each replica is hashed into its own tree. Leaves correspond to records, internal nodes
cover fixed byte ranges, and the root covers the file. The structure depends only on offsets, so
trees built independently, even years apart, can be compared node by node. An audit compares the
roots and descends only into mismatched subtrees.
"""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverpay.llm import files, tasks
from silverpay.llm.warc import Record, iter_records, list_warc_files
from silverpay.operators.joins import broadcast_if_small
from silverpay.storage.scratch import materialize, create_scratch_folder

# Bytes covered by a node at each level above the leaves. The last is large enough for any file.
_RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26, 1 << 62)
ROOT_LEVEL = len(_RANGE_BYTES)

_NODE_SCHEMA = (
    "replica int, file string, level int, offset long, parent long, digest binary,"
    " length long, readable boolean, page_id long, url string"
)
_HASH_BYTES = 1 << 20

# SQL expression counting the ``copies`` of a node that have the same digest as ``copy``.
_VOTE_COUNT_EXPR = "size(filter(copies, other -> other.digest = copy.digest))"


class _MerkleNode(NamedTuple):
    level: int
    offset: int
    parent: int | None
    digest: bytes
    length: int
    readable: bool
    page_id: int | None = None
    url: str | None = None


def audit_replicas(spark: SparkSession, replica_paths: Sequence[str]) -> DataFrame:
    """Hash the archives in the given folders and report corruption; see ``locate_corruption``."""
    trees = write_merkle_trees(
        spark, replica_paths, create_scratch_folder(spark).url("trees")
    )
    return locate_corruption(trees, len(replica_paths))


def write_merkle_trees(
    spark: SparkSession, replica_paths: Sequence[str], path: str
) -> DataFrame:
    """Write every file's Merkle tree, partitioned by level, with replicas numbered from 0.

    This is the only pass over the archives. Each file is streamed by one task, and no archive
    content is shuffled.
    """

    def hash_files(entries: Iterator[dict]) -> Iterator[tuple]:
        for entry in entries:
            with files.open_file(entry["path"]) as file:
                yield from (
                    (entry["replica"], entry["file"], *node)
                    for node in _build_merkle_tree(file)
                )

    listings = (
        list_warc_files(spark, p).withColumn("replica", F.lit(i))
        for i, p in enumerate(replica_paths)
    )
    nodes = tasks.map_rows(reduce(DataFrame.union, listings), hash_files, _NODE_SCHEMA)
    nodes.write.partitionBy("level").parquet(path)
    return spark.read.schema(_NODE_SCHEMA).parquet(path)


def find_mismatched_nodes(trees: DataFrame, replica_count: int) -> Iterator[DataFrame]:
    """Yield the nodes that are missing, unreadable or different in any replica, level by level.

    Traverses from the roots to the leaves, comparing only the children of mismatched nodes.
    """
    mismatches = None
    for level in range(ROOT_LEVEL, -1, -1):
        nodes = trees.filter(F.col("level") == level)
        if mismatches is not None:
            parents = mismatches.selectExpr("file", "offset AS parent")
            nodes = nodes.join(
                broadcast_if_small(parents), ["file", "parent"], "left_semi"
            )
        copy = F.struct("replica", "digest", "length", "readable", "page_id", "url")
        all_match = (
            "forall(copies, copy -> copy.readable AND copy.digest = copies[0].digest)"
        )
        mismatches = materialize(
            nodes.groupBy("file", "offset")
            .agg(F.collect_list(copy).alias("copies"))
            .filter(f"size(copies) < {replica_count} OR NOT {all_match}")
        )
        yield mismatches


def locate_corruption(trees: DataFrame, replica_count: int) -> DataFrame:
    """Return one row for each faulty record in each replica.

    The reference version is the readable copy found in the most replicas; ties go to the lowest
    replica number. Returns ``replica``, ``file``, ``offset``, ``length``, ``fault``, the record's
    ``page_id`` and ``url``, and the replica to ``repair_from``, if any. A fault is ``unreadable``,
    ``altered``, ``missing``, or ``unexpected`` if most replicas have no record there. Intact
    records shifted by inserted or deleted bytes are marked ``displaced`` to distinguish them from
    actual corruption. Intact or empty archives produce no rows.
    """
    *_, leaves = find_mismatched_nodes(trees, replica_count)
    rank_key = f"copy -> struct({_VOTE_COUNT_EXPR}, NOT copy.moved, -copy.replica, copy AS copy)"
    consensus = (
        f"array_max(transform(filter(copies, copy -> copy.readable), {rank_key})).copy"
    )
    fault = """CASE WHEN NOT held.readable THEN 'unreadable'
                    WHEN held.digest <=> sound.digest THEN IF(held.moved, 'displaced', NULL)
                    WHEN held IS NULL THEN 'missing'
                    WHEN sound IS NULL THEN 'unexpected'
                    ELSE 'altered' END"""
    return (
        _align_replica_records(leaves)
        .selectExpr(
            "*", f"IF(2 * size(copies) >= {replica_count}, {consensus}, NULL) AS sound"
        )
        .selectExpr("*", f"explode(sequence(0, {replica_count - 1})) AS replica")
        .selectExpr(
            "*", "explode_outer(filter(copies, copy -> copy.replica = replica)) AS held"
        )
        .selectExpr(
            "replica",
            "file",
            "offset",
            "coalesce(sound, held).length AS length",
            f"{fault} AS fault",
            "coalesce(sound, held).page_id AS page_id",
            "coalesce(sound, held).url AS url",
            "sound.replica AS repair_from",
        )
        .filter("fault IS NOT NULL")
    )


def _align_replica_records(leaves: DataFrame) -> DataFrame:
    """Group identical copies of a record under their most common offset across replicas.

    Duplicate records within a file are matched across replicas in order of occurrence.
    """
    occurrence = "row_number() OVER (PARTITION BY file, digest, copy.replica ORDER BY offset) AS nth"
    consensus_offset = "min_by(offset, struct(-votes, copy.replica)) OVER (PARTITION BY file, digest, nth)"
    flagged_copy = F.col("copy").withField("moved", F.expr("offset <> home"))
    return (
        leaves.selectExpr("*", "explode(copies) AS copy")
        .selectExpr(
            "file", "offset", "copy", "copy.digest", f"{_VOTE_COUNT_EXPR} AS votes"
        )
        .repartition("file", "digest")
        .selectExpr("*", occurrence)
        .selectExpr("*", f"IF(copy.readable, {consensus_offset}, offset) AS home")
        .groupBy("file", "home")
        .agg(F.collect_list(flagged_copy).alias("copies"))
        .withColumnRenamed("home", "offset")
    )


def _build_merkle_tree(file: BinaryIO) -> Iterator[_MerkleNode]:
    """Yield all nodes for one file. Leaves are streamed; only internal nodes stay in memory."""
    nodes = (
        _build_leaf_node(file, record)
        for record in iter_records(file, with_blocks=False)
    )
    for level, span in enumerate(_RANGE_BYTES, start=1):
        hashers, unreadable_offsets = defaultdict(hashlib.sha256), set()
        for node in nodes:
            parent = node.offset - node.offset % span
            hashers[parent].update(struct.pack("<Bq", level, node.offset) + node.digest)
            if not node.readable:
                unreadable_offsets.add(parent)
            yield node._replace(parent=parent)
        nodes = [
            _MerkleNode(
                level,
                start,
                None,
                hasher.digest(),
                span,
                start not in unreadable_offsets,
            )
            for start, hasher in hashers.items()
        ]
    yield from nodes


def _build_leaf_node(file: BinaryIO, record: Record) -> _MerkleNode:
    """Hash a record's raw stored bytes, to detect even changes that gzip tolerates."""
    hasher = hashlib.sha256(b"\0")
    file.seek(record.offset)
    for bytes_read in range(0, record.length, _HASH_BYTES):
        hasher.update(file.read(min(_HASH_BYTES, record.length - bytes_read)))
    metadata = record.length, record.headers is not None, record.page_id, record.url
    return _MerkleNode(0, record.offset, None, hasher.digest(), *metadata)
