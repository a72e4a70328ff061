"""Coarse quantization of a vector space into Voronoi cells, to prune nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverpay.llm import tasks

# Number of vectors sampled per cell to fit the centroids.
SAMPLE_PER_CELL = 64

_LLOYD_STEPS = 10

# Number of pairwise distances held in memory at once.
_DISTANCES_PER_STEP = 1 << 21


@dataclass(frozen=True, eq=False)
class VoronoiCells:
    """Cell ids and their centroids. A vector belongs to the cell of its nearest centroid."""

    numbers: np.ndarray
    centres: np.ndarray

    def __len__(self) -> int:
        return len(self.numbers)

    @classmethod
    def undivided(cls) -> VoronoiCells:
        """Return a single cell that covers the whole space."""
        return cls(np.zeros(1, np.int32), np.zeros((1, 1)))

    @classmethod
    def fit(cls, df: DataFrame, num_cells: int) -> VoronoiCells:
        """Fit up to ``num_cells`` cells with k-means, sampling ``SAMPLE_PER_CELL`` rows per cell.

        The centroids have the most common vector dimension in the sample.
        """
        if num_cells == 1:
            return cls.undivided()
        groups = group_by_dimension(
            sample_vectors(df, num_cells * SAMPLE_PER_CELL).toArrow()
        )
        sample = max((vectors for _, vectors in groups), key=len)
        centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
            :num_cells
        ]
        for _ in range(_LLOYD_STEPS):
            assignments = nearest_indices(centroids, sample, 1)[:, 0]
            sums = np.zeros_like(centroids)
            np.add.at(sums, assignments, sample)
            non_empty_cells, sizes = np.unique(assignments, return_counts=True)
            centroids = sums[non_empty_cells] / sizes[:, None]
        return cls(np.arange(len(centroids), dtype=np.int32), centroids)

    def route(self, df: DataFrame, probes: int) -> DataFrame:
        """Add a ``cells`` column with the ids of each row's ``probes`` nearest cells, nearest first.

        Vectors are truncated or zero-padded to the centroid dimension for routing only.
        """
        broadcast = df.sparkSession.sparkContext.broadcast(self)
        dim = self.centres.shape[1]

        def assign_cells(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                for group, vectors in group_by_dimension(pa.table(batch)):
                    padded = np.pad(
                        vectors, ((0, 0), (0, max(0, dim - vectors.shape[1])))
                    )
                    nearest = nearest_indices(
                        broadcast.value.centres, padded[:, :dim], probes
                    )
                    cell_ids = tasks.as_lists(broadcast.value.numbers[nearest])
                    yield from group.append_column("cells", cell_ids).to_batches()

        return tasks.map_batches(
            df, assign_cells, f"{df.schema.toDDL()}, cells array<int>"
        )


def sample_vectors(df: DataFrame, max_rows: int, *salts: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``vec_id``. Salts select a different sample."""
    return df.orderBy(F.xxhash64("vec_id", *map(F.lit, salts)), "embedding").limit(
        max_rows
    )


def group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """For each vector dimension, yield the rows sorted by id and their float64 vector matrix."""
    table = table.sort_by("vec_id")
    dims = pc.list_value_length(table["embedding"])
    for dim in dims.unique():
        group = table.filter(pc.equal(dims, dim))
        yield group, tasks.as_matrix(group["embedding"].combine_chunks()).astype(
            np.float64
        )


def nearest_indices(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Find the indices of each query's ``k`` nearest points by brute force, nearest first."""
    median = np.median(points, axis=0)
    points = points - median
    queries = queries - median
    sq_norms = np.square(points).sum(axis=1)
    batch_size = max(1, _DISTANCES_PER_STEP // len(points))
    indices = np.empty((len(queries), min(k, len(points))), np.int32)
    for start in range(0, len(queries), batch_size):
        distances = sq_norms - 2 * queries[start : start + batch_size] @ points.T
        indices[start : start + batch_size] = _top_k_indices(
            distances, indices.shape[1]
        )
    return indices


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values in order, without a full sort."""
    if k == 1:
        return values.argmin(axis=1, keepdims=True)
    indices = np.sort(values.argpartition(k - 1)[:, :k])
    order = np.take_along_axis(values, indices, axis=1).argsort(kind="stable")
    return np.take_along_axis(indices, order, axis=1)
