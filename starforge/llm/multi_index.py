"""Approximate cosine neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the centroid pair defines its cell.
A query probes cells in order of summed distance until it has enough candidates, which are then
reranked using their original vectors. The required search depth depends on the data, so it is
calibrated against brute-force search on a sample of the queries.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import vectors
from starforge.llm.arrays import concat_ranges, to_padded_matrix, find_run_starts
from starforge.llm.corpus import compute_shard_count, materialize_and_cleanup

TRAINING_ROWS = 1 << 15
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97
# Limit per codebook. Bounds the cell size table, which every task holds in memory, to 2 MB.
MAX_CENTROIDS = 512
_ROWS_PER_CELL = 16
_K_MEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each row's halves to the centroids, up to a constant per half."""
        first_half, second_half = np.array_split(
            _l2_normalize(matrix)[:, : self.width], 2, axis=1
        )
        return _distances(first_half, self.first), _distances(second_half, self.second)


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks, indexed `entries` (`vec_id`, `vector`, `cell`) and the entry count per cell."""

    codebooks: Codebooks
    entries: DataFrame
    sizes: np.ndarray


def build_index(df: DataFrame, fitting_rows: int = TRAINING_ROWS) -> MultiIndex:
    """Fit centroids on at most `fitting_rows` rows of `vec_id` and `vector`, and index all rows.

    Rows with a null id, or a vector that is null, zero or has a null or non-finite component, are
    dropped. Rows are deduplicated by id, and short vectors are zero-padded.
    """
    valid_df = materialize_and_cleanup(_filter_nonzero_vectors(df))
    entry_count, dim = vectors.get_count_and_dimension(valid_df)
    sample = _l2_normalize(
        to_padded_matrix(_sample(valid_df, fitting_rows)["vector"], dim)
    )
    num_centroids = int(
        np.clip(np.sqrt(entry_count / _ROWS_PER_CELL), 1, MAX_CENTROIDS)
    )
    halves = np.array_split(sample, 2, axis=1)
    codebooks = Codebooks(*(_k_means(half, num_centroids) for half in halves))

    @F.arrow_udf("long")
    def assign_cell(vector_array: pa.Array) -> pa.Array:
        first_dists, second_dists = codebooks.distances(
            to_padded_matrix(vector_array, dim)
        )
        return pa.array(
            first_dists.argmin(axis=1) * num_centroids + second_dists.argmin(axis=1)
        )

    entries = materialize_and_cleanup(
        valid_df.withColumn("cell", assign_cell("vector"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


def search_nearest(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    shard_rows: int = vectors.SHARD_ROWS,
    block_queries: int = vectors.BLOCK_QUERIES,
) -> DataFrame:
    """Return `k` approximate neighbours per query as `query_id`, `rank`, `vec_id`, cosine `score`.

    Ties are broken by the smaller id, and the entry with the query's own id is excluded. Queries
    are filtered by the same rules as entries. The search depth is calibrated to reach
    `target_recall` on a sample of the queries.
    """
    queries = materialize_and_cleanup(_filter_nonzero_vectors(queries))
    _, query_dim = vectors.get_count_and_dimension(queries)
    dim = max(index.codebooks.width, query_dim)
    depth = _calibrate_search_depth(
        index, _sample(queries, CALIBRATION_QUERIES), dim, k, target_recall
    )
    entry_count = int(index.sizes.sum())
    layout = _ShardLayout(
        index.sizes,
        max(
            1, -(-entry_count // compute_shard_count(queries, entry_count, shard_rows))
        ),
    )

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(layout.shard_of(cells.to_numpy(), salts.to_numpy()))

    def rerank(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _rerank(shard.sort_by("cell"), query_block, dim, k)

    # Replicate each shard once per block of queries routed to it, not per block of all queries.
    routed_queries = materialize_and_cleanup(
        _route_queries(queries, index.codebooks, layout, dim, depth)
    )
    num_blocks = F.ceil(F.count("*") / block_queries).cast("int").alias("blocks")
    blocks_per_shard = materialize_and_cleanup(
        routed_queries.groupBy("shard").agg(num_blocks)
    )
    entries = index.entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    )
    entries, routed_queries = (
        df.join(blocks_per_shard, "shard") for df in (entries, routed_queries)
    )
    hits = vectors.search_in_blocks(entries, routed_queries, rerank, "double")
    return vectors.top_k_per_query(hits, k)


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells in ascending order of a query's summed distance to their two centroids.

    The heap holds the next pair for each first-half centroid reached so far.
    """
    first_order = np.argsort(first_dists).tolist()
    second_order = np.argsort(second_dists).tolist()
    first_sorted = first_dists[first_order].tolist()
    second_sorted = second_dists[second_order].tolist()
    heap = [(first_sorted[0] + second_sorted[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield first_order[i] * len(second_order) + second_order[j]
        if j + 1 < len(second_order):
            heapq.heappush(heap, (first_sorted[i] + second_sorted[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first_order):
            heapq.heappush(heap, (first_sorted[i + 1] + second_sorted[0], i + 1, 0))


class _ShardLayout:
    """Range partitioning of cells into evenly sized shards, so a skewed cell spans several."""

    def __init__(self, cell_sizes: np.ndarray, shard_rows: int):
        self.sizes = cell_sizes
        self._starts = np.cumsum(cell_sizes) - cell_sizes
        self._shard_rows = shard_rows

    def shard_of(self, cells: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        return (self._starts[cells] + salts % self.sizes[cells]) // self._shard_rows

    def by_shard(self, cells: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Group the non-empty `cells` by shard, returning the shard ids and each shard's cells."""
        cells = np.sort(cells[self.sizes[cells] > 0])
        first_shards = self.shard_of(cells, 0)
        shard_counts = self.shard_of(cells, -1) - first_shards + 1
        shards = np.repeat(first_shards, shard_counts) + concat_ranges(shard_counts)
        starts = find_run_starts(shards)
        shard_cells = np.repeat(cells, shard_counts).astype(np.int32)
        return shards[starts], pa.ListArray.from_arrays(
            np.append(starts, len(shard_cells)), shard_cells
        )


def _route_queries(
    queries: DataFrame, codebooks: Codebooks, layout: _ShardLayout, dim: int, depth: int
) -> DataFrame:
    """Route each query to the shards of its nearest `cells`, until those cover `depth` entries."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = layout.sizes.tolist()
        for batch in batches:
            for row_idx, centroid_dists in enumerate(
                zip(*codebooks.distances(to_padded_matrix(batch["vector"], dim)))
            ):
                probed_cells, candidate_count = [], 0
                for cell in iter_cells_by_distance(*centroid_dists):
                    probed_cells.append(cell)
                    candidate_count += cell_sizes[cell]
                    if candidate_count >= depth:
                        break
                shards, cells = layout.by_shard(np.array(probed_cells))
                replicas = batch.take(np.full(len(shards), row_idx))
                yield replicas.append_column("shard", pa.array(shards)).append_column(
                    "cells", cells
                )

    schema = "vec_id long, vector array<double>, shard long, cells array<int>"
    repartitioned_df = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
    )
    return repartitioned_df.mapInArrow(route_batches, schema)


def _rerank(entries: pa.Table, queries: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top `k` by cosine similarity from the cells it probes in this shard."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    entry_vectors = _l2_normalize(to_padded_matrix(entries["vector"], dim))
    query_vectors = _l2_normalize(to_padded_matrix(queries["vector"], dim))
    query_ids, hits = queries["vec_id"].to_numpy(), []
    for query_id, query_vector, probed_cells in zip(
        query_ids, query_vectors, queries["cells"]
    ):
        starts, ends = (
            cells.searchsorted(probed_cells.values, side) for side in ("left", "right")
        )
        candidates = np.repeat(starts, ends - starts) + concat_ranges(ends - starts)
        candidates = candidates[ids[candidates] != query_id]
        scores = np.einsum("ij,j->i", entry_vectors[candidates], query_vector)
        hits += [
            (query_id, ids[candidates[i]], scores[i])
            for i in _top_k_indices(scores, ids[candidates], k)
        ]
    return _hits_to_table(hits)


def _calibrate_search_depth(
    index: MultiIndex, query_sample: pa.Table, dim: int, k: int, target_recall: float
) -> int:
    """Return the number of candidates per query needed to reach `target_recall` on the sample."""
    query_ids = query_sample["vec_id"].to_numpy()
    query_vectors = _l2_normalize(to_padded_matrix(query_sample["vector"], dim))

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, entry_vectors = batch["vec_id"].to_numpy(), _l2_normalize(
                to_padded_matrix(batch["vector"], dim)
            )
            hits, hit_idx = [], []
            for query_id, scores in zip(query_ids, query_vectors @ entry_vectors.T):
                top_idx = [
                    i for i in _top_k_indices(scores, ids, k + 1) if ids[i] != query_id
                ]
                hits += [(query_id, ids[i], scores[i]) for i in top_idx]
                hit_idx += top_idx
            cells = batch["cell"].take(np.array(hit_idx, np.int64))
            yield from _hits_to_table(hits).append_column("cell", cells).to_batches()

    schema = "query_id long, vec_id long, score double, cell long"
    ground_truth = vectors.top_k_per_query(
        index.entries.mapInArrow(search_brute_force, schema), k
    ).toArrow()
    hit_query_ids = ground_truth["query_id"].to_numpy()
    neighbour_cells = ground_truth["cell"].to_numpy()
    depths = []
    for query_id, first_dists, second_dists in zip(
        query_ids, *index.codebooks.distances(query_vectors)
    ):
        cell_dists = np.add.outer(first_dists, second_dists).ravel()
        neighbour_cell_dists = cell_dists[neighbour_cells[hit_query_ids == query_id]]
        depths += [
            index.sizes[cell_dists <= max_dist].sum()
            for max_dist in neighbour_cell_dists
        ]
    return max(k + 1, int(np.quantile(depths or [0], target_recall, method="higher")))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by the smaller id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _hits_to_table(hits: list[tuple]) -> pa.Table:
    hit_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(hits, hit_type))


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    df = df.select("vec_id", F.col("vector").cast("array<double>"))
    return vectors.filter_finite_vectors(
        df.filter(F.exists("vector", lambda x: x != 0))
    )


def _sample(df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the `sample_size` rows with the lowest id hashes.

    Only ids are sorted, so no task gathers more than `sample_size` vectors.
    """
    sampled_ids = (
        df.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size)
    )
    return df.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, in two steps to avoid overflow or underflow when squaring."""
    matrix = matrix / np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    if not points.size:
        return np.zeros((num_centroids, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).choice(
        points, num_centroids, replace=len(points) < num_centroids
    )
    batches = np.array_split(points, -(-len(points) // _ROWS_PER_BATCH))
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, num_centroids) for column in points.T]
        )
        centroids = np.where(cluster_sizes > 0, sums / cluster_sizes.clip(1), centroids)
    return centroids
