"""Find pairs of 64-bit fingerprints within a Hamming radius, using a pivot distance table.

A fingerprint's coordinates are its Hamming distances to 64 pivots. By the triangle inequality,
a pair can be pruned if any coordinate differs by more than the radius. Only the remaining
candidate pairs are compared bit by bit.

The table also provides blocking keys, which avoids an all-pairs comparison. The bits are split into
radius + 2 blocks, and each block has pivots that differ from the zero pivot only in that block.
After subtracting the zero pivot's coordinate, their coordinates depend on that block alone. Two
fingerprints within the radius agree on at least two blocks, so they share the cell keyed by those
blocks' coordinates.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import rebatch_by_group
from starforge.operators.joins import prepare_skew_join

PIVOTS = 64
TILE_ROWS = 1024
_PIVOTS_PER_BLOCK = 48


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges spanning the connected components of distinct `fingerprint`s within `radius`.

    Each task emits a spanning forest instead of all its pairs, so its edges never outnumber its
    rows. A cell with more than `tile_rows` rows is split into tiles, and each pair of tiles is
    compared in a separate group.
    """
    if not 0 <= radius <= _PIVOTS_PER_BLOCK - 2:
        raise ValueError(f"The radius must be from 0 to {_PIVOTS_PER_BLOCK - 2} bits")
    pivots, pivots_by_block = _choose_pivots(radius + 2)
    block_hashes = [
        F.xxhash64(
            *(_hamming_distance(pivot) - _hamming_distance(0) for pivot in block_pivots)
        )
        for block_pivots in pivots_by_block
    ]
    cells = F.array(
        *(
            F.xxhash64(F.lit(a), F.lit(b), F.col("places")[a], F.col("places")[b])
            for a, b in combinations(range(len(block_hashes)), 2)
        )
    )
    cell_members = fingerprints.select(
        "fingerprint", F.array(*block_hashes).alias("places")
    )
    cell_members = cell_members.select("fingerprint", F.explode(cells).alias("cell"))
    candidate_cells = cell_members.groupBy("cell").count().filter("count > 1")

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "group"):
            batch_fingerprints = batch["fingerprint"].to_numpy()
            roots = _find_component_roots(
                len(batch_fingerprints), *_find_pairs_within_radius(batch, radius)
            )
            has_edge = batch_fingerprints != batch_fingerprints[roots]
            yield pa.record_batch(
                {
                    "one": batch_fingerprints[has_edge],
                    "other": batch_fingerprints[roots[has_edge]],
                }
            )

    num_tiles = F.ceil(F.col("count") / tile_rows)
    group_key = F.xxhash64(
        "cell", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return (
        cell_members.join(prepare_skew_join(candidate_cells, ["cell"]), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select("fingerprint", "tile", "partner", group_key.alias("group"))
        .repartition("group")
        .sortWithinPartitions("group", _hamming_distance(pivots[0]))
        .withColumn(
            "coordinates",
            F.array(*map(_hamming_distance, pivots)).cast("array<tinyint>"),
        )
        .mapInArrow(build_spanning_forest, "one long, other long")
        .distinct()
    )


def _choose_pivots(num_blocks: int) -> tuple[list[int], list[list[int]]]:
    """Return all pivots (zero pivot first) and the pivots assigned to each block of bits."""
    pivots = np.random.default_rng(0).integers(-(2**63), 2**63, PIVOTS)
    pivots[0] = 0
    pivots_by_block = np.array_split(pivots[1 : _PIVOTS_PER_BLOCK + 1], num_blocks)
    for block_pivots, bits in zip(
        pivots_by_block, np.array_split(np.arange(64), num_blocks)
    ):
        block_pivots &= np.bitwise_or.reduce(1 << bits)
    return pivots.tolist(), [block_pivots.tolist() for block_pivots in pivots_by_block]


def _hamming_distance(pivot: int) -> Column:
    return F.expr(f"bit_count(fingerprint ^ {pivot}L)")


def _find_pairs_within_radius(
    batch: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs within `radius` in each group.

    Groups must be sorted by their first coordinate. Each row is compared with the rows at offsets
    1, 2, ... until the difference in the first coordinate alone exceeds the radius.
    """
    group, tile, partner = (
        batch[name].to_numpy() for name in ("group", "tile", "partner")
    )
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    pivot_dists = batch["coordinates"].flatten().to_numpy().reshape(-1, PIVOTS)
    active = np.arange(len(fingerprints))
    offset = 0
    pairs = []
    while len(active):
        offset += 1
        active = active[active + offset < len(fingerprints)]
        in_window = pivot_dists[active + offset, 0] - pivot_dists[active, 0] <= radius
        active = active[in_window & (group[active] == group[active + offset])]
        left_idx = active[partner[active] == tile[active + offset]]
        left_idx = left_idx[
            np.abs(pivot_dists[left_idx] - pivot_dists[left_idx + offset]).max(axis=1)
            <= radius
        ]
        left_idx = left_idx[
            np.bitwise_count(fingerprints[left_idx] ^ fingerprints[left_idx + offset])
            <= radius
        ]
        pairs.append(np.stack([left_idx, left_idx + offset]))
    return tuple(np.concatenate(pairs, axis=1))


def _find_component_roots(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
