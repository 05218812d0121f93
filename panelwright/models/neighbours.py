"""Exact k-nearest-neighbour search over area profiles, without an all-pairs comparison.

A k-d tree fitted to a sample partitions the profiles into small leaf cells. An area's neighbours within
its own cell give an upper bound on the distance to its true neighbours, so only cells within that
radius are searched. The number of cells searched per area depends on the dimension, not on the number of areas.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.models.blocks import stack_vectors
from panelwright.storage.workspace import materialise

CELL_SIZE = 1024
SAMPLES_PER_CELL = 32
TRUNK_SAMPLE_SIZE = 1_000_000
DISTANCES_PER_BATCH = 2**18
# Maximum jitter added before cell assignment, so that identical profiles spread over many cells rather than one.
JITTER_SCALE = 1e-11
RADIUS_TOLERANCE = 1e-6

_BRANCHES_SCHEMA = (
    "cell long, axis array<long>, threshold array<double>, first_child array<long>"
)
_CELL_VISITS_SCHEMA = "ref_area string, profile array<double>, radius double, cell long"
_PEERS_SCHEMA = "ref_area string, peer_area string, distance double"


@dataclass(frozen=True)
class SplitTree:
    """A k-d tree as arrays indexed by node. Children are at ``first_child`` and the next index; leaf cells store 0."""

    axis: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, per_cell: float) -> SplitTree:
        """Split the sample at the midpoint of its widest axis until no cell holds more than ``per_cell`` points.

        Unlike median splits, midpoint splits keep outliers out of the many cells of a dense cluster.
        """
        nodes, queue = [], deque([sample])
        while queue:
            points = queue.popleft()
            if len(points) > per_cell:
                axis = np.ptp(points, axis=0).argmax()
                threshold = (points[:, axis].min() + points[:, axis].max()) / 2
                right_mask = points[:, axis] > threshold
                if right_mask.any():
                    nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
                    queue.extend([points[~right_mask], points[right_mask]])
                    continue
            nodes.append((0, 0.0, 0))
        return cls(*map(np.array, zip(*nodes)))

    def grafted(self, subtrees: dict[int, SplitTree]) -> SplitTree:
        """Return a copy of this tree with each of the given leaf cells replaced by its subtree."""
        fields = [[field] for field in astuple(self)]
        n_nodes = len(self.axis)
        for cell, subtree in subtrees.items():
            first_child = np.where(
                subtree.first_child > 0, subtree.first_child + n_nodes - 1, 0
            )
            for chunks, values in zip(
                fields, (subtree.axis, subtree.threshold, first_child)
            ):
                chunks[0][cell] = values[0]
                chunks.append(values[1:])
            n_nodes += len(first_child) - 1
        return SplitTree(*map(np.concatenate, fields))

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, cell) pairs where the cell contains the point or is closer than its radius."""
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        offsets = np.zeros(points.shape)
        matches = []
        while len(index):
            is_internal = self.first_child[node] > 0
            matches.append([index[~is_internal], node[~is_internal]])
            index = index[is_internal]
            node = node[is_internal]
            offsets = offsets[is_internal]

            split_offset = points[index, self.axis[node]] - self.threshold[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(index)), self.axis[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[index]
            near = self.first_child[node] + (split_offset > 0)
            far = self.first_child[node] + (split_offset <= 0)
            index = np.append(index, index[crosses_split])
            node = np.append(near, far[crosses_split])
            offsets = np.vstack([offsets, far_offsets[crosses_split]])
        index, cell = np.hstack(matches)
        return index, cell

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        index, cell = self.cells_within(points, np.zeros(len(points)))
        return cell[index.argsort()]


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, or of all if there are fewer."""
    k = min(k, len(candidates))
    squared_norms = (candidates**2).sum(axis=1)
    nearest = np.empty((len(queries), k), dtype=int)
    batch_size = math.ceil(DISTANCES_PER_BATCH / len(candidates))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        nearest[batch] = np.argpartition(
            squared_norms - 2 * queries[batch] @ candidates.T, k - 1
        )[:, :k]
    return nearest, np.linalg.norm(candidates[nearest] - queries[:, None, :], axis=2)


def _assign_cell(tree: SplitTree) -> Column:
    @F.arrow_udf("long")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(stack_vectors(points)))

    return find_cell("place").alias("cell")


def fit_tree(
    areas: DataFrame, cell_size: int, trunk_sample: int = TRUNK_SAMPLE_SIZE
) -> SplitTree:
    """Fit a k-d tree to the ``place`` vectors, with at most about ``cell_size`` areas per cell for any input size.

    The top levels are fitted to a sample of bounded size. If that sample is too sparse for the target cell
    size, each of the resulting cells is split further on an executor, using its share of a denser sample.
    """
    n_areas = areas.count()
    if n_areas <= cell_size:
        return SplitTree.fit(np.empty((0, 0)), cell_size)
    fraction = min(1.0, SAMPLES_PER_CELL / cell_size)
    per_cell = cell_size * fraction
    top_fraction = min(fraction, trunk_sample / n_areas)
    sample = areas.sample(top_fraction, seed=0).select("place").toArrow()
    top_tree = SplitTree.fit(stack_vectors(sample["place"]), per_cell)
    if top_fraction == fraction:
        return top_tree

    def fit_subtree(cell: pa.Table) -> pa.Table:
        subtree = SplitTree.fit(stack_vectors(cell["place"]), per_cell)
        return pa.table(
            {"cell": cell["cell"][:1]}
            | {name: [field] for name, field in vars(subtree).items()}
        )

    by_cell = (
        areas.sample(fraction, seed=1)
        .select("place", _assign_cell(top_tree))
        .groupBy("cell")
    )
    subtrees = by_cell.applyInArrow(fit_subtree, _BRANCHES_SCHEMA).toLocalIterator()
    return top_tree.grafted(
        {cell: SplitTree(*map(np.array, fields)) for cell, *fields in subtrees}
    )


def nearest_areas(
    profiles: DataFrame, n_peers: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each area's ``n_peers`` nearest other areas by Euclidean distance, or all others if there are fewer."""
    jitter = F.xxhash64("ref_area") / 2.0**63 * JITTER_SCALE
    areas = materialise(profiles.select("ref_area", "profile")).withColumn(
        "place", F.transform("profile", lambda percentile: percentile + jitter)
    )
    tree = fit_tree(areas, cell_size)
    # Each area also matches itself, so search for one extra neighbour.
    k = n_peers + 1

    def build_cell_queries(cell: pa.Table) -> pa.Table:
        points = stack_vectors(cell["profile"])
        own_cell = cell["cell"].to_numpy()
        _, distances = _find_k_nearest(points, points, k)
        radius = (
            distances.max(axis=1) if len(points) >= k else np.full(len(points), np.inf)
        )
        index, target_cell = tree.cells_within(points, radius)
        is_cross_cell = (target_cell != own_cell[index]) & (radius[index] > 0)
        queries = cell.drop_columns("cell").append_column("radius", pa.array(radius))
        cell_queries = pa.concat_tables([queries, queries.take(index[is_cross_cell])])
        return cell_queries.append_column(
            "cell", pa.array(np.append(own_cell, target_cell[is_cross_cell]))
        )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.empty(0, dtype=int)
        candidate_idx = np.empty(0, dtype=int)
        distance = np.empty(0)
        if queries.num_rows and candidates.num_rows:
            nearest, distances = _find_k_nearest(
                stack_vectors(queries["profile"]), stack_vectors(candidates["spot"]), k
            )
            query_idx, position = np.nonzero(
                distances <= queries["radius"].to_numpy()[:, None] + RADIUS_TOLERANCE
            )
            candidate_idx = nearest[query_idx, position]
            distance = distances[query_idx, position]
        pairs = [
            queries["ref_area"].take(query_idx),
            candidates["peer_area"].take(candidate_idx),
            distance,
        ]
        return pa.table(pairs, names=["ref_area", "peer_area", "distance"])

    area_cells = areas.select("ref_area", "profile", _assign_cell(tree))
    queries_by_cell = (
        area_cells.groupBy("cell")
        .applyInArrow(build_cell_queries, _CELL_VISITS_SCHEMA)
        .groupBy("cell")
    )
    matches = queries_by_cell.cogroup(
        area_cells.toDF("peer_area", "spot", "home").groupBy("home")
    ).applyInArrow(search_cell, _PEERS_SCHEMA)
    peer_no = F.row_number().over(
        Window.partitionBy("ref_area").orderBy("distance", "peer_area")
    )
    return (
        matches.filter(F.col("ref_area") != F.col("peer_area"))
        .withColumn("peer_no", peer_no)
        .filter(F.col("peer_no") <= n_peers)
        .select("ref_area", F.col("peer_no").cast("long"), "peer_area", "distance")
    )
