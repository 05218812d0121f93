"""Convert a block's Arrow table to NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pivot_by_area(block: pa.Table, pivot_col: str) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ``pivot_col`` values and an area-by-value matrix of ``obs_value``, NaN where missing."""
    pivot_values = pc.unique(block[pivot_col]).sort()
    areas = pc.unique(block["ref_area"])
    matrix = np.full((len(areas), len(pivot_values)), np.nan)
    row_idx = pc.index_in(block["ref_area"], areas)
    col_idx = pc.index_in(block[pivot_col], pivot_values)
    matrix[row_idx.to_numpy(), col_idx.to_numpy()] = block["obs_value"].to_numpy()
    return pivot_values, matrix


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty column of equal-length arrays into a matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
