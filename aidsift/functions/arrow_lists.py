"""Conversions between Arrow list columns and flat arrays, for use inside executor tasks."""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def build_struct_lists(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build one list of structs per row from flat field arrays sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), structs
    )


def flags_to_names(flags: np.ndarray, names: Sequence[str]) -> pa.ListArray:
    """Return the names of the true columns for each row of a boolean matrix."""
    row_indices, col_indices = np.nonzero(flags)
    offsets = np.searchsorted(row_indices, np.arange(len(flags) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.array(names, pa.string()).take(col_indices)
    )


def sparse_vectors_to_coo(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: row indices, column indices and values."""
    col_indices, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return get_parent_indices(vectors), col_indices.astype(np.int64), values


def make_column_getter(
    vectors: pa.ListArray,
) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """Return a cached getter for the row indices and values of one sparse matrix column."""
    rows, cols, values = sparse_vectors_to_coo(vectors)
    order = np.argsort(
        cols.astype(np.min_scalar_type(cols.max(initial=0))), kind="stable"
    )
    rows, cols, values = rows[order], cols[order], values[order]

    @cache
    def get_column(col_index: int) -> tuple[np.ndarray, np.ndarray]:
        col_slice = slice(*cols.searchsorted((col_index, col_index + 1)))
        return rows[col_slice], values[col_slice]

    return get_column


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
