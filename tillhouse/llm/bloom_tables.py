"""Batched invertible Bloom lookup tables (Eppstein et al., SIGCOMM 2011).

Each table is one row of a 2D array of cells and is split into three subtables. A key is hashed to
one cell in each subtable. Subtracting one table from another cancels their common keys. A key can
be recovered from a pure cell (one holding a single key), and removing it may make other cells pure.
"""

import numpy as np

from tillhouse.llm.arrays import mix

# Counts can overflow, so the checksum is what identifies a pure cell.
CELL_DTYPE = np.dtype([("count", "i1"), ("keys", "<u8"), ("checks", "<u4")])
CELLS_PER_KEY = 3


def _compute_checksums(keys: np.ndarray) -> np.ndarray:
    return mix(keys).astype(np.uint32)


def _update_cells(
    tables: np.ndarray, table_indices: np.ndarray, keys: np.ndarray, signs
) -> None:
    width = tables.shape[1] // CELLS_PER_KEY
    for subtable in range(CELLS_PER_KEY):
        # Salt the hash with the table size, so that colliding keys can separate in a larger table.
        buckets = mix(keys ^ np.uint64(CELLS_PER_KEY * width + subtable)) % np.uint64(
            width
        )
        cell_indices = table_indices, subtable * width + buckets.astype(np.int64)
        np.add.at(tables["count"], cell_indices, signs)
        np.bitwise_xor.at(tables["keys"], cell_indices, keys)
        np.bitwise_xor.at(tables["checks"], cell_indices, _compute_checksums(keys))


def build(
    table_indices: np.ndarray, keys: np.ndarray, n_tables: int, n_cells: int
) -> np.ndarray:
    """Build tables, inserting each key into its given table. Keys must be unique within a table."""
    if n_cells < CELLS_PER_KEY:
        raise ValueError(f"a table needs at least {CELLS_PER_KEY} cells")
    tables = np.zeros((n_tables, n_cells), CELL_DTYPE)
    _update_cells(tables, table_indices, keys, np.int8(1))
    return tables


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left.copy()
    difference["count"] -= right["count"]
    difference["keys"] ^= right["keys"]
    difference["checks"] ^= right["checks"]
    return difference


def peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remove all recoverable keys in place. Return table indices, keys and signs (1 left, -1 right)."""
    peeled = []
    active = np.arange(len(tables))
    for _ in range(tables.shape[1]):
        cells = tables[active]
        is_pure = (np.abs(cells["count"]) == 1) & (
            cells["checks"] == _compute_checksums(cells["keys"])
        )
        rows = active[np.nonzero(is_pure)[0]]
        pure_cells = cells[is_pure]
        _, unique_idx = np.unique(pure_cells["keys"] + mix(rows), return_index=True)
        rows = rows[unique_idx]
        keys = pure_cells["keys"][unique_idx]
        signs = pure_cells["count"][unique_idx]
        peeled.append((rows, keys, signs))
        if not len(rows):
            break
        _update_cells(tables, rows, keys, -signs)
        active = np.unique(rows)
    return tuple(map(np.concatenate, zip(*peeled)))


def is_empty(tables: np.ndarray) -> np.ndarray:
    """Return a mask of the tables that are empty, i.e. fully decoded after peeling."""
    return ~tables.view(np.uint8).any(axis=1)
