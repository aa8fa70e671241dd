"""Document fingerprints from which the diff between two versions can be recovered.

A fingerprint is a fixed-size invertible Bloom lookup table (see `bloom_tables`) of a text's
paragraph digests. Subtracting two fingerprints and decoding (peeling) the result gives exactly the
digests of the paragraphs that differ, as long as they are fewer than about two thirds of the cells.

A paragraph is a non-empty line after trimming whitespace. Its digest is its Spark `xxhash64` plus
the number of its prior occurrences in the same text. Paragraph order does not matter.
Texts stay in the JVM, and no shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    base64,
    btrim,
    col,
    isnotnull,
    lit,
    replace,
    split,
    transform,
    unbase64,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm import bloom_tables
from tillhouse.llm.arrays import (
    sizes_to_offsets,
    from_binaries,
    from_lists,
    count_prior_occurrences,
    owners,
    concat_ranges,
    to_binaries,
    to_lists,
)
from tillhouse.llm.batches import Columns, map_slices, sanitize_text
from tillhouse.llm.tables import Corpus
from tillhouse.sources.formats import AnyTable

N_CELLS = 24

_CHANGES_SCHEMA = "removed array<bigint>, added array<bigint>, likeness double"


def paragraph_digests(col_name: str) -> Column:
    """Return the `xxhash64` of each paragraph in a text column."""
    lines = transform(
        split(sanitize_text(col_name), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return transform(array_remove(lines, ""), lambda line: xxhash64(line))


def _layout(n_cells: int) -> np.dtype:
    return np.dtype(
        [("n_paragraphs", "<u4"), ("cells", bloom_tables.CELL_DTYPE, (n_cells,))]
    )


class _ParagraphDigests:
    """Paragraph digests for a batch of texts."""

    def __init__(self, digests: pa.ListArray):
        hashes, self.bounds = from_lists(digests)
        self.keys = hashes.view(np.uint64) + count_prior_occurrences(
            hashes.view(np.uint64), self.bounds
        )
        self.sizes = np.diff(self.bounds)

    def tables(self, indices: np.ndarray, n_cells: int) -> np.ndarray:
        keys = self.keys[concat_ranges(self.bounds[indices], self.sizes[indices])]
        return bloom_tables.build(
            owners(sizes_to_offsets(self.sizes[indices])), keys, len(indices), n_cells
        )

    def fingerprints(self, n_cells: int) -> pa.Array:
        packed = np.empty(len(self.sizes), _layout(n_cells))
        packed["n_paragraphs"] = self.sizes
        packed["cells"] = self.tables(np.arange(len(packed)), n_cells)
        return to_binaries(
            packed.view(np.uint8), packed.itemsize * np.arange(len(packed) + 1)
        )


def _summarize_changes(
    rows: np.ndarray, keys: np.ndarray, signs: np.ndarray, n_old: np.ndarray
) -> Columns:
    """Return the removed digests, added digests and Jaccard similarity of each version pair."""
    order = np.lexsort((keys.view(np.int64), rows))
    rows, digests, is_removed = (
        rows[order],
        keys.view(np.int64)[order],
        signs[order] > 0,
    )
    n_removed, n_added = (
        np.bincount(rows[mask], None, len(n_old)) for mask in (is_removed, ~is_removed)
    )
    return [
        to_lists(digests[is_removed], sizes_to_offsets(n_removed)),
        to_lists(digests[~is_removed], sizes_to_offsets(n_added)),
        pa.array(1 - (n_removed + n_added) / np.maximum(n_old + n_added, 1)),
    ]


def _reconcile_versions(
    old: _ParagraphDigests, new: _ParagraphDigests, n_cells: int
) -> Columns:
    """Return each pair's diff and table size, retrying failed decodes with twice as many cells."""
    pending, cells_used, diffs = (
        np.arange(len(old.sizes)),
        np.zeros(len(old.sizes), int),
        [],
    )
    while len(pending):
        tables = bloom_tables.subtract(
            old.tables(pending, n_cells), new.tables(pending, n_cells)
        )
        rows, keys, signs = bloom_tables.peel(tables)
        is_decoded = bloom_tables.is_empty(tables)
        diffs.append(
            [values[is_decoded[rows]] for values in (pending[rows], keys, signs)]
        )
        cells_used[pending] = n_cells
        pending, n_cells = pending[~is_decoded], 2 * n_cells
    return [
        *_summarize_changes(*map(np.concatenate, zip(*diffs)), old.sizes),
        cells_used,
    ]


def _encode_base64(col_name: str) -> Column:
    return replace(base64(col_name), lit("\r\n"))


def compare_versions(
    documents: DataFrame,
    version_cols: Sequence[str],
    keep_cols: Sequence[Column | str] = ("doc_id",),
    n_cells: int = N_CELLS,
) -> DataFrame:
    """Fingerprint `text` and each column in `version_cols`, and diff each version against `text`.

    Returns `keep_cols`, `fingerprint`, and for each version v: `v_fingerprint`, the sorted digests
    `v_removed` and `v_added`, `v_likeness` (Jaccard similarity of the paragraphs) and `v_cells`,
    the table size at which decoding succeeded. A null text has no paragraphs, and two texts
    without paragraphs have a similarity of 1.

    The comparison is exact for texts of any length. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    text_cols = ["text", *version_cols]
    n_keep_cols = len(keep_cols)
    digests_df = documents.select(
        *keep_cols, *(paragraph_digests(name).alias(name) for name in text_cols)
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            old, *new_versions = map(_ParagraphDigests, batch.columns[n_keep_cols:])
            columns = [*batch.columns[:n_keep_cols], old.fingerprints(n_cells)]
            for new in new_versions:
                columns += [
                    new.fingerprints(n_cells),
                    *_reconcile_versions(old, new, n_cells),
                ]
            yield columns

    schema = StructType(digests_df.schema.fields[:n_keep_cols]).add(
        "fingerprint", "binary"
    )
    for name in version_cols:
        for field in StructType.fromDDL(
            f"fingerprint binary, {_CHANGES_SCHEMA}, cells bigint"
        ):
            schema.add(f"{name}_{field.name}", field.dataType)
    binary_cols = ["fingerprint", *(f"{name}_fingerprint" for name in version_cols)]
    return map_slices(digests_df, compare_batches, schema).withColumns(
        {name: _encode_base64(name) for name in binary_cols}
    )


def fingerprint_documents(documents: Corpus, n_cells: int = N_CELLS) -> DataFrame:
    """Compute each document's base64 `fingerprint`. Equal texts have equal fingerprints."""
    return compare_versions(documents, [], n_cells=n_cells)


def compare_fingerprints(pairs: AnyTable, n_cells: int = N_CELLS) -> DataFrame:
    """Diff the stored fingerprints `old` and `new` without reading the texts.

    Returns doc_id, `removed`, `added` and `likeness`. The last three are null if either fingerprint
    is null or the diff is too large to decode; use `compare_versions` for those documents.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            old, new = (
                from_binaries(batch[name], _layout(n_cells))[0]
                for name in ("old", "new")
            )
            if not len(old) == len(new) == len(batch):
                raise ValueError(f"the fingerprints do not have {n_cells} cells")
            tables = bloom_tables.subtract(old["cells"], new["cells"])
            changes = _summarize_changes(
                *bloom_tables.peel(tables), old["n_paragraphs"]
            )
            decoded_indices = pa.array(
                np.arange(len(batch)), mask=~bloom_tables.is_empty(tables)
            )
            yield batch["doc_id"], *(column.take(decoded_indices) for column in changes)

    doc_id = col("doc_id").cast("bigint")
    both_not_null = isnotnull("old") & isnotnull("new")
    binary_df = pairs.select(
        doc_id, *(unbase64(name).alias(name) for name in ("old", "new"))
    )
    changes_df = map_slices(
        binary_df.filter(both_not_null),
        compare_batches,
        f"doc_id bigint, {_CHANGES_SCHEMA}",
    )
    return changes_df.unionByName(
        pairs.filter(~both_not_null).select(doc_id), allowMissingColumns=True
    )
