"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of all its n-grams. The filters are bit-sliced, with one bit per
filter in every cell, so three lookups give the bitmask of all languages that contain an n-gram. A
text's hits are counted per language and corrected for each filter's false positive rate, and the
language with the highest hit rate is predicted.

In a large corpus, quotations and label noise put nearly every n-gram into every language. Each
language therefore has a second filter for its typical n-grams: those that are frequent in it and
not much rarer than in any other language. A typical n-gram counts twice.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, desc, isnotnull

from tillhouse.llm.arrays import sizes_to_offsets, mix, owners, concat_ranges
from tillhouse.llm.batches import Columns, map_slices, map_texts, sanitize_text
from tillhouse.llm.model_files import load_or_train_model
from tillhouse.llm.tables import Corpus, held_out
from tillhouse.llm.words import sliding_uint64_view, split_normalized_words
from tillhouse.operators.placement import materialize

UNDETERMINED = "und"
TYPICAL_SHARE = 1e-5
MAX_FILTER_BYTES = 32 * 2**20

_NGRAM_BYTE_LENGTHS = (3, 5)
_BITS_PER_NGRAM = 12
_MIN_FILTER_BITS = 2**10
_N_HASH_FUNCTIONS = 3
_MIN_RATIO_TO_BEST_SHARE = 0.2
_MAX_BUFFERED_NGRAMS = 2**21


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, text indices) per n-gram length, with words delimited by single spaces."""
    words = split_normalized_words(texts, r"[\p{L}\p{M}]")
    word_lengths = words.ends - words.starts
    word_offsets = sizes_to_offsets(word_lengths + 1)
    padded = np.full(word_offsets[-1] + 1, ord(" "), np.uint8)
    padded[1:] = np.append(words.data, np.uint8(0))[
        concat_ranges(words.starts, word_lengths + 1)
    ]
    padded[word_offsets] = ord(" ")
    byte_windows = sliding_uint64_view(padded)
    text_offsets = word_offsets[words.bounds]
    for length in _NGRAM_BYTE_LENGTHS:
        counts = np.maximum(np.diff(text_offsets) + 2 - length, 0)
        ngrams = byte_windows[concat_ranges(text_offsets[:-1], counts)] & np.uint64(
            2 ** (8 * length) - 1
        )
        yield ngrams, owners(sizes_to_offsets(counts))


def _bloom_bit_positions(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    """Yield the cell indices of each probe, by double hashing. `n_cells` must be a power of two."""
    hashes = mix(ngrams).view(np.int64)
    step = hashes >> 32 | 1
    return (
        (hashes + probe * step) & (n_cells - 1) for probe in range(_N_HASH_FUNCTIONS)
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where bit b of `masks[s, cell]` belongs to filter 8s + b.

    Filter 2n holds all n-grams of language n, and filter 2n + 1 holds only its typical ones.
    Languages are sorted by amount of training text, descending.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], masks: np.ndarray) -> "LanguageFilters":
        n_set_bits = [
            np.count_nonzero(row & (1 << bit)) for row in masks for bit in range(8)
        ]
        fill_ratios = (
            np.array(n_set_bits[: 2 * len(languages)]).reshape(-1, 2) / masks.shape[1]
        )
        return cls(languages, masks, fill_ratios**_N_HASH_FUNCTIONS)

    def hit_rates(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of n-grams that match, indexed by text, language and filter."""
        n_texts = len(texts)
        hits = np.zeros((n_texts, len(self.masks), 8))
        totals = np.zeros(n_texts)
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        for ngrams, text_indices in _extract_ngrams(texts):
            totals += np.bincount(text_indices, minlength=n_texts)
            probes = list(_bloom_bit_positions(ngrams, self.masks.shape[1]))
            for slice_idx, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks[probe] for probe in probes])
                histogram = np.bincount(
                    256 * text_indices + hit_masks, minlength=256 * n_texts
                )
                hits[:, slice_idx] += (
                    histogram.reshape(n_texts, 256).astype(float) @ bits
                )
        hits_by_language = hits.reshape(n_texts, 4 * len(self.masks), 2)[
            :, : len(self.languages)
        ]
        return hits_by_language / np.maximum(totals, 1)[:, None, None]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Average the two hit rates of each text and language, corrected for false positives.

        A more saturated filter type is less discriminative, so it gets a lower weight.
        """
        fp_rates = self.false_positive_rates
        specificity = np.maximum(1 - fp_rates, np.finfo(float).eps)
        corrected_rates = np.clip(
            (self.hit_rates(texts) - fp_rates) / specificity, 0, 1
        )
        return np.average(
            corrected_rates, axis=2, weights=specificity.min(axis=0, initial=1)
        )

    def predict(self, texts: pa.Array) -> Columns:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack([self.shares(texts), np.zeros(len(texts))])
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(best_idx), scores[np.arange(len(texts)), best_idx]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count n-grams per language, pre-aggregating within the task as far as memory allows."""
    buffers, n_buffered = defaultdict(list), 0

    def flush() -> Iterator[Columns]:
        while buffers:
            language, chunks = buffers.popitem()
            ngrams, counts = map(np.concatenate, zip(*chunks))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.repeat(language, len(ngrams)), ngrams.view(np.int64), totals

    for batch in batches:
        for language in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                buffers[language.as_py()].append((unique_ngrams, counts))
                n_buffered += len(unique_ngrams)
        if n_buffered > _MAX_BUFFERED_NGRAMS:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _build_bloom_masks(entries_df: DataFrame, n_bytes: int, n_cells: int) -> np.ndarray:
    """Insert each `gram` into its `filter`, merging per-task bitmaps with a bitwise OR."""

    def build_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        masks = np.zeros(n_bytes * n_cells, np.uint8)
        for batch in batches:
            slice_indices, bits = np.divmod(batch["filter"].to_numpy(), 8)
            for cells in _bloom_bit_positions(batch["gram"].to_numpy(), n_cells):
                np.bitwise_or.at(
                    masks, slice_indices * n_cells + cells, (1 << bits).astype(np.uint8)
                )
        nonzero_indices = np.flatnonzero(masks.view(np.int64))
        yield nonzero_indices, masks.view(np.int64)[nonzero_indices]

    bitmaps_df = map_slices(entries_df, build_bitmap, "place int, bits bigint")
    merged = bitmaps_df.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    masks = np.zeros(n_bytes * n_cells, np.uint8)
    masks.view(np.int64)[merged["place"].to_numpy()] = merged["bits"].to_numpy()
    return masks.reshape(n_bytes, n_cells)


def learn_languages(
    documents: DataFrame,
    typical_share: float = TYPICAL_SHARE,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> LanguageFilters:
    """Build the filters from the `text` and `lang` of all documents whose `lang` is not null.

    Every n-gram is inserted. The filters are sized for the language with the most distinct n-grams,
    up to `max_filter_bytes` in total; beyond that, the false positive rate rises and is corrected
    for. A typical n-gram needs a relative frequency of at least `typical_share` in its language.
    """
    labelled_df = documents.filter(isnotnull("lang")).select("lang", sanitize_text())
    counts_df = map_slices(
        labelled_df, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts_df = materialize(
        counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    lang_stats = counts_df.groupBy("lang").agg(
        F.sum("n").alias("total"), count("*").alias("n_grams")
    )
    max_languages = 4 * (max_filter_bytes // _MIN_FILTER_BITS)
    lang_stats = (
        lang_stats.orderBy(desc("total"), "lang").limit(max_languages + 1).toArrow()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"max_filter_bytes leaves room for only {max_languages} languages"
        )
    n_bytes = max(-(-len(lang_stats) // 4), 1)
    target_bits = (
        _BITS_PER_NGRAM * max(lang_stats["n_grams"].to_pylist(), default=0)
        + _MIN_FILTER_BITS
    )
    n_cells = 2 ** (min(2 * target_bits, max_filter_bytes // n_bytes).bit_length() - 1)

    filter_lookup = lang_stats.append_column(
        "filter", pa.array(2 * np.arange(len(lang_stats)))
    )
    ngrams_df = counts_df.join(
        broadcast(documents.sparkSession.createDataFrame(filter_lookup)), "lang"
    )
    frequency = col("n") / col("total")
    max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
    frequent_df = ngrams_df.filter(frequency >= typical_share).withColumn(
        "best", max_frequency
    )
    typical_df = frequent_df.filter(frequency >= _MIN_RATIO_TO_BEST_SHARE * col("best"))
    entries_df = ngrams_df.select("gram", "filter").union(
        typical_df.select("gram", col("filter") + 1)
    )
    return LanguageFilters.of(
        lang_stats["lang"].to_pylist(), _build_bloom_masks(entries_df, n_bytes, n_cells)
    )


def predict_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    keep_cols: tuple[Column | str, ...] = ("doc_id",),
) -> DataFrame:
    """Predict each text's language, returning `keep_cols`, `lang_pred` and its hit rate as `score`.

    A text that is null or has no letters gets `und` with a score of 0, as does every text if no
    language was learned. Ties are broken by amount of training text (descending), then by name.

    Texts are never truncated. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns, including `lang`, are ignored.
    """
    return map_texts(
        documents, filters.predict, "lang_pred string, score double", keep_cols, 2**18
    )


def identify_languages(
    documents: Corpus,
    n_folds: int = 5,
    held_out_fold: int = 0,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on all folds except the held-out one, and predict the language of every document.

    The filters are saved to `model_folder`. If it already has filters, they are reused unchanged.
    """
    is_held_out = held_out(n_folds, held_out_fold)
    train = partial(learn_languages, documents.filter(~is_held_out))
    filters = load_or_train_model(
        documents.sparkSession, LanguageFilters, model_folder, train
    )
    return predict_languages(documents, filters, ("doc_id", is_held_out))
