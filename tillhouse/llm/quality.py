"""Grade document quality using ordinal regression (see `ordinal`) on hashed text features.

The features are words, word prefixes, character shape bigrams and a repetition level. The model is
trained on a bounded sample of the rated documents, then applied to the full text of every document
in a single scan with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    from_binaries,
    mix,
    owners,
    to_binaries,
)
from tillhouse.llm.batches import Columns, map_texts, make_text_udf
from tillhouse.llm.model_files import load_or_train_model
from tillhouse.llm.ordinal import (
    SparseRows,
    split_by_part,
    fit_calibrated,
    fit_cumulative_link,
    sigmoid,
)
from tillhouse.llm.tables import Corpus, Labels
from tillhouse.llm.words import (
    sliding_uint64_view,
    split_normalized_words,
    build_shingles,
)
from tillhouse.operators.placement import materialize

JUNK, TOXIC, GOOD = 0, 1, 2
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_FEATURES = 16_000_000

_FEATURE_BITS = 20
_PREFIX_BYTE_LENGTHS = (4, 6)
_REPETITION_LEVELS = 10
_ROWS_PER_PART = 128
_N_FOLDS = 4
_PRIOR_STD_PER_LOG_RATIO = 20
_STANDARD_ERRORS = 1.5

# Maps lowercase and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Convert binary quality and toxicity labels to an ordinal `grade`: junk < toxic < good.

    The grade is null when missing labels leave it undetermined.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(toxic == 1, TOXIC)
    return labels.select(
        "doc_id", grade.when((quality == 1) & (toxic == 0), GOOD).alias("grade")
    )


def _count_features(
    rows: np.ndarray, keys: np.ndarray, feature_type: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash features of one type and return the unique (row, column) entries and their counts."""
    columns = mix(keys + np.uint64(feature_type << 56)) >> (64 - _FEATURE_BITS)
    return np.unique(rows << _FEATURE_BITS | columns.view(np.int64), return_counts=True)


def _extract_shape_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of all character shape bigrams except "aa"."""
    data, offsets = from_binaries(texts)
    shapes = np.frombuffer(data.tobytes().translate(_CHAR_SHAPE_TABLE), np.uint8)
    is_non_lowercase = shapes != ord("a")
    is_bigram_start = np.append(is_non_lowercase[:-1] | is_non_lowercase[1:], False)
    is_bigram_start[offsets - 1] = False
    starts = np.flatnonzero(is_bigram_start)
    bigrams = shapes[starts].astype(np.uint64) << 8 | shapes[starts + 1]
    return owners(np.searchsorted(starts, offsets)), bigrams


def _compute_repetition_levels(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of repeated word trigrams in each text, binned into discrete levels."""
    trigrams, _, offsets = build_shingles(hashes, offsets, 3)
    entries = np.sort(owners(offsets) << 40 | (trigrams >> 24).view(np.int64))
    repeats = np.bincount(
        entries[1:][entries[1:] == entries[:-1]] >> 40, None, len(offsets) - 1
    )
    return (_REPETITION_LEVELS * repeats // np.maximum(np.diff(offsets), 1)).astype(
        np.uint64
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features, weighted as sqrt(count / word count) to normalize for length."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    rows = owners(words.bounds)
    word_lengths = words.ends - words.starts
    prefixes = sliding_uint64_view(words.data)[words.starts]
    feature_groups = [(rows, hashes), _extract_shape_bigrams(texts)]
    for length in _PREFIX_BYTE_LENGTHS:
        long_words = np.flatnonzero(word_lengths > length)
        feature_groups.append(
            (rows[long_words], prefixes[long_words] & np.uint64(2 ** (8 * length) - 1))
        )
    feature_counts = [
        _count_features(*group, feature_type)
        for feature_type, group in enumerate(feature_groups)
    ]

    n_words = np.maximum(np.diff(words.bounds), 1)
    repetition_entries, _ = _count_features(
        np.arange(len(texts)),
        _compute_repetition_levels(hashes, words.bounds),
        len(feature_groups),
    )
    entries, counts = map(
        np.concatenate, zip(*feature_counts, (repetition_entries, n_words))
    )
    order = np.argsort(entries >> _FEATURE_BITS, kind="stable")
    rows = entries[order] >> _FEATURE_BITS
    columns = entries[order] & (2**_FEATURE_BITS - 1)
    values = np.sqrt(counts[order] / n_words[rows], dtype=np.float32)
    return SparseRows(
        columns.astype(np.int32), values, sizes_to_offsets(np.bincount(rows))
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model of document quality.

    `grades` holds the grades seen in training in ascending order, and `thresholds` holds one value
    between each adjacent pair.
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array, min_grade: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and the probability that its grade >= `min_grade`."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = sigmoid(
            extract_text_features(texts).times(self.weights)[:, None] - cutpoints
        )
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def _serialize_features(texts: pa.Array) -> Columns:
    rows = extract_text_features(texts)
    return to_binaries(rows.columns, rows.bounds), to_binaries(rows.values, rows.bounds)


def _sample_training_examples(
    documents: DataFrame, ratings: DataFrame, max_examples: int, max_features: int
) -> pa.Table:
    """Sample by doc_id hash and collect the examples' grades and features, sorted by fold."""
    ratings = ratings.select(
        "doc_id", "grade", xxhash64("doc_id").alias("draw")
    ).dropna()
    valid_ratings = ratings.join(
        documents.select("doc_id"), "doc_id", "semi"
    ).distinct()
    sampled_ratings = valid_ratings.orderBy("draw", "grade").limit(max_examples)
    rated_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_ratings), "doc_id"
    )
    schema = "columns binary, values binary"
    examples = materialize(
        map_texts(rated_docs, _serialize_features, schema, ["draw", "grade"]).distinct()
    )

    # One row per sampled id, so this window and broadcast are also bounded by `max_examples`.
    sizes = examples.groupBy("draw").agg(F.sum(F.length("columns") / 4).alias("size"))
    running_total = F.sum("size").over(Window.orderBy("draw"))
    budget_flags = sizes.filter(col("size") <= max_features).withColumn(
        "fits", running_total <= max_features
    )
    sample = examples.join(broadcast(budget_flags.filter("fits")), "draw", "semi")
    sample = sample.withColumn("fold", pmod("draw", lit(_N_FOLDS)))
    return sample.orderBy(
        "fold", "draw", "grade", xxhash64("columns", "values")
    ).toArrow()


def _drop_unused_columns(examples: pa.Table) -> tuple[list[SparseRows], np.ndarray]:
    """Return each fold's rows in small parts with reindexed columns, and a mask of used columns."""
    fold_ranges = pairwise(
        sizes_to_offsets(np.bincount(examples["fold"].to_numpy())).tolist()
    )
    folds = (examples[start:end] for start, end in fold_ranges)
    batches = [
        batch
        for fold in folds
        for batch in fold.to_batches(_ROWS_PER_PART)
        if len(batch)
    ]
    is_used = np.zeros(2**_FEATURE_BITS, bool)
    for batch in batches:
        is_used[from_binaries(batch["columns"], np.int32)[0]] = True
    column_mapping = np.cumsum(is_used, dtype=np.int32) - 1
    parts = []
    for batch in batches:
        columns, offsets = from_binaries(batch["columns"], np.int32)
        values, _ = from_binaries(batch["values"], np.float32)
        parts.append(SparseRows(column_mapping[columns], values, offsets))
    return parts, is_used


def _compute_prior_stds(
    parts: list[SparseRows], levels: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute prior standard deviations, wider for features that discriminate between grades.

    A few informative words among hundreds would otherwise be regularized away. The measure is the
    log-count ratio of Wang and Manning (ACL 2012), using a conservative bound on each count.
    """
    counts = np.zeros((levels.max() + 1, n_columns), np.float32)
    for part, part_levels in zip(parts, split_by_part(levels, parts)):
        flat_indices = part_levels[owners(part.bounds)] * n_columns + part.columns
        np.add.at(counts.ravel(), flat_indices, np.float32(1))
    counts = counts[np.unique(levels)]
    # The square root of a count has a standard error of about 0.5.
    sqrt_counts = np.sqrt(counts)
    margin = _STANDARD_ERRORS / 2
    totals = counts.sum(axis=1)[:, None]
    max_lower_bound = (np.maximum(sqrt_counts - margin, 0) ** 2 / totals).max(axis=0)
    min_upper_bound = ((sqrt_counts + margin) ** 2 / totals).min(axis=0)
    return 1 + _PRIOR_STD_PER_LOG_RATIO * np.log(
        np.maximum(max_lower_bound / min_upper_bound, 1)
    )


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_EXAMPLE_FEATURES,
    max_steps: int = 60,
) -> QualityModel:
    """Train the model on the documents that have an integer `grade` in `ratings`.

    The sample contains at most `max_examples` ratings, or fewer if their documents exceed
    `max_features` features in total (8 bytes each). Ratings with no matching document or a null
    grade are ignored, and duplicate ratings count once. A document with two grades contributes an
    example for each. Every grade in the sample gets a threshold, however rare it is. If there is
    only one grade the model always predicts it, and if there are none it predicts `GOOD`.

    Thresholds are fitted by cross-validation over the whole sample, so the probabilities are
    calibrated for unseen documents.
    """
    examples = _sample_training_examples(documents, ratings, max_examples, max_features)
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.array([GOOD]), weights, np.empty(0)
        )

    parts, is_used = _drop_unused_columns(examples)

    def fit(
        parts: list[SparseRows], levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prior_stds = _compute_prior_stds(parts, levels, is_used.sum())
        return fit_cumulative_link(parts, levels, len(grades), prior_stds, max_steps)

    weights[is_used], thresholds = fit_calibrated(
        fit, parts, levels, examples["fold"].to_numpy()
    )
    return QualityModel(grades, weights, thresholds)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Grade each document, returning doc_id, `expected_grade`, `tail_probability` and `keep`.

    `tail_probability` is P(grade >= `min_grade`), and `keep` is true when it is at least
    `min_probability`. Null texts are treated as empty strings.

    Texts are graded without truncation. Each input row produces one output row, including duplicate
    rows and rows with a null id. Other columns are ignored.
    """

    def grade_batch(texts: pa.Array) -> Columns:
        expected_grade, tail_prob = model.predict(texts, min_grade)
        return expected_grade, tail_prob, tail_prob >= min_probability

    schema = "expected_grade double, tail_probability double, keep boolean"
    return map_texts(documents, grade_batch, schema)


def select_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows for which `grade_documents` would set `keep` to true."""

    def meets_threshold(texts: pa.Array) -> np.ndarray:
        return model.predict(texts, min_grade)[1] >= min_probability

    return documents.filter(
        make_text_udf(documents.sparkSession, meets_threshold, "boolean")
    )


def grade_from_labels(
    documents: Corpus,
    labels: Labels,
    max_examples: int = MAX_EXAMPLES,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on the labelled documents, then grade all documents as junk (0), toxic (1) or good (2).

    The model is saved to `model_folder`. If one already exists there, it is loaded without
    retraining.
    """
    train = partial(
        train_quality_model, documents, grades_from_labels(labels), max_examples
    )
    model = load_or_train_model(
        documents.sparkSession, QualityModel, model_folder, train
    )
    return grade_documents(documents, model)
