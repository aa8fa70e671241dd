"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are tokenized on ASCII whitespace, with A-Z lower-cased and one end token per text. Classes
come from exchange clustering (see `word_classes`). Words that reach a minimum count are clustered
individually. Rarer words have too little context for that and are bucketed by suffix, so even an
out-of-vocabulary word has a class. Every word keeps its own count for the emission
probability.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most
frequent (common) words is broadcast; the remaining (rare) words get counts and classes by a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    nvl,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    HashPrefixIndex,
    from_binaries,
    from_lists,
    owners,
    pack,
    sums,
    to_binaries,
    to_lists,
    unpack,
)
from tillhouse.llm.batches import Columns, map_slices, map_texts, sanitize_text
from tillhouse.llm.model_files import load_or_train_model
from tillhouse.llm.tables import Corpus, held_out
from tillhouse.llm.word_classes import (
    BOUNDARY,
    ClusteringUnits,
    cluster_units,
    collect_leading_classes,
)
from tillhouse.llm.words import Words, split_words
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import with_global_row_number

_WHITE_SPACE = r"\x20\x09-\x0D"
_COUNT_BATCH_BYTES = 4 * 2**20
_SUFFIX_BYTES = 3
_RARE_WORDS_SCHEMA = "other_places array<int>, other_words array<string>"


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WHITE_SPACE)


def _get_words_at(words: Words, indices: np.ndarray) -> pa.Array:
    return replace(
        words, starts=words.starts[indices], ends=words.ends[indices]
    ).strings()


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of the counts and clustering units of the common words.

    Unit 0 is the text boundary, followed by the suffix buckets, then the words by descending count.
    `units` and `counts` are aligned with the sorted `hashes` and end in a sentinel for misses.
    """

    hashes: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    n_endings: int

    @classmethod
    def of(cls, common_df: DataFrame, n_endings: int) -> "Lexicon":
        def hash_words(words: pa.Array) -> Columns:
            return [_tokenize(words).hashes().view(np.int64)]

        common_df = common_df.withColumnRenamed("word", "text")
        entries = map_texts(
            common_df, hash_words, "hash bigint", ("unit", "count")
        ).toArrow()
        hashes = entries["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        units, counts = (
            np.append(entries[name].to_numpy()[order], 0) for name in ("unit", "count")
        )
        return cls(hashes[order], units, counts, n_endings)

    @property
    def n_units(self) -> int:
        return 1 + self.n_endings + len(self.hashes)

    @cached_property
    def _directory(self) -> HashPrefixIndex:
        return HashPrefixIndex(self.hashes)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Rare words get their suffix unit and a count of 0."""
        entry_indices = self._directory.find(words.hashes())
        rare_indices = np.flatnonzero(entry_indices < 0)
        starts = words.starts[rare_indices]
        ends = words.ends[rare_indices]
        suffixes = replace(
            words, starts=np.maximum(starts, ends - _SUFFIX_BYTES), ends=ends
        )
        units = self.units[entry_indices]
        units[rare_indices] = 1 + suffixes.hashes() % self.n_endings
        return units, self.counts[entry_indices]

    def partial_sequences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one row per batch: its packed, boundary-delimited units and its rare words."""
        for batch in batches:
            words = _tokenize(batch["text"])
            units, counts = self.look_up(words)
            rare_indices = np.flatnonzero(counts == 0)
            rare_offsets = np.array([0, len(rare_indices)])
            yield (
                [pack(np.insert(units, words.bounds, BOUNDARY))],
                to_lists(
                    rare_indices + np.searchsorted(words.bounds, rare_indices, "right"),
                    rare_offsets,
                ),
                to_lists(_get_words_at(words, rare_indices), rare_offsets),
            )


@dataclass(frozen=True)
class ClassBigrams:
    """The bounded-size part of a model: the lexicon, its units' classes and class bigram counts."""

    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray

    SCHEMA = f"""
        n_tokens bigint, n_common bigint, log_counts double, log_counts_plus_one double,
        classes binary, {_RARE_WORDS_SCHEMA}
    """

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / target class token count) for each class pair.

        Adding log10 of a word's count gives its log probability. Each class has a pseudocount of
        one for unseen words, and transitions are smoothed towards the class priors.
        """
        class_counts = self.transitions.sum(axis=1)
        prior_weight = len(self.transitions)
        priors = (class_counts + 1) / (class_counts + 1).sum()
        probs = (self.transitions + prior_weight * priors) / (
            class_counts[:, None] + prior_weight
        )
        return np.log10(
            probs
            / np.where(np.arange(len(class_counts)) == BOUNDARY, 1, class_counts + 1)
        )

    def partial_scores(self, texts: pa.Array) -> Columns:
        """Return each text's partial score from its common words, along with its rare words."""
        words = _tokenize(texts)
        units, counts = self.lexicon.look_up(words)
        rare_indices = np.flatnonzero(counts == 0)
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        return (
            np.diff(words.bounds) + 1,
            sums(counts > 0, words.bounds),
            sums(np.log10(np.maximum(counts, 1)), words.bounds),
            sums(np.log10(counts + 1), words.bounds),
            to_binaries(self.classes[units], words.bounds),
            to_lists(rare_indices - words.bounds[owners(rare_offsets)], rare_offsets),
            to_lists(_get_words_at(words, rare_indices), rare_offsets),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` has every training `word`, its `count` and its `word_class`.

    `word_class` is null for words that are classified by suffix. The totals include the end token.
    """

    vocabulary: DataFrame
    bigrams: ClassBigrams
    n_texts: int
    n_tokens: int
    n_distinct: int

    def classes_of(self, words: Sequence[str]) -> list[int]:
        tokens = _tokenize(pa.array(words, pa.string()))
        words = tokens.strings().to_pylist()
        matched_df = self.vocabulary.filter(col("word").isin(words)).select(
            "word", "word_class"
        )
        class_by_word = dict(matched_df.dropna().collect())
        fallback_classes = self.bigrams.classes[self.bigrams.lexicon.look_up(tokens)[0]]
        return list(map(class_by_word.get, words, fallback_classes.tolist()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return (
        pc.value_counts(_tokenize(batch["text"]).strings()).flatten()
        for batch in batches
    )


def _join_rare_words(
    partial_df: DataFrame, vocabulary_df: DataFrame, value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Join each row's rare words to the vocabulary, adding non-null `values` and their `places`."""
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    exploded_df = partial_df.select(
        "row", inline(arrays_zip("other_places", "other_words"))
    )
    matched_df = exploded_df.toDF("row", "place", "word").join(vocabulary_df, "word")
    entries = collect_list(when(col(value_col).isNotNull(), struct("place", value_col)))
    array_cols = entries["place"].alias("places"), entries[value_col].alias("values")
    aggregated_df = materialize(matched_df.groupBy("row").agg(*array_cols, *agg_exprs))
    return partial_df.join(aggregated_df, "row", "left").drop(
        "row", "other_places", "other_words"
    )


def _reconstruct_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        units = unpack(row["units"][0].as_py())
        units[from_lists(row["places"])[0]] = from_lists(row["values"])[0]
        yield units


def train_language_model(
    documents: DataFrame,
    n_classes: int = 64,
    min_count: int = 5,
    n_endings: int = 512,
    max_sweeps: int = 6,
    max_broadcast_words: int = 500_000,
    max_broadcast_classes: int = 2**22,
) -> LanguageModel:
    """Count the words and bigrams of all texts, and cluster the words into classes.

    Words that occur at least `min_count` times are clustered individually, and rarer ones in
    `n_endings` suffix buckets. Ties between classes are broken by the lowest class id. The two
    broadcast limits bound the data that passes through the driver; they affect only how words are
    looked up, not the model's classes or scores. Texts are not deduplicated.
    Empty input gives a model with an empty vocabulary and uniform class probabilities.
    """
    texts_df = documents.select(sanitize_text())
    counts_df = map_slices(
        texts_df, _count_words, "word string, count bigint", _COUNT_BATCH_BYTES
    )
    vocabulary_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = vocabulary_df.agg(
        nvl(F.sum("count"), lit(0)), count("*")
    ).first()

    meets_min_count = col("count") >= min_count
    ranked_df = with_global_row_number(
        vocabulary_df.filter(meets_min_count), [desc("count"), "word"], "rank"
    )
    word_units_df = ranked_df.withColumn("unit", col("rank") + n_endings)
    is_common = col("rank") <= max_broadcast_words
    lexicon = Lexicon.of(word_units_df.filter(is_common), n_endings)

    partial_df = map_slices(
        texts_df, lexicon.partial_sequences, f"units binary, {_RARE_WORDS_SCHEMA}"
    )
    joined_df = _join_rare_words(partial_df, word_units_df.filter(~is_common), "unit")
    units = ClusteringUnits(
        1 + n_endings + word_units_df.count(),
        1 + n_endings,
        max_broadcast_classes,
        n_words,
    )
    classes_df, transitions = cluster_units(
        joined_df, _reconstruct_sequences, units, n_classes, max_sweeps
    )

    classified_df = materialize(
        word_units_df.join(classes_df, "unit").select("word", "count", "word_class")
    )
    vocabulary_df = classified_df.unionByName(
        vocabulary_df.filter(~meets_min_count), allowMissingColumns=True
    )
    bigrams = ClassBigrams(
        lexicon,
        collect_leading_classes(classes_df, lexicon.n_units, n_classes),
        transitions,
    )
    n_texts = int(transitions[BOUNDARY].sum())
    n_tokens = n_words + n_texts
    n_distinct = n_distinct + min(n_texts, 1)
    return LanguageModel(vocabulary_df, bigrams, n_texts, n_tokens, n_distinct)


def _with_class_log_probs(df: DataFrame, bigrams: ClassBigrams) -> DataFrame:
    """Fill in the joined rare-word classes, and sum each text's class transition log scores."""
    log_transitions = bigrams.log_steps()
    class_dtype = bigrams.classes.dtype
    schema = (
        df.drop("classes", "places", "values")
        .withColumn("log_classes", lit(0.0))
        .schema
    )

    def sum_log_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            classes, offsets = from_binaries(batch["classes"], class_dtype)
            classes = np.insert(classes, offsets, BOUNDARY)
            offsets = offsets + np.arange(len(offsets))
            positions, position_offsets = from_lists(batch["places"])
            classes[offsets[owners(position_offsets)] + 1 + positions] = from_lists(
                batch["values"]
            )[0]
            passthrough_cols = batch.drop_columns(
                ["classes", "places", "values"]
            ).columns
            yield *passthrough_cols, sums(
                log_transitions[classes[:-1], classes[1:]], offsets
            )

    return map_slices(df, sum_log_transitions, schema)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Score each text in full. A null or empty text consists of only its end token.

    Returns `keep_cols`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under an add-one smoothed unigram baseline), `score` (log10
    probability under the class model) and the class model's `perplexity`.

    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    bigrams = model.bigrams
    partial_df = map_texts(documents, bigrams.partial_scores, bigrams.SCHEMA, keep_cols)
    joined_df = _join_rare_words(
        partial_df,
        model.vocabulary,
        "word_class",
        count("*").alias("n_rest"),
        F.sum(log10("count")).alias("rest"),
        F.sum(log10(col("count") + 1)).alias("rest_plus_one"),
    )

    def sum_columns(*col_names: str) -> Column:
        return sum(nvl(name, lit(0)) for name in col_names)

    log_end_count = float(np.log10(model.n_texts + 1))
    log_normalizer = float(np.log10(model.n_tokens + model.n_distinct + 1))
    log_word_counts = sum_columns("log_counts_plus_one", "rest_plus_one")
    base_score = log_word_counts + log_end_count - col("n_tokens") * log_normalizer
    score = sum_columns("log_classes", "log_counts", "rest")
    return _with_class_log_probs(joined_df, bigrams).select(
        *partial_df.columns[: len(keep_cols)],
        "n_tokens",
        (sum_columns("n_common", "n_rest") + min(model.n_texts, 1)).alias("n_known"),
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def score_with_held_out(
    documents: Corpus,
    n_folds: int = 7,
    held_out_fold: int = 2,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a class-based bigram model on all but the held-out fold, and score every document.

    The model is saved to `model_folder`. If it already has a model, that one is reused unchanged.
    """
    is_held_out = held_out(n_folds, held_out_fold)
    train = partial(train_language_model, documents.filter(~is_held_out))
    model = load_or_train_model(
        documents.sparkSession, LanguageModel, model_folder, train
    )
    return score_documents(documents, model, ("doc_id", is_held_out))
