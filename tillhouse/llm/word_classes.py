"""Exchange clustering of words into the classes of a bigram model (Kneser and Ney, 1993).

Each sweep reassigns every word to the class with the largest likelihood gain. This requires the
class bigram counts and the word's context profile: how often it follows and precedes each class.
As in Uszkoreit and Brants (ACL 2008), the best classes are computed for all words in parallel but
only a subset is reassigned, which prevents oscillation.

Bigrams and class assignments are DataFrames. Bigrams are counted once into evenly sized shards,
with those of a frequent word spread across many shards. In each sweep, every shard aggregates its
neighbours by class, and only these partial profiles are shuffled by word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import from_lists, pack, to_lists, unpack
from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.count_shuffle import (
    KeyCounts,
    iter_chunks,
    sum_counts_by_group,
    summed,
)
from tillhouse.operators.placement import materialize
from tillhouse.operators.user_rules import Batches

# Unit ID and class ID reserved for the start and end of a text.
BOUNDARY = 0

_SHARD_TOKENS = 2**18
_UNITS_AT_ONCE = 256
# Each unit is skipped once every this many sweeps.
_TURNS = 4

_PACKED = "units", "sizes", "neighbours", "counts"

# Converts batches to sequences of unit IDs, with a boundary before, between and after the texts.
SequenceReader = Callable[[Batches], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ClusteringUnits:
    """The vocabulary of units to cluster, with IDs starting at 0.

    Attributes:
        n_unranked: Number of leading units with arbitrary counts. The rest are sorted by
            descending count.
        n_broadcast: Number of leading units whose classes are broadcast to every task. The
            remaining classes are looked up with a join.
    """

    n_units: int
    n_unranked: int
    n_broadcast: int
    n_tokens: int


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _n_log_n(totals + counts) - _n_log_n(totals)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def find_best_classes(
    profiles: np.ndarray, classes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each unit's best class with its neighbours held fixed. Ties go to the lowest class ID.

    A profile holds a unit's counts before each class, followed by its counts after each class. Each
    column of `totals` is the profile of a whole class. No unit moves into or out of the boundary
    class. Empty classes are also excluded, since all units would move to them at once.
    """
    unit_sizes = profiles.sum(axis=1)
    class_sizes = totals.sum(axis=0)
    units, contexts = np.nonzero(profiles)
    counts = profiles[units, contexts]
    current_classes = classes[units]

    # Most counts are small, so (count, context) pairs repeat often. Evaluate each pair only once.
    pairs, inverse = np.unique(
        counts.astype(int) * len(totals) + contexts, return_inverse=True
    )
    terms = _n_log_n_delta(totals[pairs % len(totals)], pairs[:, None] // len(totals))[
        inverse
    ]
    terms[np.arange(len(units)), current_classes] = -_n_log_n_delta(
        totals[contexts, current_classes], -counts
    )
    gains = -_n_log_n_delta(class_sizes, unit_sizes[:, None])
    gains[np.arange(len(classes)), classes] = _n_log_n_delta(
        class_sizes[classes], -unit_sizes
    )
    observed_units, first_indices = np.unique(units, return_index=True)
    gains[observed_units] += np.add.reduceat(terms, first_indices)
    gains[:, BOUNDARY] = gains[:, class_sizes == 0] = -np.inf
    return np.where(
        (unit_sizes > 0) & (classes != BOUNDARY), gains.argmax(axis=1), classes
    )


def _build_context_shards(
    rows: DataFrame, read_sequences: SequenceReader, vocab: ClusteringUnits
) -> DataFrame:
    """Build one row per shard with the successors (`side` 0) or predecessors (1) of its `units`.

    `sizes` gives each unit's number of entries in `neighbours` and `counts`. `others` lists the
    shard's units and neighbours whose classes are not broadcast.
    """
    n_units = vocab.n_units
    n_shards = 1 + vocab.n_tokens // _SHARD_TOKENS

    def count_bigrams(batches: Batches) -> Iterator[KeyCounts]:
        for chunk in iter_chunks(read_sequences(batches), len):
            # Consecutive sequences share a boundary, so drop the leading one from each.
            tokens = np.concatenate([[BOUNDARY], *(sequence[1:] for sequence in chunk)])
            for side, units, neighbours in (0, tokens[:-1], tokens[1:]), (
                1,
                tokens[1:],
                tokens[:-1],
            ):
                yield np.unique(
                    (2 * units + side) * n_units + neighbours, return_counts=True
                )

    def get_shard_ids(keys: np.ndarray) -> np.ndarray:
        # The unit of rank r has at most 1 / r of the tokens, so salt it over that share of shards.
        unit_sides, neighbours = np.divmod(keys, n_units)
        n_salts = (
            n_shards // np.maximum((unit_sides >> 1) - vocab.n_unranked + 1, 1) + 1
        )
        return (unit_sides + 2 * (neighbours % n_salts)) % (2 * n_shards)

    def pack_shard(shard_id: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
        unit_sides, neighbours = np.divmod(keys, n_units)
        units, sizes = np.unique(unit_sides >> 1, return_counts=True)
        non_broadcast_ids = np.union1d(
            *(ids[ids >= vocab.n_broadcast] for ids in (units, neighbours))
        )
        packed = ([pack(values)] for values in (units, sizes, neighbours, counts))
        return (
            [shard_id],
            [shard_id & 1],
            *packed,
            to_lists(non_broadcast_ids, np.array([0, len(non_broadcast_ids)])),
        )

    packed_columns = ", ".join(f"{name} binary" for name in _PACKED)
    schema = f"shard int, side int, {packed_columns}, others array<bigint>"
    return materialize(
        sum_counts_by_group(rows, count_bigrams, get_shard_ids, pack_shard, schema)
    )


def collect_leading_classes(
    classes: DataFrame, n_units: int, n_classes: int
) -> np.ndarray:
    """Collect the classes of the first `n_units` units. Unseen units default to `BOUNDARY + 1`."""
    class_by_unit = np.full(n_units, BOUNDARY + 1, np.min_scalar_type(n_classes - 1))
    assignments = classes.filter(col("unit") < n_units).toArrow()
    class_by_unit[assignments["unit"].to_numpy()] = assignments["word_class"].to_numpy()
    class_by_unit[: BOUNDARY + 1] = BOUNDARY
    return class_by_unit


def _compute_shard_profiles(
    shared: np.ndarray, n_classes: int, shards: Batches
) -> Iterator[tuple]:
    """Yield each shard's side, its units, their classes, and their neighbour counts per class."""
    for shard in (batch.slice(i, 1) for batch in shards for i in range(len(batch))):
        units, sizes, neighbours, counts = (
            unpack(shard[name][0].as_py()) for name in _PACKED
        )
        joined_ids, joined_classes = (
            from_lists(shard[name])[0] for name in ("others", "other_classes")
        )

        def lookup_classes(ids: np.ndarray) -> np.ndarray:
            classes = shared.take(ids, mode="clip")
            join_indices = np.flatnonzero(ids >= len(shared))
            classes[join_indices] = joined_classes[
                np.searchsorted(joined_ids, ids[join_indices])
            ]
            return classes

        flat_indices = np.repeat(np.arange(len(units)) * n_classes, sizes)
        flat_indices += lookup_classes(neighbours)
        profiles = np.bincount(flat_indices, counts, len(units) * n_classes).reshape(
            -1, n_classes
        )
        yield shard["side"][0].as_py(), units, lookup_classes(units), profiles


class _ClassAssignment:
    """A `word_class` for each `unit`, with the resulting class bigram counts in `transitions`."""

    def __init__(
        self,
        classes: DataFrame,
        shards: DataFrame,
        vocab: ClusteringUnits,
        n_classes: int,
    ):
        self.classes = classes
        self._n_units = vocab.n_units
        self._n_classes = n_classes
        broadcast_classes = collect_leading_classes(
            classes, min(vocab.n_units, vocab.n_broadcast), n_classes
        )
        self._profiles = partial(_compute_shard_profiles, broadcast_classes, n_classes)
        self._shards = shards.withColumn("other_classes", array().cast("array<int>"))
        if vocab.n_units > vocab.n_broadcast:
            joined_df = shards.select("shard", explode("others").alias("unit")).join(
                classes, "unit"
            )
            sorted_pairs = sort_array(collect_list(struct("unit", "word_class")))
            shard_classes_df = joined_df.groupBy("shard").agg(
                sorted_pairs.word_class.alias("other_classes")
            )
            self._shards = materialize(shards.join(shard_classes_df, "shard", "left"))
        self.transitions = self._count_transitions()

    def _count_transitions(self) -> np.ndarray:
        compute_profiles = self._profiles
        n_classes = self._n_classes

        def count_class_pairs(batches: Batches) -> Iterator[Columns]:
            totals = np.zeros((n_classes, n_classes))
            for _, _, classes, profiles in compute_profiles(batches):
                np.add.at(totals, classes, profiles)
            yield np.flatnonzero(totals), totals[totals > 0]

        partial_counts_df = map_slices(
            self._shards.filter("side = 0"), count_class_pairs, "pair bigint, n double"
        )
        pair_counts = (
            partial_counts_df.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        )
        transitions = np.zeros((n_classes, n_classes))
        transitions.flat[pair_counts["pair"].to_numpy()] = pair_counts["n"].to_numpy()
        return transitions

    def choices(self) -> DataFrame:
        """Return each observed `unit` with its current `word_class`, `best` class and `weight`."""
        compute_profiles = self._profiles
        n_classes = self._n_classes
        width = 2 * self._n_classes
        totals = np.vstack([self.transitions.T, self.transitions])
        n_groups = 1 + self._n_units // _UNITS_AT_ONCE

        def to_sparse(
            side: int, units: np.ndarray, classes: np.ndarray, profiles: np.ndarray
        ) -> KeyCounts:
            row_indices, contexts = np.nonzero(profiles)
            key_offsets = (units * n_classes + classes) * width + side * n_classes
            return key_offsets[row_indices] + contexts, profiles[
                row_indices, contexts
            ].astype(np.int64)

        def compute_partial_profiles(batches: Batches) -> Iterator[KeyCounts]:
            sparse_profiles = starmap(to_sparse, compute_profiles(batches))
            return map(
                summed,
                iter_chunks(sparse_profiles, lambda key_counts: len(key_counts[0])),
            )

        def get_group_ids(keys: np.ndarray) -> np.ndarray:
            return keys // (n_classes * width) % n_groups

        def select_best_classes(
            _group_id: int, keys: np.ndarray, counts: np.ndarray
        ) -> Columns:
            unit_class_keys, row_indices = np.unique(keys // width, return_inverse=True)
            profiles = np.zeros((len(unit_class_keys), width))
            profiles[row_indices, keys % width] = counts
            units, classes = np.divmod(unit_class_keys, n_classes)
            return (
                units,
                classes,
                find_best_classes(profiles, classes, totals),
                profiles.sum(axis=1),
            )

        schema = "unit int, word_class int, best int, weight double"
        return materialize(
            sum_counts_by_group(
                self._shards,
                compute_partial_profiles,
                get_group_ids,
                select_best_classes,
                schema,
            )
        )


def _iter_backoff_assignments(choices_df: DataFrame, sweep: int) -> Iterator[DataFrame]:
    """Yield candidate assignments that apply all eligible moves, then half of them, and so on.

    High-weight units interfere most with other moves, so they are subsampled first, and the weight
    threshold for subsampling drops at each step.
    """
    moves_df = choices_df.filter("best != word_class")
    n_moves, max_weight = moves_df.agg(count("*"), F.max("weight")).first()
    is_eligible = pmod(F.hash("unit"), lit(_TURNS)) != sweep % _TURNS
    for step in range(n_moves.bit_length()):
        is_sampled = F.hash("unit", lit(sweep)) % 2**step == 0
        should_move = is_eligible & (
            is_sampled | (col("weight") < max_weight / 8**step)
        )
        word_class = when(should_move, col("best")).otherwise(col("word_class"))
        yield choices_df.select("unit", word_class.alias("word_class"))


def cluster_units(
    rows: DataFrame,
    read_sequences: SequenceReader,
    vocab: ClusteringUnits,
    n_classes: int,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the units and return the `word_class` of each `unit` and the class bigram counts.

    Classes are initialized round-robin, and sweeps continue while the likelihood improves.
    Simultaneous moves of neighbouring units can cancel each other's gain, so a sweep that does not
    improve the likelihood is retried with progressively fewer moves.
    """
    shards = _build_context_shards(rows, read_sequences, vocab)
    unit = col("id").cast("int")
    round_robin_class = when(unit == BOUNDARY, BOUNDARY).otherwise(
        1 + (unit - 1) % (n_classes - 1)
    )
    initial_df = (
        rows.sparkSession.range(vocab.n_units)
        .select(unit, round_robin_class)
        .toDF("unit", "word_class")
    )
    current = _ClassAssignment(initial_df, shards, vocab, n_classes)
    for sweep in range(max_sweeps):
        for classes in _iter_backoff_assignments(current.choices(), sweep):
            candidate = _ClassAssignment(classes, shards, vocab, n_classes)
            if log_likelihood(candidate.transitions) > log_likelihood(
                current.transitions
            ):
                current = candidate
                break
        else:
            break
    return current.classes, current.transitions
