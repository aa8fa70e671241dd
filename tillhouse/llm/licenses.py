"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word trigram. A block matches a template if it contains at least a given fraction of
the template's tokens. The join follows Xiao et al. (WWW 2008), adapted for containment: tokens are
ordered by ascending corpus frequency, and length, prefix and positional filters prune candidate
pairs before their overlap is computed. The filters produce no false negatives.

Related licenses have nearly identical notices, so the most specific of several matches is kept.

A single scan extracts the template tokens in each block; only those are materialized and joined.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.arrays import find, to_lists
from tillhouse.llm.batches import Columns, map_texts
from tillhouse.llm.license_templates import PHRASES, TEMPLATES
from tillhouse.llm.tables import Corpus
from tillhouse.llm.words import Words, hash_word_ngrams, build_shingles, split_words
from tillhouse.operators.placement import materialize

MIN_CONTAINMENT = 0.8
MAX_TEMPLATE_TOKENS = 1_000_000
TOKEN_WORDS = 3

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _find_block_starts(words: Words) -> np.ndarray:
    """Return each block's first word index. An empty or sentence-ending line closes a block."""
    data = words.data
    newlines = np.flatnonzero(data == ord("\n"))
    last_chars = data[np.maximum(newlines - 1 - (data[newlines - 1] == ord("\r")), 0)]
    breaks = newlines[np.isin(last_chars, list(b".!?\n"))]
    return np.union1d(words.bounds, np.searchsorted(words.starts, breaks))


class _LicenseScanner:
    """Extracts phrase positions and per-block template tokens from texts."""

    SCHEMA = """
        n_words bigint, places array<struct<word: bigint, label: string>>,
        blocks array<struct<block_start: bigint, tokens: array<int>>>
    """

    def __init__(self, templates: Sequence[str], phrases: Mapping[str, str]):
        words = _tokenize(pa.array(templates, pa.string()))
        hashes, _, bounds = build_shingles(words.hashes(), words.bounds, TOKEN_WORDS)
        if not np.diff(bounds).all() or len(hashes) > MAX_TEMPLATE_TOKENS:
            raise ValueError(
                f"templates need three words each and {MAX_TEMPLATE_TOKENS} at most"
            )
        self._vocabulary, tokens = np.unique(hashes, return_inverse=True)
        self.template_tokens = [
            set(part.tolist()) for part in np.split(tokens, bounds)[1:-1]
        ]
        self._phrases = [
            (_tokenize(pa.array([text])).hashes(), phrases[text]) for text in phrases
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        hashes = words.hashes()
        return (
            np.diff(words.bounds),
            self._places(words, hashes),
            self._blocks(words, hashes),
        )

    def _places(self, words: Words, hashes: np.ndarray) -> list[list[tuple[int, str]]]:
        occurrences = [[] for _ in words.bounds[1:]]
        for phrase, label in self._phrases:
            starts = np.flatnonzero(hashes == phrase[0])
            text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
            starts = starts[starts + len(phrase) <= text_ends]
            starts = starts[
                (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(1)
            ]
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            for row, position in zip(
                rows.tolist(), (starts - words.bounds[rows]).tolist()
            ):
                occurrences[row].append((position, label))
        return occurrences

    def _blocks(self, words: Words, hashes: np.ndarray) -> pa.ListArray:
        tokens = find(self._vocabulary, hash_word_ngrams(hashes, TOKEN_WORDS))
        block_starts = _find_block_starts(words)
        token_starts = np.flatnonzero(tokens >= 0)
        block_ids = np.searchsorted(block_starts, token_starts, "right") - 1
        is_within_block = token_starts + TOKEN_WORDS <= block_starts[block_ids + 1]
        keys = np.unique(
            (block_ids * len(self._vocabulary) + tokens[token_starts])[is_within_block]
        )
        block_ids, tokens = np.divmod(keys, len(self._vocabulary))
        block_ids, bounds = np.unique(block_ids, return_index=True)
        rows = np.searchsorted(words.bounds, block_starts[block_ids], "right") - 1
        fields = {
            "block_start": block_starts[block_ids] - words.bounds[rows],
            "tokens": to_lists(tokens, np.append(bounds, len(tokens))),
        }
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_lists(structs, np.searchsorted(rows, np.arange(len(words.bounds))))


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, set[int]]], min_containment: float
) -> DataFrame:
    """Join each block to the templates that meet `min_containment`, adding `label` and `containment`.

    `shared` and `missing` identify the template tokens present in and absent from the block.

    A block's `tokens` are distinct and come from the template vocabulary, so the token counts and
    the prefix index are bounded by the size of the templates and are broadcast.
    """
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = range(max((max(tokens) + 1 for _, tokens in templates), default=0))
    ranks = np.argsort(
        np.argsort([token_counts.get(token, 0) for token in vocabulary], kind="stable")
    )

    template_rows = []
    for label, tokens in templates:
        sorted_ranks = sorted(ranks[list(tokens)].tolist())
        min_overlap = max(math.ceil(min_containment * len(sorted_ranks) - 1e-9), 1)
        template_rows.append((label, sorted_ranks, min_overlap))
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    prefix_index = blocks.sparkSession.createDataFrame(
        pa.table(
            [pa.array(column) for column in zip(*template_rows)],
            ["label", "template", "needed"],
        ),
        "label string, template array<int>, needed int",
    ).select("*", posexplode(prefix).alias("template_place", "token"))

    rank_lookup = from_json(lit(str(ranks.tolist())), "array<int>")
    ranked_tokens = sort_array(transform("tokens", lambda token: rank_lookup[token]))
    probes = blocks.withColumn("tokens", ranked_tokens)
    probes = probes.select("*", posexplode("tokens").alias("place", "token"))
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("place") >= col("needed")
    candidates = probes.join(broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )

    overlap = array_intersect("tokens", "template")
    # The join emits a pair once per shared prefix token; deduplicate by keeping the rarest token.
    verified = candidates.filter(
        (overlap[0] == col("token")) & (size(overlap) >= col("needed"))
    )
    containment = (size(overlap) / size("template")).alias("containment")
    token_columns = overlap.alias("shared"), array_except("template", "tokens").alias(
        "missing"
    )
    return verified.select(
        *blocks.drop("tokens").columns, "label", containment, *token_columns
    )


def _select_most_specific_matches(matches: Column) -> Column:
    """Drop a block's matches that another label supersedes, then keep the best of each label.

    A match is superseded by an overlapping match with more shared tokens, unless the block also
    contains most of the tokens that distinguish the two templates, as when it states both licenses.
    """

    def is_superseded(match: Column, other: Column) -> Column:
        n_only_shared, n_only_missing = (
            size(array_except(match[field], other[field]))
            for field in ("shared", "missing")
        )
        match_score, other_score = (
            array(size(m.shared), -size(m.missing)) for m in (match, other)
        )
        is_conflicting = (match.label != other.label) & (
            n_only_shared < size(match.shared)
        )
        return (
            is_conflicting
            & (match_score < other_score)
            & (n_only_shared <= n_only_missing)
        )

    def is_weaker_duplicate(match: Column, other: Column) -> Column:
        return (match.label == other.label) & (match.containment < other.containment)

    def drop_matches(
        candidates: Column, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            candidates,
            lambda match: ~exists(candidates, lambda other: predicate(match, other)),
        )

    # The one-element array binds the remaining matches to a lambda variable so they are evaluated once.
    remaining = array(drop_matches(matches, is_superseded))
    return transform(
        remaining, lambda candidates: drop_matches(candidates, is_weaker_duplicate)
    )[0]


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Find the license statements in each text, returning doc_id, `n_words`, `places` and `notices`.

    `places` holds the zero-based word offset and label of every phrase occurrence. `notices` holds
    the word offset, label and containment of each block that matches a template; a block may state
    several licenses, and tied templates are all kept. Both arrays are sorted, and are empty for a
    null or empty text. Only A-Z is lowercased, and non-ASCII characters are treated as word
    characters.

    Texts are never truncated. Each input row produces one output row, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    labels, texts = zip(
        *((label, text) for label, texts in templates.items() for text in texts)
    )
    scanner = _LicenseScanner(texts, phrases)
    scanned = map_texts(documents, scanner, scanner.SCHEMA)
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    blocks = scanned.select("row", inline("blocks"))
    matches = containment_join(
        blocks, list(zip(labels, scanner.template_tokens)), min_containment
    )
    notice = struct("block_start", "label", "containment")
    match = struct("label", "containment", "shared", "missing")
    block_matches = matches.groupBy("row", "block_start").agg(
        collect_list(match).alias("matches")
    )
    best_matches = block_matches.select(
        "row", "block_start", inline(_select_most_specific_matches(col("matches")))
    )
    notices = best_matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        sort_array("places").alias("places"),
        nvl("notices", array()).alias("notices"),
    )


def license_report(
    documents: Corpus, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Summarize each document's license statements in one row.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the exact phrase matches. `labels`
    also includes the labels of matching templates, and `score` is their highest containment, or 0
    if none match.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(documents, min_containment=min_containment).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        nvl(array_max("notices.containment"), lit(0.0)).alias("score"),
    )
