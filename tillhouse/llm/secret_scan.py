"""Detect and redact credentials using known patterns and statistical randomness tests.

Every long token is run through the tests in `randomness`. A token is ignored if the tests reject
the null hypothesis that it is random, and reported otherwise. A false discovery is therefore a
missed key, and the Benjamini-Hochberg procedure limits the share of those among the ignored tokens.
Statistical power grows with length, so each encoding and length band has its own cutoff, calibrated
on all tokens in the corpus. Where keys far outnumber identifiers the procedure would reject
nothing, so cutoffs are floored at `MIN_CUTOFF`, at the cost of missing one key in 200.

The corpus is scanned twice. Only a histogram of p-values is shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tillhouse.llm.batches import (
    Columns,
    map_slices,
    map_texts,
    make_text_udf,
    sanitize_text,
)
from tillhouse.llm.randomness import (
    benjamini_hochberg_cutoff,
    infer_encoding,
    randomness_p_value,
)
from tillhouse.llm.tables import Corpus

# Maps each credential kind to a regex that captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
FALSE_DISCOVERY_RATE = 0.02
MIN_CUTOFF = 0.005

# Below 16 characters the tests lack the power to distinguish keys from words and identifiers.
_LONG_TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{16,})={0,2}"
_LONG_PART_PATTERN = re.compile(r"([A-Za-z0-9]{16,})")
_BASE64_PART_PATTERNS = re.compile(r"([A-Za-z0-9+/]{16,})={0,2}"), re.compile(
    r"([A-Za-z0-9_-]{16,})={0,2}"
)
# Shorter tokens are mostly words, or numbers such as 64-bit ids and timestamps.
_LONG_BAND_MIN_LENGTH = 20
_MIN_P_VALUE = 1e-9
_STEPS_PER_DECADE = 20
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"

# Maps (encoding, length band) to the p-value at or below which a token is considered non-random.
Cutoffs = Mapping[tuple[str, int], float]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


class _Candidate(NamedTuple):
    row: int
    start: int
    end: int
    encoding: str
    band: int
    p_value: float


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering the rows with Arrow's faster regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _quantize_p_value(p_value: float) -> float:
    """Round the p-value up to a log-scale bucket, bounding the histogram size for any corpus."""
    bucket = math.ceil(math.log10(max(p_value, _MIN_P_VALUE)) * _STEPS_PER_DECADE)
    return 10 ** (bucket / _STEPS_PER_DECADE)


def _get_length_band(length: int) -> int:
    """Bucket a token length, isolating short tokens so words don't raise longer tokens' cutoff."""
    return int(2 * math.log2(length)) if length >= _LONG_BAND_MIN_LENGTH else 0


def _find_candidates(texts: pa.Array) -> Iterator[_Candidate]:
    """Yield long tokens and their long substrings, as a key may follow a prefix or be in a path.

    A token that mixes the two base64 alphabets matches no encoding, so its substrings in each
    alphabet are tested instead.
    """
    for row, match in _find_matches(texts, _LONG_TOKEN_PATTERN):
        patterns = (
            [_LONG_PART_PATTERN]
            if infer_encoding(match[1])
            else [*_BASE64_PART_PATTERNS, _LONG_PART_PATTERN]
        )
        tokens = {match.span(1): (match[1], match.span())}
        for pattern in patterns:
            for submatch in pattern.finditer(match.string, *match.span()):
                tokens.setdefault(submatch.span(1), (submatch[1], submatch.span()))
        for token, span in sorted(tokens.values(), key=lambda entry: -len(entry[0])):
            is_short_number = token.isdigit() and len(token) < _LONG_BAND_MIN_LENGTH
            if not is_short_number and (encoding := infer_encoding(token)):
                band = _get_length_band(len(token))
                p_value = randomness_p_value(token, encoding)
                yield _Candidate(
                    row, *span, encoding.name, band, _quantize_p_value(p_value)
                )


def calibrate_cutoffs(
    documents: DataFrame, discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Cutoffs:
    """Compute the cutoff per encoding and length band from the p-values of all long tokens."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = Counter(
            (candidate.encoding, candidate.band, candidate.p_value)
            for batch in batches
            for candidate in _find_candidates(batch["text"])
        )
        if counts:
            yield *zip(*counts), list(counts.values())

    schema = "encoding string, band int, p_value double, n bigint"
    partial_counts = map_slices(
        documents.select(sanitize_text()), build_histogram, schema
    )
    totals = partial_counts.groupBy("encoding", "band", "p_value").agg(F.sum("n"))
    strata = defaultdict(dict)
    for encoding, band, p_value, count in totals.collect():
        strata[encoding, band][p_value] = count
    return {
        stratum: benjamini_hochberg_cutoff(counts, discovery_rate)
        for stratum, counts in strata.items()
    }


def find_secret_spans(texts: pa.Array, cutoffs: Cutoffs) -> list[list[Span]]:
    """Return each text's spans sorted by start offset, with ties in `SECRET_PATTERNS` order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, match in _find_matches(texts, pattern):
            if len(match[1]) >= min_length:
                spans_by_row[row].append(Span(kind, *match.span(), match.start(1)))
    for row, start, end, encoding, band, p_value in _find_candidates(texts):
        if p_value > max(
            cutoffs.get((encoding, band), 0.0), _quantize_p_value(MIN_CUTOFF)
        ):
            spans_by_row[row].append(Span(f"random_{encoding}", start, end, start))
    return [list(_deduplicate_spans(spans)) for spans in spans_by_row]


def _deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Drop random-token spans that are contained in an earlier span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in SECRET_PATTERNS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def find_secrets(
    documents: Corpus, discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Find the credentials in each text, returning `doc_id` and `spans`.

    A span has a `kind` (a `SECRET_PATTERNS` key, or `random_<encoding>`), `start` and exclusive
    `end` offsets in code points, and `secret_start`, which skips the variable name in an
    assignment. Spans of different kinds may overlap. A null or empty text has no spans.

    Texts are never truncated. Each input row produces one output row, including duplicates and rows
    with a null id. Other columns are ignored. A token whose p-value equals its cutoff is not
    reported.
    """
    cutoffs = calibrate_cutoffs(documents, discovery_rate)
    return map_texts(
        documents, lambda texts: [find_secret_spans(texts, cutoffs)], _SPANS_SCHEMA
    )


def _redact_text(text: str, spans: list[Span], placeholder: str) -> str:
    segments, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start >= max_end:
            segments.append(text[max_end : span.secret_start])
        max_end = max(max_end, span.end)
    return placeholder.join([*segments, text[max_end:]])


def redact_secrets(
    documents: Corpus,
    placeholder: str = "[REDACTED]",
    discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each credential in `text` with the placeholder, merging overlapping spans.

    All rows are preserved, and `n_chars` is recomputed for redacted rows. Rows without credentials,
    including those with a null text, are unchanged.
    """
    cutoffs = calibrate_cutoffs(documents, discovery_rate)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_text(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, find_secret_spans(texts, cutoffs))
        ]
        return pa.array(redacted_texts, texts.type)

    redacted_col = make_text_udf(documents.sparkSession, redact_batch, "string")
    with_redactions_df = documents.select(
        struct("*").alias("row"), redacted_col.alias("changed")
    )
    row = col("row")
    for name, value in {"text": col("changed"), "n_chars": F.length("changed")}.items():
        if name in documents.columns:
            row = row.withField(name, coalesce(value, col("row")[name]))
    return with_redactions_df.select(row.alias("row")).select("row.*")
