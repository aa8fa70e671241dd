"""Byte-pair encoding and decoding with a pretrained vocabulary.

Text is split into words by the tokenizer file's own normaliser and pre-tokenizer. This module
implements the BPE merges and decoding. Tasks run independently, with no shuffle.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.arrays import sizes_to_offsets, to_lists
from tillhouse.llm.batches import Columns, map_slices, map_texts
from tillhouse.llm.pieces import (
    ENCODING_SLICE_BYTES,
    PieceEncoder,
    WordSplitter,
    read_tokenizer,
)
from tillhouse.llm.tables import Corpus
from tillhouse.sources.formats import AnyTable

_REMOVED_TOKEN = -1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class MergeRules:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_ids: int):
        self._merged = [merged for _, _, merged in rules]
        # Merge ranks, indexed by left id and then right id. The last entry is for `_REMOVED_TOKEN`.
        self._ranks = [{} for _ in range(n_ids + 1)]
        for rank, (left, right, _) in enumerate(rules):
            self._ranks[left][right] = rank

    def apply(self, word: list[int]) -> list[int]:
        """Merge a word's symbols, lowest rank first and leftmost first, in O(n log n).

        Symbols are stored in a doubly linked list. Candidate merges are kept in a priority queue,
        with rank and position packed into one integer. Entries invalidated by an adjacent merge
        are deleted lazily: they stay in the queue and are skipped when popped.
        """
        ranks, merged = self._ranks, self._merged
        queue = [
            ranks[first][second] << _POSITION_BITS | pos
            for pos, (first, second) in enumerate(pairwise(word))
            if second in ranks[first]
        ]
        heapify(queue)
        # The trailing sentinel also acts as the first symbol's predecessor, via index -1.
        symbols = [*word, _REMOVED_TOKEN]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        while queue:
            entry = heappop(queue)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            symbol = symbols[pos] = merged[rank]
            symbols[second_pos], left, right = (
                _REMOVED_TOKEN,
                prev_pos[pos],
                next_pos[second_pos],
            )
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(queue, rank << _POSITION_BITS | left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(queue, rank << _POSITION_BITS | pos)
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    code_points = [*printable, *range(0x100, 0x100 + len(non_printable))]
    return dict(zip(map(chr, code_points), printable + non_printable))


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file in the `tokenizers` JSON format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._splitter = WordSplitter(Tokenizer.from_str(tokenizer_json), config)
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs]
        self._merges = MergeRules(rules, max(self._ids.values()) + 1)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._pieces = PieceEncoder(tokenizer_json, partial(map, self._encode_piece))

        self._byte_level = config["decoder"] is not None
        char_to_byte = _build_char_to_byte_map()
        vocab = self._ids | self._added
        id_to_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._byte_level and set(token) <= char_to_byte.keys()
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._strings = pa.array(id_to_bytes, pa.binary())

    def _encode_word(self, word: str) -> list[int]:
        symbols = [
            *map(self._ids.get, word[:-1]),
            self._ids.get(word[-1] + self._word_end),
        ]
        return self._merges.apply([symbol for symbol in symbols if symbol is not None])

    def _encode_piece(self, piece: str) -> list[int]:
        if word := self._splitter.plain_word(piece):
            return self._encode_word(word)
        ids = []
        for part in self._added_pattern.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                ids += chain.from_iterable(
                    map(self._encode_word, self._splitter.words(part))
                )
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_lists(*self._pieces.encode(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_out_of_range = (flat_ids < 0) | (flat_ids >= len(self._strings))
        tokens = self._strings.take(pa.array(flat_ids, mask=is_out_of_range))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        tokens = to_lists(
            tokens.drop_null(), offsets - np.searchsorted(unknown_positions, offsets)
        )
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=1)
def _get_cached_codec(tokenizer_json: str) -> BytePairCodec:
    """Return one codec per worker process, so that its tasks share the cache of encoded pieces."""
    return BytePairCodec(tokenizer_json)


def _read_validated_tokenizer(tokenizer: str) -> str:
    """Read the tokenizer's JSON, failing fast on unsupported options that would give wrong ids."""
    tokenizer_json = read_tokenizer(tokenizer)
    config = json.loads(tokenizer_json)
    model = config["model"]
    decoder = config["decoder"]
    match_options = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not config["pre_tokenizer"]
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    ):
        raise ValueError(
            f"{tokenizer} is not a plain byte-level or word-end BPE tokenizer"
        )
    return tokenizer_json


def encode(documents: Corpus, tokenizer: str) -> DataFrame:
    """Encode each text as token ids, returning `doc_id` and `ids`.

    No special tokens are added, but any that appear in the text are mapped to their ids. No
    truncation or padding is applied. Null or empty text produces an empty list.

    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored. Merges of equal rank are applied left to right.
    """
    tokenizer_json = _read_validated_tokenizer(tokenizer)

    def encode_texts(texts: pa.Array) -> Columns:
        return [_get_cached_codec(tokenizer_json).encode(texts)]

    return map_texts(
        documents, encode_texts, "ids array<int>", slice_bytes=ENCODING_SLICE_BYTES
    )


def decode(encoded: AnyTable, tokenizer: str) -> DataFrame:
    """Decode each row's `ids` into `text` by concatenating their vocabulary strings.

    A byte-level vocabulary restores the original text. A tokenizer without a decoder produces
    space-separated tokens. Null and unknown ids are skipped, and a null list produces empty text.
    """
    tokenizer_json = _read_validated_tokenizer(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (batch["doc_id"], _get_cached_codec(tokenizer_json).decode(batch["ids"]))
            for batch in batches
        )

    ids_df = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return map_slices(ids_df, decode_batches, "doc_id bigint, text string")


def round_trip(documents: Corpus, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass to preview model input, returning `doc_id`, `ids`, `decoded`."""
    tokenizer_json = _read_validated_tokenizer(tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = _get_cached_codec(tokenizer_json).encode(texts)
        return ids, _get_cached_codec(tokenizer_json).decode(ids)

    schema = "ids array<int>, decoded string"
    return map_texts(
        documents, encode_and_decode, schema, slice_bytes=ENCODING_SLICE_BYTES
    )
