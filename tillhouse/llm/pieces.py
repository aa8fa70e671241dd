"""Tokenize texts in pieces, caching token ids so that repeated pieces are not re-encoded."""

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path
from string import ascii_letters
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import from_binaries, to_binaries

# Larger than other operators' slices: more pieces repeat per slice, and working arrays are small.
ENCODING_SLICE_BYTES = 4 * 2**20

_CACHED_PIECES = 400_000
_LONGEST_CACHED_PIECE = 48

# The UTF-8 leading bytes of all whitespace characters, plus the control characters.
_MAY_START_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Pre-tokenizer pattern for word-level vocabularies. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A space followed by Latin letters, which the supported pre-tokenizers treat as a single word.
_PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")

# Tokenizer steps that never merge text across `PieceEncoder` split points.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON file. A bare file name is resolved against $TOKENIZER_DIR, if set."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_text(encoding="utf-8")


def is_word_separable(config: dict) -> bool:
    """Return whether every step of the tokenizer is known to process words independently."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    def is_supported(step: dict, supported_steps: list[dict]) -> bool:
        return any(step | supported == step for supported in supported_steps)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            is_supported(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(is_supported(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


class WordSplitter:
    """Wraps a tokenizer's normalizer and pre-tokenizer, with a fast path for single-word pieces.

    Most uncached pieces are single words, and a per-character translation table is several times
    faster than calling the tokenizer for each one.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._letters = self._letter_table(config)

    def _letter_table(self, config: dict) -> dict[int, str] | None:
        """Build the translation table for the fast path.

        Return None if a word could contain an added token or cannot be translated per character.
        """
        added_tokens = (f" {token['content']}" for token in config["added_tokens"])
        if not is_word_separable(config) or any(
            map(_PLAIN_WORD.fullmatch, added_tokens)
        ):
            return None
        latin_letters = (
            letter
            for letter in map(chr, range(0x100))
            if _PLAIN_WORD.fullmatch(f" {letter}")
        )
        word = f" {''.join(latin_letters)}"
        table = {ord(letter): self.words(f"{letter}a")[0][:-1] for letter in word}
        return table if self.words(word) == [word.translate(table)] else None

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text that contains no added tokens."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def plain_word(self, piece: str) -> str | None:
        """Return the piece as one pre-tokenized word, or None if the fast path does not apply."""
        if self._letters and _PLAIN_WORD.fullmatch(piece):
            return piece.translate(self._letters)
        return None


class PieceEncoder:
    """Splits texts at the tokenizer's own word boundaries and encodes each uncached piece once.

    Split points fall before a space or newline that precedes a word, and between a letter and a
    comma or period. If the tokenizer is not known to split there, each text is a single piece.
    """

    def __init__(
        self, tokenizer_json: str, encode: Callable[[list[str]], Iterable[list[int]]]
    ):
        config = json.loads(tokenizer_json)
        self._encode, self._cache = encode, {}
        self._starts_word, self._ends_word = np.zeros((2, 256), bool)
        if is_word_separable(config):
            added_tokens = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            # Whitespace before an added token ends a text segment, so it is split differently.
            excluded_bytes = [*_MAY_START_SPACE, *(token[0] for token in added_tokens)]
            self._starts_word = ~np.isin(np.arange(256), excluded_bytes)
            self._ends_word[list(ascii_letters.encode())] = set(b",.").isdisjoint(
                b"".join(added_tokens)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text offsets."""
        data, offsets = from_binaries(texts)
        is_split = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_split[spaces] = self._starts_word[data[spaces + 1]]
        is_split[offsets - 1] = False
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_split[before_punctuation + 1] = self._ends_word[data[before_punctuation]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = to_binaries(data, split_points).dictionary_encode()
        packed = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded_pieces = pa.array(packed, pa.large_binary()).take(pieces.indices)
        ids, id_offsets = from_binaries(encoded_pieces, np.int32)
        return ids, id_offsets[np.searchsorted(split_points, offsets)]

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._cache) > _CACHED_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to be cached early.
            self._cache = dict(islice(self._cache.items(), _CACHED_PIECES // 2))
        packed = list(map(self._cache.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([pieces[index].decode() for index in cache_misses]),
        ):
            packed[index] = pack(f"{len(ids)}i", *ids)
            if len(pieces[index]) <= _LONGEST_CACHED_PIECE:
                self._cache[pieces[index]] = packed[index]
        return packed
