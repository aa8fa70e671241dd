import json
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows, generate_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import bpe, pieces, queries
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tables import CORPUS

FRAGMENTS = [*"ab Z\n\t.,'1<éΣİ̸́  \x1c\x85漢😀", " ßÿ", " ÀÞ", "'s", "<|endoftext|>"]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(pieces.read_tokenizer(name))


@cache
def codec(name: str) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(pieces.read_tokenizer(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True),
)
def test_priority_queue_merge_matches_naive_rescan(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    word = list(symbols)
    while candidates := [
        (merges[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        word[pos : pos + 2] = [merged]
    rules = [(*pair, merged) for pair, (_, merged) in merges.items()]
    assert bpe.MergeRules(rules, 60).apply(symbols) == word


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, max_examples=300)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    ids = codec(name).encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(name, text) for text in texts]
    decoded = library(name).decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert codec(name).decode(ids).to_pylist() == decoded


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHED_PIECES", 10)
    for text in (generate_text(seed, 200) for seed in range(3)):
        ids = codec(BYTE_TOKENIZER).encode(pa.array([text]))
        assert ids.to_pylist() == [encode_with_reference(BYTE_TOKENIZER, text)]


def test_unknown_pre_tokenizer_receives_unsplit_text():
    config = json.loads(pieces.read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one,\ntwo. three"
    ids = bpe.BytePairCodec(config_json).encode(pa.array([text]))
    assert ids.to_pylist() == [Tokenizer.from_str(config_json).encode(text).ids]


def test_alphabetic_added_token_matches_inside_words():
    tokenizer = Tokenizer.from_str(pieces.read_tokenizer(BYTE_TOKENIZER))
    text = "a zork unzorked"
    tokenizer.add_tokens(["zork"])
    ids = bpe.BytePairCodec(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.to_pylist() == [tokenizer.encode(text).ids]


def test_pre_tokenizer_adds_prefix_space_once_per_word():
    config = json.loads(pieces.read_tokenizer(WORD_TOKENIZER))
    config["pre_tokenizer"]["pretokenizers"][-1]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one two Three"
    expected = (
        Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )
    assert bpe.BytePairCodec(config_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_rejects_unsupported_model(spark, tmp_path):
    config = json.loads(pieces.read_tokenizer(BYTE_TOKENIZER))
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode(corpus(spark, []), str(tmp_path / "other.json"))


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    decoded_df = bpe.decode(
        bpe.encode(corpus(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER), BYTE_TOKENIZER
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.round_trip(corpus(spark, []), BYTE_TOKENIZER).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [None, 64, -5, 10**6, 65]), (4, [127])]
    encoded_df = make_df(spark, "doc_id bigint, ids array<int>", rows).coalesce(1)
    assert collect_sorted_rows(bpe.decode(encoded_df, BYTE_TOKENIZER)) == [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, "�"),
    ]


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    expected = []
    for document in CORPUS.load(spark, sample_dir).collect():
        ids = encode_with_reference(WORD_TOKENIZER, document.text)
        texts = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(ids, False)
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((document.doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )
