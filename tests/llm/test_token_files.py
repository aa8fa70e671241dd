import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.llm.test_bpe import TEXT_STRATEGY, encode_with_reference
from tests.support import collect_sorted_rows
from tillhouse.llm import pieces, queries, token_files
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.tables import CORPUS
from tillhouse.llm.token_shards import DOCUMENT_RECORD, ShardReader, ShardWriter


def build_shard_bytes(documents: list[list[int]], block_ids: int) -> bytes:
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, block_ids)
    for doc_id, ids in enumerate(documents):
        writer.append(
            np.array([(doc_id, True, len(ids))], DOCUMENT_RECORD), np.array(ids, "<u4")
        )
    writer.finish()
    return buffer.getvalue()


def build_expected_stream(rows) -> list[tuple]:
    stream, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*encode_with_reference(BYTE_TOKENIZER, text), 2]
        stream.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return stream


@given(st.lists(st.lists(st.integers(0, 2**32 - 1))), st.integers(1, 9), st.data())
def test_shard_round_trips_any_token_range(documents, block_ids, data):
    ids = sum(documents, [])
    shard = ShardReader(io.BytesIO(build_shard_bytes(documents, block_ids)))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert shard.ids(start, end).tolist() == ids[start:end]
    assert shard.documents["n_tokens"].tolist() == list(map(len, documents))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, BYTE_TOKENIZER])
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = token_files._get_encoder(pieces.read_tokenizer(name)).encode(
        pa.array(texts)
    )
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [encode_with_reference(name, text) for text in texts]


def test_byte_planes_compress_better_than_raw_ids():
    ids = (np.random.default_rng(0).zipf(1.2, 200_000) % 50_000).astype("<u4")
    assert len(build_shard_bytes([ids], 2**16)) < 0.9 * len(
        zstandard.compress(ids.tobytes())
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    # Deliberately corrupt the shard, first by truncating it and then by flipping a bit.
    content = bytearray(build_shard_bytes([list(range(200))], 100))
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(content[:-1]))
    content[30] ^= 1
    shard = ShardReader(io.BytesIO(content))
    assert shard.ids(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        shard.ids(0, 1)


def test_edge_case_rows_form_contiguous_stream_across_shards(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODING_SLICE_BYTES", 500)
    rows = [*EDGE_CASE_ROWS, *((1000 - n, generate_text(n, 40)) for n in range(50))]
    output_dir = str(tmp_path / "token files")
    manifest = token_files.write_token_files(
        corpus(spark, rows), output_dir, BYTE_TOKENIZER, 2, block_ids=64, shard_ids=500
    )
    assert manifest.count() > 8
    (tmp_path / "token files/shards/00000000-000000-99.tok").write_bytes(
        b"left by a lost task"
    )
    stored_rows = token_files.read_token_files(spark, output_dir).collect()
    assert sorted(
        map(tuple, stored_rows), key=lambda row: row[1]
    ) == build_expected_stream(rows)


def test_empty_corpus_writes_empty_dataset(spark, tmp_path):
    token_files.write_token_files(
        corpus(spark, []), f"{tmp_path}/tokens", BYTE_TOKENIZER, 2
    )
    assert token_files.read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_sample_corpus_round_trips(spark, sample_dir):
    stream = build_expected_stream(
        CORPUS.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in stream]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, sample_dir))
        == expected
    )
