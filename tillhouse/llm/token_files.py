"""Store a corpus as compressed shards that form one stream of token ids in `doc_id` order.

A token directory contains `shards/` (see `token_shards`) and `manifest/`, a Parquet table with each
shard's offset in the stream. Each task attempt writes uniquely named shards, and the manifest only
lists those from attempts that Spark commits, so retries cannot introduce duplicates.

Tasks access the shards through `pyarrow.fs`, on a shared mount, HDFS, S3 or GCS.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from tillhouse import folders
from tillhouse.llm.arrays import sizes_to_offsets, to_binaries, to_lists
from tillhouse.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_slices,
    iter_slice_bounds,
    sanitize_text,
)
from tillhouse.llm.pieces import (
    ENCODING_SLICE_BYTES,
    PieceEncoder,
    WordSplitter,
    read_tokenizer,
)
from tillhouse.llm.tables import Corpus
from tillhouse.llm.token_shards import DOCUMENT_RECORD, ShardReader, ShardWriter
from tillhouse.operators.placement import materialize

_MANIFEST = "file string, start bigint, n_documents bigint, n_tokens bigint"
_PIECES_PER_CALL = 256


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> PieceEncoder:
    """Return one encoder per worker process, so its tasks share the cache of encoded pieces."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = WordSplitter(tokenizer, json.loads(tokenizer_json))
    model = tokenizer.model

    def encode_with_full_pipeline(pieces: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            chunk = pieces[start : start + _PIECES_PER_CALL]
            encodings = tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            yield from [encoding.ids for encoding in encodings]

    def encode(pieces: list[str]) -> Iterator[list[int]]:
        words = list(map(splitter.plain_word, pieces))
        fallback_ids = encode_with_full_pipeline(
            [piece for piece, word in zip(pieces, words) if not word]
        )
        for word in words:
            yield (
                [token.id for token in model.tokenize(word)]
                if word
                else next(fallback_ids)
            )

    return PieceEncoder(tokenizer_json, encode)


def _resolve_shard_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{uri}/shards".replace("s3a://", "s3://", 1))


def _encode_batch(
    batch: pa.RecordBatch, encoder: PieceEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = encoder.encode(batch["text"])
    records = np.empty(len(batch), DOCUMENT_RECORD)
    records["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    records["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    records["n_tokens"] = np.diff(offsets) + 1
    return records, np.insert(ids.view(np.uint32), offsets[1:], end_id)


def write_token_files(
    documents: Corpus,
    output: str,
    tokenizer: str,
    end_id: int,
    block_ids: int = 2**16,
    shard_ids: int = 2**27,
) -> DataFrame:
    """Tokenize the texts, append `end_id` to each, and write them in ascending `doc_id` order.

    Returns the manifest. A null or empty text is encoded as just `end_id`. Null document ids sort
    first, and ties are broken by text. A task rolls over to a new shard once the current one has
    at least `shard_ids` tokens.

    Texts are never truncated, and may span blocks but not shards. Duplicate rows are preserved,
    other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer)
    texts_df = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    # A text prefix spreads out rows that share an id while keeping the sampled range bounds small.
    partitioned_df = texts_df.repartitionByRange("doc_id", substring("text", 1, 32))
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")

    with folders.publishing(spark, output) as staging:
        folders.create(spark, f"{staging}/shards")
        uri = folders.get_qualified_path(spark, staging)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            (file_system, shard_dir), task = _resolve_shard_dir(uri), TaskContext.get()
            encoded_batches = (
                _encode_batch(batch, _get_encoder(tokenizer_json), end_id)
                for batch in batches
            )
            for shard_index, first_batch in enumerate(encoded_batches):
                file_name = f"{task.partitionId():08d}-{shard_index:06d}-{task.taskAttemptId()}.tok"
                with file_system.open_output_stream(f"{shard_dir}/{file_name}") as file:
                    writer = ShardWriter(file, block_ids)
                    for records, ids in chain([first_batch], encoded_batches):
                        writer.append(records, ids)
                        if writer.n_tokens >= shard_ids:
                            break
                    writer.finish()
                yield [file_name], [writer.n_documents], [writer.n_tokens]

        schema = "file string, n_documents bigint, n_tokens bigint"
        shards_df = materialize(
            map_slices(sorted_df, write_shards, schema, ENCODING_SLICE_BYTES)
        )
        # The unpartitioned window is safe because there is only one row per shard.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        manifest = shards_df.select(
            "file", start.alias("start"), "n_documents", "n_tokens"
        )
        manifest.write.parquet(f"{staging}/manifest")
    return read_manifest(spark, output)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a token directory as `doc_id`, `start` (offset in the stream), `n_tokens` and `ids`.

    If `packed` is true, `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    uri = folders.get_qualified_path(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_shard(file_name: str, shard_start: int) -> Iterator[Columns]:
        file_system, shard_dir = _resolve_shard_dir(uri)
        with file_system.open_input_file(f"{shard_dir}/{file_name}") as file:
            reader = ShardReader(file)
            doc_offsets = sizes_to_offsets(reader.documents["n_tokens"])
            for start, end in iter_slice_bounds(
                reader.documents["n_tokens"], SLICE_BYTES
            ):
                records, offsets = (
                    reader.documents[start:end],
                    doc_offsets[start : end + 1],
                )
                ids = reader.ids(int(offsets[0]), int(offsets[-1]))
                yield (
                    pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                    shard_start + offsets[:-1],
                    np.diff(offsets),
                    (to_binaries if packed else to_lists)(ids, offsets - offsets[0]),
                )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(shard["file"], shard["start"])

    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_slices(
        manifest.repartition(max(manifest.count(), 1)), read_shards, schema
    )
