"""Read and write compressed files of token ids, in document order.

A folder has one Parquet file per shard, with one row per block. Parquet is only a container format
that lets Spark commit and split the files on any storage. Each block is self-contained:

    "TKRC" | CRC-32 of the rest | version, vocabulary size, doc count, index bytes, CRC-32 of ids
           | deflated index: each document's id, non-null flag and length
           | range-coded ids

Integers are little-endian. The coder is reset for each block, so blocks decode independently.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.ragged import lengths_to_offsets
from shortlist.llm.range_coder import decode, encode
from shortlist.llm.tasks import (
    SMALL_BATCH_CONF,
    parse_arrow_schema,
    safe_text,
    slice_text_batches,
)
from shortlist.llm.texts import from_utf8_buffers
from shortlist.llm.tokenizer import Encoder, load_encoder
from shortlist.schema import INT, LONG, struct_of
from shortlist.session import default_conf, get_shuffle_partitions, create_local_df
from shortlist.sources.folders import replace_folder

TOKENS_PER_BLOCK = 2_000_000
BLOCK_SCHEMA = "shard int, start_in_shard long, n_ids long, block binary"

_MAGIC, _VERSION = b"TKRC", 1
_SEAL, _HEADER = "<4sI", "<5I"
_SEAL_BYTES = struct.calcsize(_SEAL)
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])
# Blocks are large and already compressed. Small row groups limit writer and reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a stored block fails validation."""


class Block(NamedTuple):
    """A group of whole documents: one index entry each, and their concatenated token ids."""

    index: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shards: int | None = None,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the ids in ascending `doc_id` order.

    A block ends after the document that brings it to at least `block_ids` tokens, so text length is
    unlimited. A null or empty text produces only the EOS token. Null `doc_id`s sort first, and rows
    with duplicate `doc_id`s are all written, ordered by text. Empty input produces a folder with no
    blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = parse_arrow_schema(BLOCK_SCHEMA)
    shared_encoder = load_encoder(spark, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        shard = TaskContext.get().partitionId()
        start = 0
        chunks = (
            _tokenise(batch, encoder, eos_id) for batch in slice_text_batches(batches)
        )
        for block in _rechunk_blocks(chunks, block_ids):
            packed = pack_block(block, max(encoder.vocabulary_size, eos_id + 1))
            yield pa.record_batch(
                [[shard], [start], [len(block.ids)], [packed]], schema
            )
            start += len(block.ids)

    # Also partition by a text prefix to avoid skew when many rows share a `doc_id`, such as null.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(
            shards or get_shuffle_partitions(spark), "doc_id", F.left("text", F.lit(32))
        )
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", safe_text())
    )
    with replace_folder(spark, path) as target, default_conf(spark, SMALL_BATCH_CONF):
        sorted_docs.mapInArrow(write_shard, BLOCK_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(target)


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`, including EOS.

    With `as_bytes`, the ids are little-endian 32-bit integers in one binary value. A corrupt block
    fails the read with `CorruptBlockError`.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shard_sizes = sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect())
    starts = accumulate((size for _, size in shard_sizes), initial=0)
    shard_starts = [(shard, start) for (shard, _), start in zip(shard_sizes, starts)]
    shard_starts_df = create_local_df(
        spark, shard_starts, struct_of(shard=INT, shard_start=LONG)
    )
    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    schema = parse_arrow_schema(ddl)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, packed in zip(batch["start"].to_pylist(), batch["block"]):
                index, ids = unpack_block(packed.as_py())
                lengths = np.ascontiguousarray(index["length"])
                offsets = lengths_to_offsets(lengths)
                if as_bytes:
                    token_ids = from_utf8_buffers(ids.astype("<u4"), 4 * offsets).cast(
                        pa.binary()
                    )
                else:
                    token_ids = pa.ListArray.from_arrays(offsets, ids)
                doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
                yield pa.record_batch(
                    [doc_ids, start + offsets[:-1], lengths, token_ids], schema
                )

    return (
        blocks.join(F.broadcast(shard_starts_df), "shard")
        .select(
            (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "block"
        )
        .mapInArrow(read_blocks, ddl)
    )


def pack_block(block: Block, vocabulary_size: int) -> bytes:
    """Serialize a block to its storage format."""
    index = zlib.compress(block.index.tobytes())
    sizes = (vocabulary_size, len(block.index), len(index))
    header = struct.pack(_HEADER, _VERSION, *sizes, _checksum(block.ids))
    body = header + index + encode(block.ids, vocabulary_size)
    return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body


def unpack_block(packed: bytes) -> Block:
    """Deserialize `pack_block` output, verifying checksums of the stored bytes and decoded ids."""
    body = memoryview(packed)[_SEAL_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_SEAL, packed) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("a block's bytes don't match their checksum")
    version, vocabulary_size, n_docs, index_bytes, checksum = struct.unpack_from(
        _HEADER, body
    )
    if version != _VERSION:
        raise CorruptBlockError(f"a block has the unknown version {version}")
    payload = body[_HEADER_BYTES:]
    index = np.frombuffer(zlib.decompress(payload[:index_bytes]), _INDEX_DTYPE, n_docs)
    ids = decode(payload[index_bytes:], int(index["length"].sum()), vocabulary_size)
    if _checksum(ids) != checksum:
        raise CorruptBlockError("a block's decoded ids don't match their checksum")
    return Block(index, ids)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def _tokenise(docs: pa.RecordBatch, encoder: Encoder, eos_id: int) -> Block:
    ids, offsets = encoder.encode(docs["text"])
    index = np.empty(len(docs), _INDEX_DTYPE)
    index["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
    index["has_id"] = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    index["length"] = np.diff(offsets) + 1
    return Block(index, np.insert(ids, offsets[1:], eos_id))


def _rechunk_blocks(chunks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    """Regroup whole documents into blocks, flushing each once it reaches `block_ids` tokens."""
    buffer, remaining = [], block_ids
    for index, ids in chunks:
        while len(ids) >= remaining:
            ends = np.cumsum(index["length"])
            last = np.searchsorted(ends, remaining)
            buffer.append(Block(index[: last + 1], ids[: ends[last]]))
            block = Block(*map(np.concatenate, zip(*buffer)))
            index = index[last + 1 :]
            ids = ids[ends[last] :]
            buffer = []
            remaining = block_ids
            yield block
        if len(ids):
            buffer.append(Block(index, ids))
            remaining -= len(ids)
    if buffer:
        yield Block(*map(np.concatenate, zip(*buffer)))
