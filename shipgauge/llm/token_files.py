"""Read and write a corpus as a single stream of token ids, stored in range-coded blocks.

A token folder holds two Parquet tables, so Spark's own writers handle the commit on any file system
and tolerate executor loss. ``blocks`` has one row per block: its document ids, document lengths,
and token ids encoded by ``range_coder``. ``shards`` has one row per write task, with the stream
offset of its first token. It is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipgauge.llm.arrays import (
    build_binary_array,
    flatten_list_array,
    lengths_to_offsets,
)
from shipgauge.llm.columns import text_key, sanitize_text
from shipgauge.llm.range_coder import decode_block, encode_block
from shipgauge.llm.tasks import map_partitions
from shipgauge.llm.word_cache import WordCache

BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, coded_ids binary"
)
SHARD_SCHEMA = "shard int, shard_start bigint, n_tokens bigint"

_ENCODE_BATCH_SIZE = 2048
_SLICE_BYTES = 4 << 20
# Rows hold megabytes of incompressible data, so keep row groups small and check size on every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that never pads, truncates or adds special tokens.

    Special-token strings are encoded as plain text, so a document cannot inject a control token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        """The word cache, or None if the tokenizer's splitting rules are incompatible with it."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_cacheable = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        return WordCache(self._encode) if is_cacheable else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            texts[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return [
            enc.ids
            for batch in batches
            for enc in encode(batch, add_special_tokens=False)
        ]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            return self._cache.encode(texts)
        return pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents, emitting each batch once it has at least ``block_tokens`` tokens."""
    buffer: list[pa.RecordBatch] = []
    remaining_tokens = block_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            chunk = batch.slice(
                0, int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1
            )
            buffer.append(chunk)
            remaining_tokens -= cumulative_tokens[chunk.num_rows - 1]
            batch = batch.slice(chunk.num_rows)
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], block_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[list]:
    encoded_batches = (
        pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.encode_all(batch["text"])}
        )
        for batch in batches
    )
    shard_id = TaskContext.get().partitionId()
    start = 0
    for block in _rebatch_into_blocks(encoded_batches, block_tokens):
        values, offsets = flatten_list_array(block["ids"])
        ids = np.insert(values.to_numpy(), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        row = (
            shard_id,
            start,
            len(ids),
            block["doc_id"].to_pylist(),
            lengths,
            encode_block(ids),
        )
        yield [[value] for value in row]
        start += len(ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize documents and write their token ids to a new folder in ascending ``doc_id`` order.

    Each document ends with ``end_id``; null or empty text produces only that token. A block holds
    whole documents and is flushed once it reaches ``block_tokens`` tokens. Rows are not
    deduplicated: those sharing a ``doc_id`` are ordered by text hash, and null ids sort last.
    Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), "text_key"
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_key(), sanitize_text().alias("text")
    )
    blocks_df = map_partitions(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        lambda batches: _encode_shard(batches, encoder.value, end_id, block_tokens),
        BLOCK_SCHEMA,
        _SLICE_BYTES,
    )
    blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{folder}/blocks")

    written_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    shards_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.select("shard", start.alias("shard_start"), "n_tokens").write.parquet(
        f"{folder}/shards"
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        ids = decode_block(block["coded_ids"])
        offsets = lengths_to_offsets(block["lengths"])
        if offsets[-1] != len(ids):
            raise ValueError(
                "the lengths of a block's documents do not add up to its ids"
            )
        packed_ids = build_binary_array(ids.view(np.uint8), offsets * ids.itemsize)
        yield [
            block["doc_ids"],
            block["start"] + offsets[:-1],
            block["lengths"],
            packed_ids,
        ]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``packed_ids``.

    Token ids include the end id and are packed as little-endian unsigned 32-bit integers. A corrupt
    block fails the job.
    """
    # Small enough to broadcast: at most one shard per shuffle partition of the writing session.
    shards_df = F.broadcast(spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards"))
    blocks_df = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shards_df, "shard")
    )
    with_offsets_df = blocks_df.selectExpr(
        "shard_start + start_in_shard AS start", "doc_ids", "lengths", "coded_ids"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    return map_partitions(with_offsets_df, _decode_blocks, schema)
