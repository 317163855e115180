"""Tests that token IDs round-trip through token files and match the tokenizer output."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipgauge.llm.queries import TOKENIZER_FILE, token_file_checksums
from shipgauge.llm.range_coder import (
    MAX_TOKEN_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from shipgauge.llm.token_files import TextEncoder, read_token_files, write_token_files
from shipgauge.llm.vocabularies import resolve_vocabulary_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, read_sample_rows

RNG = np.random.default_rng(1)
STREAMS = {
    "empty": np.array([], int),
    "one id": np.array([MAX_TOKEN_ID]),
    "constant": np.full(20_000, 7),
    "top of the range": np.full(3000, MAX_TOKEN_ID),
    "uniform": RNG.integers(0, MAX_TOKEN_ID + 1, 10_001),
    "skewed": RNG.zipf(1.3, 200_003) % 50_000,
    "surprise after certainty": np.r_[np.zeros(499, int), 49_999],
    **{f"{n} ids": RNG.integers(0, 3, n) for n in (2, 499, 500, 501, 1001)},
}


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bits_per_id(ids):
    return 8 * len(encode_block(ids)) / len(ids)


@pytest.mark.parametrize("name", STREAMS)
def test_block_round_trip(name):
    assert np.array_equal(decode_block(encode_block(STREAMS[name])), STREAMS[name])


def test_compression_rate_for_each_context_order():
    rng = np.random.default_rng(2)
    low_cardinality_ids = rng.choice([5, 50, 500, 5000], 300_000)
    assert bits_per_id(low_cardinality_ids) < 2.6

    # Eight random bits, followed by an ID predictable only from order-1 or order-2 context.
    first, second = rng.integers(0, 256, (2, 300_000))
    assert bits_per_id(np.column_stack([first, 256 + first]).ravel()) < 5.2
    first, second = first % 16, 16 + second % 16
    assert (
        bits_per_id(np.column_stack([first, second, 32 + 16 * first + second]).ravel())
        < 4.6
    )


def test_detects_truncated_or_corrupt_blocks():
    block = encode_block(STREAMS["501 ids"])
    # Deliberately corrupt the block at every offset, by truncation and by flipping a bit.
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


@pytest.mark.parametrize("wrong", [-1, MAX_TOKEN_ID + 1])
def test_rejects_out_of_range_token_ids(wrong):
    with pytest.raises(ValueError, match="token ids"):
        encode_block(np.array([1, wrong]))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(1)
    pieces = [*"aZé1'st.\n\t\r\xa0\u2003\u3000\x85\x1c—ệ", " ", " ", "  ", "'ll", "😀"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(pieces, k=12)) for _ in range(3000)
    ]
    with open(resolve_vocabulary_path(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    assert encoder.encode_all(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, name
    )


def test_edge_case_rows_are_written_in_order_across_shards_and_blocks(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 40) for _ in range(60)),
    ]
    rows = [*enumerate(texts, -5), (500, "twice"), (500, "twice"), (None, "no id")]
    docs_df = make_df(spark, rng.sample(rows, len(rows)))
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_vocabulary_path(TOKENIZER_FILE),
        9,
        block_tokens=300,
    )

    expected, offset = [], 0
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        expected.append(
            (doc_id, offset, len(ids) + 1, np.array([*ids, 9], "<u4").tobytes())
        )
        offset += len(ids) + 1
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    shards = [row.shard for row in spark.read.parquet(f"{tmp_path}/blocks").collect()]
    assert len(shards) > len(set(shards)) > 1


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    args = make_df(spark, []), str(tmp_path), resolve_vocabulary_path(TOKENIZER_FILE)
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    valid_path = f"{tmp_path}/whole"
    corrupt_path = f"{tmp_path}/damaged"
    write_token_files(
        make_df(spark, [(1, "some text")]),
        valid_path,
        resolve_vocabulary_path(TOKENIZER_FILE),
    )
    spark.read.parquet(f"{valid_path}/shards").write.parquet(f"{corrupt_path}/shards")
    # Deliberately corrupted for the test.
    blocks_df = spark.read.parquet(f"{valid_path}/blocks")
    blocks_df = blocks_df.withColumn(
        "coded_ids", F.overlay("coded_ids", F.lit(b"??"), 26)
    )
    blocks_df.write.parquet(f"{corrupt_path}/blocks")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, corrupt_path).collect()


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected, offset = [], 0
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_rows_equal(token_file_checksums(spark, sample_dir), expected)
