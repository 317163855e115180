"""Test BPE encoding against naive merging and tiktoken, and decoding against Python's codec."""

import codecs
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from shipgauge.llm import bpe
from shipgauge.llm.merge_transducer import START_STATE, MergeTransducer
from shipgauge.llm.queries import RANKS_FILE, bpe_digests
from shipgauge.llm.utf8_stream import Utf8StreamDecoder
from shipgauge.llm.vocabularies import read_ranks, resolve_vocabulary_path
from shipgauge.llm.word_cache import WordCache
from shipgauge.operators.frames import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.by_definition import library_encoding
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, read_sample_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
PIECES = [
    *"aZé1'st.=\n\t\r\xa0\u2003\u3000\x85\x1c—ệ語",
    " ",
    " ",
    "  ",
    "'ll",
    "😀",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(RANKS_FILE))


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [(parts[i] + parts[i + 1], i) for i in range(len(parts) - 1)]
        candidates = [
            (ranks[merged], i, merged) for merged, i in pairs if merged in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i, merged = min(candidates)
        parts[i : i + 2] = [merged]


def test_transducer_matches_reference_for_arbitrary_ranks():
    rng = random.Random(1)
    for _ in range(150):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
        )
        ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
        transducer = MergeTransducer(ranks, max_arcs=rng.choice([4, 1000]))
        for length in range(30):
            piece = bytes(rng.choices(b"abc", k=length))
            assert transducer.encode(piece) == reference_bpe_encode(piece, ranks)


@pytest.mark.parametrize("unit", [b"a", b"=", b"-", b"the", b"0", b"nationalis"])
def test_lookahead_and_state_count_are_bounded(ranks, unit):
    transducer = MergeTransducer(ranks)
    state = START_STATE
    max_lookahead = 0
    for byte in unit * 5000:
        state, _ = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state[0]))
    assert (
        max_lookahead <= 2 * max(map(len, ranks))
        and transducer.step.cache_info().currsize < 500
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(PIECES, k=12)) for _ in range(3000)]
    encoded = bpe.ByteBpe(read_ranks(resolve_vocabulary_path(name))).encode_all(
        pa.array(texts)
    )
    assert encoded.to_pylist() == [
        library_encoding(name).encode_ordinary(t or "") for t in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids():
    rng = random.Random(3)
    encode = library_encoding().encode_ordinary
    cache = WordCache(lambda words: list(map(encode, words)), max_bytes=2000)
    for _ in range(20):
        texts = [random_text(rng, 30, "abc") for _ in range(5)]
        sliced = pa.array(["cut off", *texts])[1:]
        assert cache.encode(sliced).to_pylist() == list(map(encode, texts))


def test_stream_decoder_matches_python_across_chunk_boundaries():
    rng = random.Random(4)
    # Intentionally invalid UTF-8: unexpected or missing continuation bytes, surrogates, overlong forms.
    pieces = [char.encode() for char in "aé語😀"]
    pieces += [bytes([byte]) for byte in b"\x80\x90\xa0\xc0\xe0\xed\xf0\xf4"]
    for _ in range(2000):
        data, decoder, chunk_size = (
            b"".join(rng.choices(pieces, k=8)),
            Utf8StreamDecoder(),
            rng.randint(1, 4),
        )
        parts = [
            decoder.feed(data[i : i + chunk_size])
            for i in range(0, len(data), chunk_size)
        ]
        assert "".join(parts) + decoder.finish() == codecs.decode(
            data, errors="replace"
        )


def test_character_is_emitted_with_its_last_token(ranks):
    tokenizer = bpe.ByteBpe(ranks)
    ids = [[ranks[bytes([byte])]] for byte in "a😀".encode() + b"\xc3"]
    assert list(tokenizer.decode_stream(ids)) == ["a", "", "", "", "😀", "", "\ufffd"]
    for invalid_id in (-1, 50_256, None):
        with pytest.raises(IndexError):
            tokenizer.decode([1, invalid_id])


def test_edge_case_rows_round_trip(spark):
    long_texts = [random_text(random.Random(5), 20_000), "ab" * 100_000, " " * 50_000]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "twice"), (None, "twice")]
    path = resolve_vocabulary_path(RANKS_FILE)
    encode = library_encoding().encode_ordinary
    encoded_df = bpe.encode_texts(
        make_df(spark, rows), path, keep=["doc_id", "ids", "a.b"]
    )
    token_rows = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        encoded_df, [(doc_id, "a.b", len(ids), ids, True) for doc_id, ids in token_rows]
    )
    tokens_df = create_literal_df(
        spark, [*token_rows, (-1, None)], "doc_id bigint, ids array<bigint>"
    )
    assert_rows_equal(
        bpe.decode_ids(tokens_df, path),
        [(n, text or "") for n, text in [*rows, (-1, "")]],
    )
    assert bpe.round_trip(make_df(spark, []), path).isEmpty()


def test_invalid_utf8_bytes_are_replaced(spark):
    # Intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert (
        bpe.round_trip(docs_df, resolve_vocabulary_path(RANKS_FILE)).first().decoded
        == "a\ufffd"
    )


def test_sample_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(library_encoding().encode_ordinary(text), "<u4")
        expected.append(
            (doc_id, len(ids), *(sha256(x).hexdigest() for x in (ids, text.encode())))
        )
    assert_rows_equal(bpe_digests(spark, sample_dir), expected)
