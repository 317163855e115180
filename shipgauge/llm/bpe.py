"""Byte-level BPE encoding and decoding for DataFrames.

Encoding applies merges with a lazily determinised transducer (``merge_transducer``), and decoding
passes token bytes through an incremental UTF-8 decoder (``utf8_stream``). Neither needs a shuffle.
The vocabulary is broadcast, and each worker reuses and extends its transducer across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.arrays import flatten_binary_array, packed_ids
from shipgauge.llm.columns import sanitize_text
from shipgauge.llm.merge_transducer import MergeTransducer
from shipgauge.llm.tasks import map_column
from shipgauge.llm.utf8_stream import Utf8StreamDecoder
from shipgauge.llm.vocabularies import read_ranks
from shipgauge.llm.word_cache import SPLIT_PATTERN, WordCache

_PRETOKENIZER_PATTERN = regex.compile(SPLIT_PATTERN)
_IDS_PER_CHUNK = 16_384
# Each slice scans the whole word cache once, so larger slices amortize the cost.
_SLICE_BYTES = 4 << 20


class ByteBpe:
    """Byte-level BPE tokenizer that uses merge ranks as token ids. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(lambda words: list(map(self.encode, words)))

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.large_binary()
        )

    def encode(self, text: str) -> list[int]:
        encode_piece = self._transducer.encode
        return [
            rank
            for piece in _PRETOKENIZER_PATTERN.findall(text)
            for rank in encode_piece(piece.encode())
        ]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode_stream(
        self, chunks: Iterable[Sequence[int] | pa.Array]
    ) -> Iterator[str]:
        """Incrementally yield the decoded text for each chunk of ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            tokens = self._tokens.take(pa.array(ids, pa.int32()))
            if tokens.null_count:
                raise IndexError("an id is null or not in the vocabulary")
            yield decoder.feed(flatten_binary_array(tokens)[0].tobytes())
        yield decoder.finish()

    def decode(self, ids: Sequence[int] | pa.Array) -> str:
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        return "".join(
            self.decode_stream(ids[start : start + _IDS_PER_CHUNK] for start in starts)
        )

    def decode_all(self, id_lists: pa.Array) -> list[str]:
        return [self.decode(ids.values) if ids.is_valid else "" for ids in id_lists]


def _map_with_tokenizer(
    df: DataFrame,
    input_col: Column,
    ranks_path: str,
    batch_fn: Callable[[ByteBpe, pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(
        ByteBpe(read_ranks(ranks_path))
    )
    return map_column(
        df,
        input_col,
        lambda values: batch_fn(broadcast_bpe.value, values),
        schema,
        keep,
        _SLICE_BYTES,
    )


def encode_texts(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text, returning the ``keep`` columns, ``n_tokens``, ``ids`` and ``is_lossless``.

    ``is_lossless`` is true if decoding reproduces the text. Every row is encoded independently and
    without truncation, including duplicates and rows with no id. Null or empty text produces no
    tokens. Special token strings are encoded as ordinary text.
    """

    def encode_batch(bpe: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode_all(texts)
        decoded = pa.array(bpe.decode_all(ids), texts.type)
        return [ids.value_lengths(), ids, pc.equal(texts, decoded)]

    schema = "n_tokens bigint, ids array<int>, is_lossless boolean"
    return _map_with_tokenizer(
        docs, sanitize_text(), ranks_path, encode_batch, schema, keep
    )


def decode_ids(
    df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and ``text``.

    A null or empty list decodes to an empty string, and invalid UTF-8 bytes to U+FFFD. A null or
    out-of-vocabulary id fails the job, since it indicates a vocabulary mismatch.
    """

    def decode_batch(bpe: ByteBpe, id_lists: pa.Array) -> list[list[str]]:
        return [bpe.decode_all(id_lists)]

    return _map_with_tokenizer(
        df,
        F.col("ids").cast("array<int>"),
        ranks_path,
        decode_batch,
        "text string",
        keep,
    )


def round_trip(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass, returning ``packed_ids`` and the ``decoded`` text.

    Combines ``encode_texts`` and ``decode_ids``. The ids are packed as little-endian uint32.
    """

    def round_trip_batch(bpe: ByteBpe, texts: pa.Array) -> list:
        ids = bpe.encode_all(texts)
        return [packed_ids(ids), bpe.decode_all(ids)]

    return _map_with_tokenizer(
        docs,
        sanitize_text(),
        ranks_path,
        round_trip_batch,
        "packed_ids binary, decoded string",
        keep,
    )
