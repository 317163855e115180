"""Passage deduplication using a sliding window of consecutive sentences.

Every sentence starts a span of several sentences. Spans are hashed and joined across the whole
corpus, and every sentence in a previously seen span is removed. That join uses only hashes and span
indices; the texts are joined to the indices of their duplicate spans once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shipgauge.llm.arrays import flatten_list_array, lengths_to_offsets
from shipgauge.llm.columns import ROW_KEY, text_key, sanitize_text, join_on_row_key
from shipgauge.llm.tasks import map_column, map_partitions
from shipgauge.operators.joins import skew_safe_join

_PLAIN, _BLANK, _STOP, _WIDE_STOP, _CLOSER, _CLAUSE_MARK = range(6)
_PUNCTUATION_BY_CLASS = {
    _STOP: ".!?…",
    _WIDE_STOP: "。！？",
    _CLOSER: "\"'”’»)]",
    _CLAUSE_MARK: ",;:",
}
_CLASS_BY_PUNCTUATION = {
    char: char_class
    for char_class, chars in _PUNCTUATION_BY_CLASS.items()
    for char in chars
}
_CHAR_CLASSES = np.array(
    [
        _BLANK if char.isspace() else _CLASS_BY_PUNCTUATION.get(char, _PLAIN)
        for char in map(chr, range(1 << 16))
    ],
    np.uint8,
)
_WORD_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_HASH_BITS = 24
# 96 bits make collisions unlikely even for trillions of spans, and shuffle 25% less than all 128.
_SPAN_HASH_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])


@dataclass(frozen=True)
class SpanConfig:
    """Span size and sentence splitting settings.

    A span is the shortest sequence with at least ``sentences`` sentences and ``min_words`` words.
    The word minimum prevents short sentences from matching by chance. Sentences longer than
    ``run_on_words`` words are split: every window of that many words breaks at clause punctuation,
    or else after the word with the minimum hash. These content-defined boundaries depend only on
    nearby words, so copies of a passage split identically, even mid-sentence or without punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    run_on_words: int = 12

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.run_on_words) < 1:
            raise ValueError("all counts of a span rule must be at least 1")

    @property
    def assured_words(self) -> int:
        """The passage length at which copies are guaranteed to share a span in any context.

        Copies split identically except for ``run_on_words`` words at each end. With the default
        settings, this length is 49 words.
        """
        span_words = max(self.min_words, (self.sentences - 1) * self.run_on_words + 1)
        return span_words + 2 * self.run_on_words


class Sentences(NamedTuple):
    """Sentences in a batch of texts. Each has at least one word and extends to the next sentence.

    Attributes:
        rows, starts, ends: Each sentence's text index, and its offsets within that text.
        words_before: The number of words before each sentence, followed by the total word count.
        wording: The code points of all words, with the high bit set on each word's last one.
        wording_before: Like ``words_before``, but counting code points in ``wording``.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words_before: np.ndarray
    wording: np.ndarray
    wording_before: np.ndarray


def _sliding_argmin(costs: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum cost in each sliding window, taking the first on ties."""
    minima = costs << 32 | np.arange(len(costs))
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def split_sentences(texts: Sequence[str], run_on_words: int) -> Sentences:
    """Split texts at line breaks, full-width sentence terminators and word-final terminators.

    Sentences longer than ``run_on_words`` words are split further; see ``SpanConfig``.
    """
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    classes = _CHAR_CLASSES.take(code_points, mode="clip")
    is_word_char = classes != _BLANK
    is_word_end = is_word_char & (~np.roll(is_word_char, -1) | (classes == _WIDE_STOP))
    word_ends = np.flatnonzero(is_word_end)
    word_starts = np.flatnonzero(is_word_char & np.roll(is_word_end | ~is_word_char, 1))
    chars = code_points[is_word_char]
    word_offsets = lengths_to_offsets(word_ends - word_starts + 1)
    word_sums = np.add.reduceat(chars, word_offsets[:-1], dtype=np.uint32)
    word_hashes = (word_sums * _WORD_HASH_MULTIPLIER >> 32 - _WORD_HASH_BITS).astype(
        np.int64
    )
    chars[word_offsets[1:] - 1] |= 1 << 31

    end_class = np.where(
        classes[word_ends] == _CLOSER, classes[word_ends - 1], classes[word_ends]
    )
    is_break = np.r_[True, (end_class == _STOP) | (end_class == _WIDE_STOP)]
    is_break[np.searchsorted(word_ends, np.flatnonzero(code_points == ord("\n")))] = (
        True
    )
    break_costs = np.select([is_break[1:], end_class == _CLAUSE_MARK], [0, 1], 2)
    is_break[
        1 + _sliding_argmin(break_costs << _WORD_HASH_BITS | word_hashes, run_on_words)
    ] = True

    breaks = np.flatnonzero(is_break)
    starts = word_starts[breaks[:-1]]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts, len(code_points))[1:], offsets[rows + 1] - 1)
    text_starts = offsets[rows]
    return Sentences(
        rows,
        starts - text_starts,
        ends - text_starts,
        breaks,
        chars,
        word_offsets[breaks],
    )


class Spans(NamedTuple):
    """Spans in a batch of texts.

    Attributes:
        rows, numbers: Each span's text index, and its zero-based index among that text's spans.
        starts, ends: The span's offsets within the text.
        hashes: The hash of the span's words.
        is_echo: Whether the span duplicates an earlier span in the same text.
    """

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    is_echo: np.ndarray


def hash_spans(texts: Sequence[str], rule: SpanConfig) -> Spans:
    sents = split_sentences(texts, rule.run_on_words)
    min_word_stops = np.searchsorted(
        sents.words_before, sents.words_before[:-1] + rule.min_words
    )
    stops = np.maximum(min_word_stops, np.arange(len(sents.rows)) + rule.sentences)
    starts = np.flatnonzero(
        stops <= np.searchsorted(sents.rows, sents.rows, side="right")
    )
    rows, stops = sents.rows[starts], stops[starts]

    chars = memoryview(sents.wording)
    bounds = zip(
        sents.wording_before[starts].tolist(), sents.wording_before[stops].tolist()
    )
    digests = b"".join([xxh3_128_digest(chars[start:end]) for start, end in bounds])
    hashes = np.frombuffer(digests, _SPAN_HASH_DTYPE)
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[np.unique(hashes["high"] + rows, return_index=True)[1]] = False
    indices = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return Spans(
        rows, indices, sents.starts[starts], sents.ends[stops - 1], hashes, is_duplicate
    )


def _iter_distinct_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanConfig
) -> Iterator[list]:
    """Yield the first occurrence of each span per row. Duplicates within a row need no join."""
    for batch in batches:
        spans = hash_spans(batch["text"].to_pylist(), rule)
        distinct = Spans(*(column[~spans.is_echo] for column in spans))
        keys = batch.select(ROW_KEY).take(distinct.rows).columns
        yield [*keys, distinct.hashes["high"], distinct.hashes["low"], distinct.numbers]


def _find_duplicate_spans(docs: DataFrame, rule: SpanConfig) -> DataFrame:
    """Collect the indices of each text's spans that occur in an earlier document, as ``lost``."""
    texts = docs.select("doc_id", text_key(), sanitize_text().alias("text"))
    schema = "doc_id bigint, text_key bigint, high bigint, low int, number int"
    spans = map_partitions(texts, partial(_iter_distinct_spans, rule=rule), schema)
    hash_stats = spans.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("occurrences")
    )
    repeated = hash_stats.where("occurrences > 1").drop("occurrences")
    duplicates = skew_safe_join(spans, repeated, ["high", "low"], "inner").where(
        "NOT doc_id <=> first_doc"
    )
    return duplicates.groupBy(*ROW_KEY).agg(F.collect_set("number").alias("lost"))


def _remove_spans(rows: pa.StructArray, rule: SpanConfig) -> list[list]:
    """Remove cross-document and within-document duplicate spans from each text.

    Return the remaining texts, the removed character counts and the merged removed ranges.
    """
    texts = rows.field("text").to_pylist()
    spans, (dup_indices, offsets) = hash_spans(texts, rule), flatten_list_array(
        rows.field("lost")
    )
    first_spans = np.searchsorted(spans.rows, np.arange(len(texts)))
    drop_mask = spans.is_echo.copy()
    drop_mask[first_spans.repeat(np.diff(offsets)) + dup_indices.to_numpy()] = True

    removed: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row, start, end in np.column_stack([spans.rows, spans.starts, spans.ends])[
        drop_mask
    ].tolist():
        if removed[row] and start <= removed[row][-1][1]:
            start, _ = removed[row].pop()
        removed[row].append((start, end))

    def remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
        bounds = [0, *chain(*ranges), len(text)]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    deduped = list(map(remove_ranges, texts, removed))
    return [
        deduped,
        [len(text) - len(result) for text, result in zip(texts, deduped)],
        removed,
    ]


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed_spans``.

    Spans match if they have the same words, ignoring whitespace between them. The first occurrence
    is the earliest one in the lowest ``doc_id``, so repeats within a document are also removed, even
    where they overlap it. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result; null ids sort last. Null text becomes an empty string, and
    text shorter than a span is kept in full. Offsets are zero-based code point positions in the
    original text, with ``end`` exclusive.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    joined = join_on_row_key(texts, _find_duplicate_spans(texts, rule))
    input_col = F.struct(sanitize_text("row.text").alias("text"), "lost")
    schema = "text string, removed_chars bigint, removed_spans array<struct<start: int, end: int>>"
    return map_column(
        joined, input_col, partial(_remove_spans, rule=rule), schema, ["doc_id"]
    )
