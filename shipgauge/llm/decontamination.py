"""Benchmark decontamination via a prefix-filtered set similarity join, using built-in functions.

Each window of a benchmark item is a set of positional word shingles. A document span of the same
length matches if it has enough of those shingles at the same offsets. A match that needs t of m
shingles must include one of any m - t + 1, so only the rarest m - t + 1 (the window's prefix) are
joined. Length and position filters prune the candidates, and the rest are verified word by word.

The corpus is scanned once and full texts are never shuffled: a bounded Bloom filter of the
benchmark's shingles selects candidate positions, each with a few words of context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.columns import (
    ROW_KEY,
    ascii_lower,
    text_key,
    sanitize_text,
    join_on_row_key,
)
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter has at most 2^21 (slot, bits) rows, regardless of benchmark size.
SKETCH_BITS = 21


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage.

    Every ``window_words`` consecutive words of an item form a window; a shorter item is a single
    window. A document span matches if at least the fraction ``min_containment`` of the window's
    shingles appear at the same offsets. The default of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "a shingle needs at least one word, and no more than a window has"
            )
        if not 0 < self.min_containment <= 1:
            raise ValueError("the containment must be above 0 and at most 1")


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD_PATTERN), 0)


def _hash_shingle(words_col: str, start: Column, matching: MatchConfig) -> Column:
    """Hash the shingle at ``start``, taking its word count from the ``width`` column."""
    offsets = range(matching.shingle_words)
    return F.xxhash64(
        *(F.when(F.col("width") > n, F.get(words_col, start + n)) for n in offsets)
    )


def _bloom_slot() -> Column:
    return F.shiftrightunsigned("shingle", 64 - SKETCH_BITS)


def _bloom_mask() -> Column:
    """Return the three bits a shingle sets in its 64-bit slot of the blocked Bloom filter."""
    bits = (
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (0, 6, 12)
    )
    return F.expr(" | ".join(bits))


def _extract_benchmark_windows(
    benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return distinct (``window``, ``item_id``) pairs, where each window is an array of words."""
    items = benchmark.select("item_id", _words().alias("words")).where(
        "size(words) > 0"
    )
    last_start = F.greatest(F.size("words") - matching.window_words + 1, F.lit(1))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    window = F.slice("words", F.col("start"), matching.window_words)
    return starts.select(window.alias("window"), "item_id").distinct()


def _extract_window_shingles(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Explode windows into ``shingle``, ``offset``, ``width`` and the count ``needed`` to match."""
    width = F.least(F.size("window"), F.lit(matching.shingle_words))
    n_shingles = F.size("window") - width + 1
    min_overlap = F.greatest(
        F.ceil(F.round(n_shingles * matching.min_containment, 9)), F.lit(1)
    )
    exploded = (
        windows.select("window")
        .distinct()
        .select(
            "window",
            width.alias("width"),
            min_overlap.cast("int").alias("needed"),
            F.explode(F.sequence(F.lit(0), n_shingles - 1)).alias("offset"),
        )
    )
    return exploded.withColumn(
        "shingle", _hash_shingle("window", F.col("offset"), matching)
    )


def _find_candidate_hits(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int], matching: MatchConfig
) -> DataFrame:
    """Return positions that pass the Bloom filter, plus one ``is_head`` row per input row."""
    bloom = shingles.groupBy(_bloom_slot().alias("slot")).agg(
        F.bit_or(_bloom_mask()).alias("bits")
    )
    position = F.col("position")
    doc_shingles = (
        docs.select("doc_id", text_key(), _words().alias("words"))
        .withColumn("width", F.explode_outer(F.lit(list(widths))))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("shingle", _hash_shingle("words", position, matching))
    )
    in_bloom = F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    probed = doc_shingles.join(
        F.broadcast(bloom), (_bloom_slot() == F.col("slot")) & in_bloom, "left"
    )
    is_hit = F.col("slot").isNotNull()
    is_head = (F.coalesce(position, F.lit(0)) == 0) & (F.col("width") == widths[0])
    n_before = F.least(position, F.lit(matching.window_words - matching.shingle_words))
    context = F.slice(
        "words", position - n_before + 1, n_before + matching.window_words
    )
    return probed.where(is_hit | is_head).select(
        *ROW_KEY,
        F.size("words").alias("n_words"),
        is_head.alias("is_head"),
        "position",
        F.when(is_hit, F.col("shingle")).alias("shingle"),
        n_before.alias("before"),
        F.when(is_hit, context).alias("context"),
    )


def _select_prefix_shingles(shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's rarest shingles in the corpus; any match must contain at least one."""
    frequencies = hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(
        F.zeroifnull("frequency").alias("frequency"), "shingle", "offset"
    )
    ordered = (
        skew_safe_join(shingles, frequencies, "shingle")
        .groupBy("window", "width", "needed")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("shingles"))
    )
    prefix = F.slice("shingles", 1, F.size("shingles") - F.col("needed") + 1)
    return ordered.select("window", "width", "needed", F.inline(prefix)).where(
        "frequency > 0"
    )


def _verify_matches(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified ``window`` match with its word offsets [``start``, ``end``)."""
    length, width = F.size("window"), F.col("width")
    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidates = skew_safe_join(hits, prefixes, "shingle", "inner").where(
        is_long_enough & in_bounds
    )

    def matches_at(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", F.col("before") - F.col("offset") + offset + 1, width
        )
        return doc_shingle == F.slice("window", offset + 1, width)

    overlap = F.size(F.filter(F.sequence(F.lit(0), length - width), matches_at))
    return candidates.where(F.when(in_bounds, overlap) >= F.col("needed")).select(
        *ROW_KEY, "window", start.alias("start"), (start + length).alias("end")
    )


def _find_matches(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's key and ``n_words``, and all verified matches."""
    shingles = materialize(_extract_window_shingles(windows, matching))
    # Items shorter than a shingle add narrower ones, so there are at most `shingle_words` widths.
    widths = shingles.agg(F.collect_set("width")).first()[0] or [matching.shingle_words]
    scanned = materialize(_find_candidate_hits(docs, shingles, widths, matching))
    hits = scanned.where("shingle IS NOT NULL")
    word_counts = scanned.where("is_head").select(*ROW_KEY, "n_words")
    return word_counts, _verify_matches(
        hits, materialize(_select_prefix_shingles(shingles, hits))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(total.alias("total"), end.alias("end"))

    return F.aggregate(spans, F.expr("named_struct('total', 0, 'end', 0)"), merge_span)[
        "total"
    ]


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans`` and ``item_ids`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized with
    ``WORD_PATTERN`` after lowercasing A-Z, so null or empty text yields no words, matches or
    windows. ``n_hit`` counts the words covered by any match. Duplicate rows and rows with a null
    ID each get their own result. ``item_ids`` is deduplicated; items with a null ID still match
    but are not listed.
    """
    windows = materialize(_extract_benchmark_windows(benchmark, matching))
    word_counts, matches = _find_matches(docs, windows, matching)
    doc_matches = (
        skew_safe_join(matches, windows, "window", "inner")
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return skew_safe_join(word_counts, doc_matches, ROW_KEY, nulls_match=True).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.zeroifnull(_count_covered_words(F.col("spans"))).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``compute_benchmark_overlap`` would find a match, keeping all columns."""
    _, matches = _find_matches(
        docs, _extract_benchmark_windows(benchmark, matching), matching
    )
    contaminated_keys = materialize(matches.select(*ROW_KEY).distinct())
    return join_on_row_key(docs, contaminated_keys, "left_anti").select("row.*")
