"""Test benchmark overlap detection against a brute-force n-gram scan."""

import random

import pyarrow.parquet as pq
import pytest

from shipgauge.llm import decontamination
from shipgauge.llm.decontamination import (
    MatchConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from shipgauge.llm.queries import BENCHMARK_HITS_SQL, benchmark_hits
from tests.compare import assert_rows_equal, connect_duckdb
from tests.llm import by_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    assert_native_plan,
    make_df,
    random_text,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, TWELVE_WORDS),
    (9, "Émile's 3rd"),
    (None, "nameless"),
    (1, None),
    (2, "?!"),
]


def overlap_rows(spark, rows, items, config=MatchConfig()):
    overlap_df = compute_benchmark_overlap(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), config
    )
    return overlap_df.drop("spans")


def test_overlap_matches_hand_computed_values(spark):
    words = TWELVE_WORDS.split()
    rows = [
        (1, f"So: {', '.join(words[:11]).upper()}... and so on"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[2:])),
        (4, " ".join([*words[:5], "and", *words[5:]])),
        (5, "Émile S_3RD émile's 3rd"),
        (None, "nameless"),
        (None, "nameless"),
        (None, "harmless"),
        (6, None),
    ]
    assert_rows_equal(
        overlap_rows(spark, rows, BENCHMARK_ITEMS),
        [
            (1, 15, 11, [9, 10]),
            (2, 9, 0, []),
            (3, 10, 10, [9, 10]),
            (4, 13, 0, []),
            (5, 6, 3, [9]),
            (None, 1, 1, []),
            (None, 1, 1, []),
            (None, 1, 0, []),
            (6, 0, 0, []),
        ],
    )


@pytest.mark.parametrize(("shingle_words", "sketch_bits"), [(5, 21), (2, 1)])
def test_dense_near_misses_match_brute_force(
    spark, monkeypatch, shingle_words, sketch_bits
):
    monkeypatch.setattr(decontamination, "SKETCH_BITS", sketch_bits)
    rng = random.Random(1)

    def make_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "b", "ab"], [8, 8, 1], k=n_words))

    items = [
        (n, make_repetitive_text(length))
        for n, length in enumerate([4, 6, 7, 9, 10, 11, 15, 30, 30])
    ]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [make_repetitive_text(rng.randrange(60)) for _ in range(150)]
        )
    )
    assert_rows_equal(
        overlap_rows(spark, rows, items, MatchConfig(shingle_words=shingle_words)),
        [(doc_id, *by_definition.overlap(text, items)) for doc_id, text in rows],
    )


def test_long_text_is_scanned_without_truncation(spark):
    text = (
        f"{TWELVE_WORDS} " * 3000
        + random_text(random.Random(2), 200_000)
        + f" {TWELVE_WORDS}"
    )
    expected = [(1, 200_000 + 3001 * 12, 3001 * 12, [9, 10])]
    assert_rows_equal(overlap_rows(spark, [(1, text)], BENCHMARK_ITEMS), expected)


def test_lower_containment_threshold_tolerates_word_substitutions(spark):
    words = TWELVE_WORDS.split()[:10]
    rows = [(i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(10)]
    # Replacing one of the first or last two words changes at most two of the eight shingles.
    overlap_df = overlap_rows(
        spark, rows, [(1, " ".join(words))], MatchConfig(10, 3, 0.75)
    )
    assert {row.doc_id for row in overlap_df.collect() if row.n_hit} == {0, 1, 8, 9}


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, TWELVE_WORDS),
        (1, "clean"),
        (None, TWELVE_WORDS),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    docs_df = make_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [row for row in docs_df.collect() if row.text != TWELVE_WORDS]
    )


def test_empty_tables(spark):
    assert_rows_equal(overlap_rows(spark, [(1, TWELVE_WORDS)], []), [(1, 12, 0, [])])
    assert overlap_rows(spark, [], BENCHMARK_ITEMS).isEmpty()


def test_hits_match_reference_sql_without_python_udfs(
    spark, sample_dir, tmp_path, monkeypatch
):
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: assert_native_plan(df) or materialize(df),
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TWELVE_WORDS, "Émile's 3rd"]),
        (None, "nameless"),
    ] * 2
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        hits_df = benchmark_hits(spark, data_dir)
        assert_native_plan(hits_df)
        assert_rows_equal(
            hits_df, connect_duckdb(data_dir).execute(BENCHMARK_HITS_SQL).fetchall()
        )
