"""Test that duplicate lines are kept only in the first document that contains them."""

import random

import pyarrow.parquet as pq

from shipgauge.llm import line_dedup
from shipgauge.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from shipgauge.llm.queries import KEPT_LINE_DIGESTS_SQL, kept_line_digests
from tests.compare import assert_rows_equal, connect_duckdb
from tests.llm import by_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    assert_native_plan,
    make_df,
)

LINES = [
    "ten chars!",
    "TEN CHARS!\r",
    "\t ten chars! ",
    "ten  chars!",
    "\xa0ten chars!",
]
LINES += [
    "",
    "nine char",
    "école libre",
    "École libre",
    "éCOLE LIBRE",
    "😀" * 9,
    "😀" * 10,
]


def make_edge_case_rows():
    rng = random.Random(1)
    line_pool = LINES + [f"line number {n}" for n in range(300)]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(8)) + LINES[:1])
        for _ in range(200)
    ]
    rows = [
        (rng.choice([None, *range(-20, 80)]), text)
        for text in EDGE_CASE_TEXTS * 2 + texts
    ]
    return rows + rows[-20:] + [(1000, "\n".join(LINES)), (1001, "\n".join(LINES))]


def test_bitmaps_match_hand_computed_values(spark):
    shared_line, short_line = "a shared line", "short"
    rows = [
        (1, "\n".join([shared_line, short_line, shared_line])),
        (
            2,
            "\n".join(
                [
                    shared_line,
                    shared_line.upper(),
                    short_line,
                    short_line,
                    f" {shared_line}\r",
                    "",
                ]
            ),
        ),
        (3, shared_line),
        (None, "\n".join([short_line, shared_line])),
    ]
    assert_rows_equal(
        build_keep_bitmaps(make_df(spark, rows)).drop("text_key"),
        [(2, 3, [0, 2, 2, 1, 1]), (3, 1, [0, 1, 0]), (None, 1, [1, 1, 0])],
    )


def test_edge_case_rows_match_reference_and_preserve_columns(spark):
    rows = make_edge_case_rows()
    docs_df = make_df(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    pairs = zip(docs_df.collect(), by_definition.deduplicate_lines(rows))
    assert_rows_equal(
        deduped_df,
        [(row[0], row[1] and "\n".join(lines), *row[2:]) for row, lines in pairs],
    )
    assert drop_repeated_lines(make_df(spark, [])).isEmpty()


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    unique_lines = [f"own line {n:06d}" for n in range(60_000)]
    rows = [(1, "a shared line"), (2, "\na shared line\n".join(unique_lines))]
    deduped_df = drop_repeated_lines(make_df(spark, rows)).select("doc_id", "text")
    assert_rows_equal(deduped_df, [rows[0], (2, "\n".join(unique_lines))])


def test_line_in_every_document_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'the same line everywhere' AS text"
    )
    duplicates_df = line_dedup._find_duplicate_lines(
        line_dedup._hash_lines(docs_df, 10)
    )
    partition_counts = (
        duplicates_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 7999
        and max(n for _, n in partition_counts) < 2500
    )


def test_digests_match_reference_sql_without_python_udfs(
    spark, sample_dir, tmp_path, monkeypatch
):
    materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup, "materialize", lambda df: assert_native_plan(df) or materialize(df)
    )
    pq.write_table(
        make_arrow_table(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        digests_df = kept_line_digests(spark, data_dir)
        assert_native_plan(digests_df)
        assert_rows_equal(
            digests_df,
            connect_duckdb(data_dir).execute(KEPT_LINE_DIGESTS_SQL).fetchall(),
        )
