"""Test that each pipeline stage is applied to the output of the previous stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shipgauge.sources import workspace
from shipgauge.sources.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm import by_definition
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    make_df,
    random_text,
    read_sample_rows,
)

QUESTION = random_text(random.Random(1), 12)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    items = make_arrow_table([(1, QUESTION), (2, None)], BENCHMARK_SCHEMA)
    pq.write_table(items, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def expected_token_row(doc_id, text):
    ids = by_definition.library_encoding().encode_ordinary(text)
    return doc_id, len(ids), ids, True


def test_each_stage_removes_expected_content(spark, folder):
    rng = random.Random(2)
    long_text, second_text, third_text, fourth_text = (
        random_text(rng, n) for n in (20_000, 50, 50, 50)
    )
    texts = {
        1: f"{long_text}\nall rights reserved",
        2: f"{second_text}\nALL RIGHTS RESERVED",
        3: f"{long_text} again",
        4: f"{third_text} {QUESTION}",
        5: "12 34 56",
        6: None,
        None: fourth_text,
    }
    rows = [(doc_id, text, doc_id and "xx", None, -1) for doc_id, text in texts.items()]
    docs_df = make_df(spark, [*rows, rows[1]])
    columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id or 0)

    assert {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "language_id": [None, 1, 2, 2, 3, 4],
        "line_dedup": [None, 1, 2, 2, 3, 4],
        "simhash_near_dedup": [None, 1, 2, 4],
        "decontamination": [None, 1, 2],
        "bpe_encoding": [None, 1, 2],
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["line_dedup"])
    assert rows_by_stage["bpe_encoding"] == [
        expected_token_row(None, fourth_text),
        expected_token_row(1, texts[1]),
        expected_token_row(2, second_text),
    ]


def test_empty_corpus_produces_no_tokens(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_intermediate_results_are_removed_from_shared_folder(
    spark, folder, tmp_path, monkeypatch
):
    pq.write_table(
        make_arrow_table([(1, "some words", "xx")], DOCUMENTS_SCHEMA),
        f"{folder}/documents.parquet",
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{folder}/shared")
    assert_rows_equal(
        corpus_pipeline.run(spark, folder), [expected_token_row(1, "some words")]
    )
    assert len(list(tmp_path.glob("shared/step-*"))) == 1


def test_sample_matches_chained_reference_implementations(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    texts = dict(zip(dict(rows), map("\n".join, by_definition.deduplicate_lines(rows))))
    fingerprints = [
        (doc_id, by_definition.fingerprint(text)) for doc_id, text in texts.items()
    ]
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    deduped_ids = set(by_definition.fingerprint_components(fingerprints))
    clean_ids = [
        doc_id
        for doc_id in deduped_ids
        if not by_definition.overlap(texts[doc_id], items)[1]
    ]
    assert len(clean_ids) < len(deduped_ids) < len(rows)
    assert_rows_equal(
        corpus_pipeline.run(spark, sample_dir),
        [expected_token_row(n, texts[n]) for n in clean_ids],
    )
