"""Test language proportions on synthetic languages and held-out accuracy on the sample data."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from shipgauge.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from shipgauge.llm.queries import language_predictions
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, read_sample_rows

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз", "dd": "mnopqrst"}


def random_multilingual_text(**word_counts: int) -> str:
    rng = random.Random(1)
    return " ".join(
        random_text(rng, count, LETTERS[lang]) for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (0, random_text(rng, 3000, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for _ in range(10)
    ]
    return fit_language_model(
        make_df(spark, [*rows, (1, "unlabelled"), (2, None, "xx"), (3, "12", "xx")])
    )


@pytest.mark.parametrize(
    "words",
    [{"aa": 300}, {"aa": 210, "bb": 90}, {"cc": 150, "bb": 90, "dd": 60}, {"cc": 1}],
)
def test_estimates_language_proportions(model, words):
    ((top_lang, score, proportions),) = model.identify(
        [random_multilingual_text(**words).upper()], 3, 2.0
    )
    expected = {lang: count / sum(words.values()) for lang, count in words.items()}
    assert proportions == pytest.approx(expected, abs=0.05)
    assert top_lang == next(iter(words)) and score == pytest.approx(
        proportions[top_lang], abs=0.01
    )


def test_penalty_controls_number_of_detected_languages(model):
    def detect_languages(text, max_languages, penalty):
        return set(model.identify([text], max_languages, penalty)[0][2])

    assert detect_languages(random_multilingual_text(aa=300, cc=5), 3, 2.0) == {"aa"}
    assert detect_languages(random_multilingual_text(aa=300, cc=5), 2, 0.1) == {
        "aa",
        "cc",
    }
    assert detect_languages(random_multilingual_text(aa=90, bb=60, cc=30), 2, 2.0) == {
        "aa",
        "bb",
    }


def test_batch_predictions_match_individual_predictions(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_multilingual_text(aa=40, bb=30),
        "e",
        "h",
    ]
    individual_results = [model.identify([text], 3, 2.0)[0] for text in texts]
    for actual, expected in zip(
        model.identify(texts, 3, 2.0), individual_results, strict=True
    ):
        assert actual == (
            expected[0],
            pytest.approx(expected[1]),
            pytest.approx(expected[2]),
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(LETTERS)
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301 ½ Ⅷ _",
        random_multilingual_text(aa=1000, dd=150_000),
    ]
    rows = identify_languages(
        make_df(spark, [(None, t) for t in texts]), model, ["text"]
    ).collect()
    assert (
        len(rows) == len(texts)
        and max(rows, key=lambda r: len(r.text or "")).lang_pred == "dd"
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LETTERS if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_filter_drops_rejected_rows_and_preserves_columns(spark, model):
    rows = [(None, random_multilingual_text(aa=50))] * 2 + [
        (1, random_multilingual_text(bb=70, cc=30))
    ]
    rows += [
        (2, None),
        (3, "1 2 3"),
        (4, random_multilingual_text(aa=50, cc=50, dd=50)),
    ]
    docs_df = make_df(spark, rows)
    assert_rows_equal(filter_by_language(docs_df, model), docs_df.collect()[:3])
    assert_rows_equal(
        filter_by_language(docs_df, model, wanted=["bb"]), docs_df.collect()[2:3]
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, []))
    assert_rows_equal(
        identify_languages(make_df(spark, [(1, "text")]), empty_model),
        [(1, "und", 0.0, {})],
    )
    assert identify_languages(make_df(spark, []), empty_model).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_df(spark, [(1, "a", lang) for lang in LETTERS]), max_languages=2
        )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.99 * len(
        held_out
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(language_predictions(spark, str(tmp_path)), rows)
