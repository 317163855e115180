"""Tests for grammar-based clause scoring and model training. All abusive text is synthetic."""

import random
import zlib

import pytest

from shipgauge.llm.abuse_grammar import (
    Lexicon,
    WordClass,
    build_transducer_cascade,
    grammar,
)
from shipgauge.llm.queries import toxicity_scores
from shipgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shipgauge.operators.frames import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, read_sample_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def weight(text: str) -> float:
    return sum(weight for _, _, weight in Lexicon().matched_clauses(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an idiot", 1.0),
        ("You are an IDIOT", 2.5),
        ("you total idiot", 3.0),
        ("Idiot, that is what you are", 1.0),
        ("You are kind. An idiot came by.", 1.0),
        ("You are not an idiot", 0.2),
        ("You aren’t stupid", 0.2),
        ("No, you idiot", 2.5),
        ("She said you are an idiot", 0.25),
        ("She said hello, you idiot", 2.5),
        ('The note read "you idiot." You moron', 2.75),
        ("I will kill you", 2.75),
        ("I will never hurt you", 0.2),
        ("Kill the process", 0.1),
        ("Your skill in idiotic matters", 0.0),
    ],
)
def test_clauses_are_weighted_by_pattern(text, expected):
    assert weight(text) == pytest.approx(expected)


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(1)
    stages = build_transducer_cascade()
    for _ in range(2000):
        clause = symbols = rng.choices(list(WordClass), k=10)
        total_weight = 0.0
        for stage in stages:
            state, output_symbols = 0, []
            for symbol in symbols:
                state, output, arc_weight = stage.arcs[state][symbol]
                output_symbols.append(output)
                total_weight += arc_weight
            symbols = output_symbols
        assert grammar().weigh(clause) == pytest.approx(total_weight)


def test_edge_case_rows_are_scored_on_full_text(spark):
    long_text = random_text(random.Random(2), 100_000, "abc") + ". You idiot"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    scored_rows = score_toxicity(
        make_df(spark, rows), keep=["doc_id", "score"]
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.clauses == (
            [(len(long_text) - 10, len(long_text), 2.5)] if row.doc_id is None else []
        )
        assert 0 < row.score < 1 and (row.score > 0.5) == (row.doc_id is None)


def test_fit_without_usable_labels_returns_default_model(spark):
    labels_df = create_literal_df(spark, [(1, None), (None, 1), (7, 1)], LABELS_SCHEMA)
    assert (
        fit_toxicity(make_df(spark, [(1, "text"), (None, "text")]), labels_df)
        == ToxicityModel()
    )
    assert score_toxicity(make_df(spark, [])).isEmpty()


def test_learns_insults_but_not_benign_words_from_duplicate_documents(spark):
    rng = random.Random(3)
    clean_texts = [random_text(rng, 20, "abc") for _ in range(400)]
    toxic_texts = [
        f"{random_text(rng, 20, 'abc')} zorbl{random_text(rng, 1)}" for _ in range(30)
    ]
    toxic_texts += ["harmless garden zorblat"] * 40
    docs_df = make_df(spark, [*enumerate(clean_texts + toxic_texts), (999, None)])
    labels = [
        (n, int(n >= len(clean_texts))) for n in range(len(clean_texts + toxic_texts))
    ] + [(999, 1), (450, 0)]
    model = fit_toxicity(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert model.lexicon.entries.keys() - Lexicon().entries.keys() == {"zorbl*"}

    unseen_texts = ["a zorblish one", "he said zorblish", "harmless garden", ""]
    scored_df = score_toxicity(make_df(spark, [*enumerate(unseen_texts)]), model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[0] > 0.9 and 0.5 > scores[1] > scores[2] == scores[3]


def test_learns_insult_seen_only_with_various_other_insults(spark):
    rng = random.Random(4)
    common_insults = ["ur", "us", "ut", "uv", "uw"]
    texts = [random_text(rng, 9, "abc") for _ in range(400)]
    texts += common_insults * 8 + [f"{insult} rare" for insult in common_insults]
    labels_df = create_literal_df(
        spark, [(n, int(n >= 400)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(make_df(spark, [*enumerate(texts)]), labels_df)
    assert model.lexicon.entries.keys() - Lexicon().entries.keys() == {
        *common_insults,
        "rare",
    }


def test_learns_co_occurring_stem_from_unrelated_documents(spark):
    rng = random.Random(6)
    texts = [random_text(rng, 20, "abc") for _ in range(440)]
    texts[400:] = [f"{text} zorbl" for text in texts[400:]]
    texts[430:] = [
        f"{text} quux{suffix}" for text, suffix in zip(texts[430:], "defghijklm")
    ]
    labels_df = create_literal_df(
        spark, [(n, int(n >= 400)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(make_df(spark, [*enumerate(texts)]), labels_df)
    assert model.lexicon.entries.keys() - Lexicon().entries.keys() == {"zorbl", "quux*"}


def test_ambiguous_word_is_toxic_only_when_densely_repeated(spark):
    rng = random.Random(5)

    def make_text(occurrences: int, words_between: int) -> str:
        return " snarg ".join(
            random_text(rng, words_between, "abc") for _ in range(occurrences + 1)
        )

    clean_specs = [(0, 40)] * 300 + [(1, 20)] * 40 + [(3, 400)] * 20
    texts = [make_text(*spec) for spec in clean_specs + [(3, 10)] * 40]
    labels_df = create_literal_df(
        spark,
        [(n, int(n >= len(clean_specs))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(make_df(spark, [*enumerate(texts)]), labels_df)
    unseen_texts = [make_text(3, 9), make_text(1, 9), make_text(3, 500)]
    scored_df = score_toxicity(make_df(spark, [*enumerate(unseen_texts)]), model)
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(0, True), (1, False), (2, False)],
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    outcomes = [(row.predicted, labels[row.doc_id]) for row in eval_rows]
    assert sum(predicted == label for predicted, label in outcomes) > 0.95 * len(
        outcomes
    )
    assert (1, 1) in outcomes and (1, 0) not in outcomes

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in labels.items()
    ]
    create_literal_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), rows)
