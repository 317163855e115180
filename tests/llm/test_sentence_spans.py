"""Test that duplicate sentence spans are removed and all other text is preserved."""

import random

import pytest

from shipgauge.llm.queries import texts_without_repeats
from shipgauge.llm.sentence_spans import (
    SpanConfig,
    hash_spans,
    remove_repeated_spans,
    split_sentences,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    random_text,
    read_sample_rows,
)

SENTENCES = {
    name: random_text(random.Random(name), 8) + ". " for name in "ABCDEFGHIJKL"
}


def join_sentences(names: str) -> str:
    return "".join(map(SENTENCES.get, names))


def get_sentence_spans(text: str) -> list[tuple[int, int]]:
    sentences = split_sentences([text], SpanConfig().run_on_words)
    return list(zip(sentences.starts.tolist(), sentences.ends.tolist()))


def reference_span_dedup(rows, rule=SpanConfig()):
    """Deduplicate spans in one sequential pass, comparing full word sequences instead of hashes."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_offsets = get_sentence_spans(text), set()
        for first_index, (start, _) in enumerate(sentences):
            for _, end in sentences[first_index + rule.sentences - 1 :]:
                if len(words := tuple(text[start:end].split())) >= rule.min_words:
                    removed_offsets.update(range(start, end) if words in seen else ())
                    seen.add(words)
                    break
        yield doc_id, "".join(
            c for i, c in enumerate(text) if i not in removed_offsets
        ), len(removed_offsets)


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14! "Is it?" Yes\n\nso。好'
    actual = [
        (start, text[start:end].strip()) for start, end in get_sentence_spans(text)
    ]
    assert actual == [
        (1, "Pi is 3.14!"),
        (13, '"Is it?"'),
        (22, "Yes"),
        (27, "so。"),
        (30, "好"),
    ]


@pytest.mark.parametrize(
    "cases",
    [
        [(2, "EABCDF", "EF"), (1, "ABCD", "ABCD"), (3, "GABH", "GABH"), (4, "BCD", "")],
        [(1, "ABCDABCE", "ABCDE"), (2, "FFFFF", "F")],
        [(1, "ABC", "ABC"), (1, "ABC", "ABC"), (2, "ABCD", "D"), (2, "EFGH", "EFGH")],
        [
            (None, "ABCD", "D"),
            (9, "ABC", "ABC"),
            (None, "JKL", "JKL"),
            (None, "JKL", "JKL"),
        ],
    ],
    ids=["across documents", "within one", "repeated ids", "null ids"],
)
def test_keeps_only_first_occurrence(spark, cases):
    docs_df = make_df(
        spark, [(doc_id, join_sentences(before)) for doc_id, before, _ in cases]
    )
    assert_rows_equal(
        remove_repeated_spans(docs_df).select("doc_id", "text"),
        [(doc_id, join_sentences(after)) for doc_id, _, after in cases],
    )


def test_ignores_whitespace_and_reports_removed_offsets(spark):
    passage = join_sentences("ABC").replace(" ", " \t ")
    rows = [(1, join_sentences("ABC")), (2, f"😀.\n{passage}end")]
    deduped_row = (
        remove_repeated_spans(make_df(spark, rows)).where("doc_id = 2").first()
    )
    assert deduped_row == (2, "😀.\nend", len(passage), [(3, 3 + len(passage))])


def test_detects_duplicate_passage_in_thousands_of_unpunctuated_texts(spark):
    rng = random.Random(1)
    passage = random_words(rng, 90)
    rows = [
        (n, " ".join([random_text(rng, 9), *passage, random_text(rng, 9)]))
        for n in range(2000)
    ]
    rows.append((2000, " ".join([random_text(rng, 100_000), *passage])))
    deduped_df = remove_repeated_spans(make_df(spark, rows))
    removed_chars = dict(deduped_df.select("doc_id", "removed_chars").collect())
    assert removed_chars.pop(0) == 0 and all(
        300 < count < 600 for count in removed_chars.values()
    )


@pytest.mark.parametrize("marks", [[""], [""] * 12 + [",", "."], [""] * 30 + ["\n"]])
@pytest.mark.parametrize("letters", ["a", "abcdefghijklmnop"])
def test_detects_passage_of_guaranteed_match_length_in_any_context(marks, letters):
    rng, config = random.Random(2), SpanConfig()
    assert config.assured_words <= 50

    def make_words(n_words: int) -> list[str]:
        return [
            word + rng.choice(marks) for word in random_words(rng, n_words, letters)
        ]

    for _ in range(500):
        passage = make_words(config.assured_words)
        copies = [
            make_words(rng.randrange(20)) + passage + make_words(rng.randrange(20))
            for _ in "ab"
        ]
        spans = hash_spans([" ".join(words) for words in copies], config)
        first_hashes, second_hashes = (
            set(spans.hashes["high"][spans.rows == row]) for row in (0, 1)
        )
        assert first_hashes & second_hashes


def test_splits_only_run_on_sentences_at_clause_punctuation():
    run_on = (
        "one two three four five six seven, eight nine ten eleven twelve thirteen. "
    )
    text = run_on + "Short, and whole."
    assert [start for start, _ in get_sentence_spans(text)] == [
        0,
        text.index("eight"),
        len(run_on),
    ]
    assert split_sentences([text], run_on_words=10**9).starts.tolist() == [
        0,
        len(run_on),
    ]


def test_removes_nothing_from_short_or_empty_input(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    expected = [(doc_id, text or "", 0, []) for doc_id, text in rows]
    assert_rows_equal(remove_repeated_spans(make_df(spark, rows)), expected)
    assert remove_repeated_spans(make_df(spark, [])).isEmpty()


def test_sample_matches_sequential_reference(spark, sample_dir):
    expected = list(
        reference_span_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert 50 < sum(row[2] > 0 for row in expected) < 500
    assert_rows_equal(
        texts_without_repeats(spark, sample_dir).drop("removed_spans"), expected
    )
