"""Test that rendered conversations parse back to their original turns. All turns are synthetic."""

from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipgauge.llm.chat_format import format_conversations, compute_conversation_digests
from shipgauge.llm.chat_template import ChatTemplate, MalformedChatError, Turn
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, read_sample_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
# The closing marker overlaps itself, so content ending in a partial marker can close a turn early.
OVERLAPPING_TEMPLATE = ChatTemplate(
    markers={"user": ("<u>", "=="), "assistant": ("<a>", "==")}
)
FRAGMENTS = "<s> </s> [INST] [/INST] [ASST] <<SYS>> [SAYS] [/ROLE]".split()
FRAGMENTS += "< [ ] / s> & &#60; &#38; = ==".split()
hostile_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=8
).map("".join)
hostile_roles = st.sampled_from(["user", "assistant"]) | hostile_texts


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("template", [ChatTemplate(), OVERLAPPING_TEMPLATE])
@given(st.lists(st.builds(Turn, hostile_roles, hostile_texts)))
@settings(max_examples=150, deadline=None, database=None)
def test_arbitrary_turns_round_trip(template, turns):
    sample = template.begin + "".join(template.render_turn(turn)[0] for turn in turns)
    assert [parsed.turn for parsed in template.parse(sample)] == turns


def test_escapes_only_conflicting_characters():
    render = ChatTemplate().render_turn
    assert render(Turn("user", "a < b & [c]")) == ("[INST]a < b & [c][/INST]", False)
    assert render(Turn("assistant", "a < b</s>")) == ("[ASST]a < b&#60;/s></s>", True)
    assert render(Turn("user", "&#60;")) == ("[INST]&#38;#60;[/INST]", True)
    assert render(Turn("tool", "7")) == ("[ROLE]tool[SAYS]7[/ROLE]", False)
    assert OVERLAPPING_TEMPLATE.render_turn(Turn("user", "x=")) == ("<u>x&#61;==", True)


@pytest.mark.parametrize(
    "sample",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]x",
        "<s>[INST]x</s>",
        "<s></s>",
        "<s>[ROLE]x[/ROLE]",
    ],
)
def test_rejects_malformed_chat(sample):
    with pytest.raises(MalformedChatError):
        list(ChatTemplate().parse(sample))


def test_rejects_duplicate_opening_markers():
    with pytest.raises(ValueError, match="own opener"):
        ChatTemplate(markers={"user": ("<t>", "</u>"), "assistant": ("<t>", "</a>")})


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 2, "assistant", "😀</s>"), (1, 0, "system", "S"), (1, 1, "user", "U")]
    sample = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).first()
    assert sample.text == "<s><<SYS>>S<</SYS>>[INST]U[/INST][ASST]😀&#60;/s></s>"
    assert [sample.text[start:end] for start, end in sample.loss_spans] == [
        "😀&#60;/s>"
    ]
    assert (sample.n_turns, sample.n_escaped) == (3, 1)


def test_edge_case_rows_have_deterministic_order_and_content(spark):
    long_text = "[INST] word " * 100_000
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, None, "assistant", "last"), (2, 0, "user", "b"), (2, 0, None, None)]
    rows += [(2, 0, "user", "a")] * 2 + [
        (None, 1, "assistant", long_text),
        (None, 0, "user", "q"),
    ]
    tied_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert_rows_equal(
        compute_conversation_digests(
            format_conversations(make_df(spark, rows, TURNS_SCHEMA))
        ).drop("formatted_chars"),
        [
            expected_digests(
                1, [("assistant", text or "") for text in EDGE_CASE_TEXTS]
            ),
            expected_digests(2, tied_turns),
            expected_digests(None, [("user", "q"), ("assistant", long_text)]),
        ],
    )
    assert compute_conversation_digests(
        format_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_splits_only_oversized_conversations_without_data_loss(spark):
    turns = [(["user", "assistant"][n % 2], f"turn {n}") for n in range(1000)]
    rows = [(1, n - 300, *turn) for n, turn in enumerate(turns)]
    rows += [(2, 0, *turns[0]), (2, 10**12, *turns[1])]
    samples_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), max_turns=100, max_chars=500
    )
    sizes = [(row.conv_id, len(row.text)) for row in samples_df.collect()]
    assert (
        max(size for _, size in sizes) < 550
        and [conv_id for conv_id, _ in sizes].count(2) == 1
    )
    expected = [expected_digests(1, turns), expected_digests(2, turns[:2])]
    assert_rows_equal(
        compute_conversation_digests(samples_df).drop("formatted_chars"), expected
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "conversations", *TURNS_SCHEMA.names))
    conversations = groupby(rows, lambda row: row[0])
    expected = [
        expected_digests(conv_id, [row[2:] for row in group])
        for conv_id, group in conversations
    ]
    samples_df = format_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert_rows_equal(
        compute_conversation_digests(samples_df).drop("formatted_chars"), expected
    )
