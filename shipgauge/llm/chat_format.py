"""Format rows of chat turns as training samples with a loss mask, and parse them back."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.chat_template import ChatTemplate, MalformedChatError, Turn
from shipgauge.llm.columns import sanitize_text
from shipgauge.llm.tasks import map_rows
from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize

SAMPLE_SCHEMA = (
    "conv_id bigint, section bigint, part int, is_whole boolean, n_turns bigint, n_escaped bigint, "
    "text string, loss_spans array<struct<start: int, end: int>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_LAST_SECTION = (1 << 63) - 1


def _parts(
    turns: Iterable[Turn], template: ChatTemplate, max_chars: int
) -> Iterator[list[tuple[Turn, str, bool]]]:
    """Render turns and group them into parts, ending each part once it reaches ``max_chars``."""
    part, length = [], 0
    for turn in turns:
        rendered, is_escaped = template.render_turn(turn)
        part.append((turn, rendered, is_escaped))
        length += len(rendered)
        if length >= max_chars:
            yield part
            part, length = [], 0
    if part:
        yield part


def _render_samples(
    rows: Iterator[dict],
    template: ChatTemplate,
    loss_roles: Collection[str],
    max_chars: int,
) -> Iterator[tuple]:
    for (*key, is_long), section_rows in groupby(
        rows, itemgetter("conv_id", "section", "is_long")
    ):
        section_turns = (Turn(row["role"], row["text"]) for row in section_rows)
        for part_index, part in enumerate(_parts(section_turns, template, max_chars)):
            turns, rendered_turns, escaped_flags = zip(*part)
            text = template.begin + "".join(rendered_turns)
            parsed_turns = list(template.parse(text))
            if tuple(parsed.turn for parsed in parsed_turns) != turns:
                raise MalformedChatError(
                    "the template's markers run into each other between turns"
                )
            spans = [
                (parsed.start, parsed.end)
                for parsed in parsed_turns
                if parsed.turn.role in loss_roles
            ]
            is_whole = not is_long and part_index == 0 and len(text) < max_chars
            yield *key, part_index, is_whole, len(turns), sum(
                escaped_flags
            ), text, spans


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
    max_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``SAMPLE_SCHEMA`` samples.

    ``loss_spans`` are the code point ranges of a sample's ``text`` that hold the escaped content of
    ``loss_roles`` turns. A conversation normally produces one sample, with ``is_whole`` set. One
    with more than ``max_turns`` rows is split into sections of that many turn numbers, which can be
    rendered by separate tasks. Within a section, a new part starts once ``max_chars`` is reached.
    Turns are never truncated or dropped.

    A null role or text is treated as empty. Turns with the same number, including duplicate rows,
    are all kept and sorted by role and text. Null turn numbers sort last. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    length_flags = normalized.groupBy("conv_id").agg(
        (F.count("*") > max_turns).alias("is_long")
    )
    long_conversations = materialize(length_flags.where("is_long"))
    section_index = F.coalesce(F.expr(f"turn div {max_turns}"), F.lit(_LAST_SECTION))
    sections = skew_safe_join(
        normalized, long_conversations, "conv_id", nulls_match=True
    ).withColumn("section", F.when(F.col("is_long"), section_index).otherwise(0))
    sorted_turns = sections.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.col("turn").asc_nulls_last(), "role", "text"
    )
    render_fn = partial(
        _render_samples, template=template, loss_roles=loss_roles, max_chars=max_chars
    )
    return map_rows(sorted_turns, render_fn, SAMPLE_SCHEMA)


def _compute_digests(
    samples: Iterator[dict], template: ChatTemplate
) -> Iterator[tuple]:
    for conv_id, parts in groupby(samples, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for text, spans in map(itemgetter("text", "loss_spans"), parts):
            formatted_chars += len(text)
            for turn, _, _ in template.parse(text):
                n_turns += 1
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in spans:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def compute_conversation_digests(
    samples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute a ``DIGEST_SCHEMA`` row per conversation, using only sample texts and loss masks.

    ``turns_sha256`` hashes each parsed role and text, each followed by a line feed. The loss
    columns cover the unescaped text in the loss spans. Hashing is order-dependent, so the samples
    of a split conversation are streamed through a single task, one sample at a time.
    """
    sort_cols = "conv_id", "section", "part"
    split_samples = (
        samples.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    digest_fn = partial(_compute_digests, template=template)
    input_cols = ["conv_id", "text", "loss_spans"]
    subsets = samples.where("is_whole"), split_samples
    return union_by_name(
        map_rows(df.select(input_cols), digest_fn, DIGEST_SCHEMA) for df in subsets
    )
