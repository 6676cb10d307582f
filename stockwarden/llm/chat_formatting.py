"""Format conversations with any chat template and locate each turn, treating the template as a black box.

Conversations are rendered incrementally, one more turn at a time, and the appended text is the new turn's
span. If the previous output is not a prefix of the next one, the template rewrites history.
"""

import hashlib
import os
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import chain, count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from stockwarden.llm.chat_template import parse_tagged, tagged_template, unescape
from stockwarden.llm.runtime import map_rows, text_or_empty
from stockwarden.operators.ordering import with_window_columns

Messages = Sequence[Mapping[str, str]]
Template = Callable[[Messages], str]


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the rendered text, with and without the template's markers."""

    start: int
    end: int
    content_start: int
    content_end: int


_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(TurnSpan._fields, pa.int64()),
        "in_loss": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "is_last": pa.bool_(),
        "text": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
# A number wrapped in private-use characters, substituted for a turn's content to locate it in the output.
_PLACEHOLDER = "\ue000{}\ue001"


def _content_span(
    template: Template, messages: Messages, index: int, rendered: str
) -> tuple[int, int] | None:
    """Return the offsets of one turn's content in `rendered`, or None if the template does not emit it directly."""
    placeholder = next(
        candidate
        for candidate in map(_PLACEHOLDER.format, count())
        if candidate not in rendered
    )
    probe = template(
        [
            *messages[:index],
            {**messages[index], "content": placeholder},
            *messages[index + 1 :],
        ]
    )
    prefix, matched, suffix = probe.partition(placeholder)
    if (
        matched
        and rendered.startswith(prefix)
        and rendered.endswith(suffix, len(prefix))
    ):
        return len(prefix), len(rendered) - len(suffix)
    return None


def locate_turns(
    template: Template, messages: Messages
) -> tuple[str, list[TurnSpan], bool]:
    """Render `messages` and return the text, each turn's span, and whether the template rewrites history.

    Rewriting history invalidates the incremental spans, so they are recomputed against the final output.
    """
    rendered = ""
    spans = []
    suffixes = []
    rewrites_history = False
    for index in range(len(messages)):
        previous = rendered
        rendered = template(messages[: index + 1])
        rewrites_history = rewrites_history or not rendered.startswith(previous)
        offsets = _content_span(template, messages[: index + 1], index, rendered) or (
            len(rendered),
            len(rendered),
        )
        spans.append(TurnSpan(len(previous), len(rendered), *offsets))
        suffixes.append(rendered[offsets[1] :])
    if rewrites_history:
        spans, start = [], 0
        for index, suffix in enumerate(suffixes):
            content_start, content_end = _content_span(
                template, messages, index, rendered
            ) or (start, start)
            end = content_end + len(
                os.path.commonprefix(
                    [suffix, rendered[content_end : content_end + len(suffix)]]
                )
            )
            spans.append(
                TurnSpan(min(start, content_start), end, content_start, content_end)
            )
            start = end
    return rendered, spans, rewrites_history


def _format_segment(row: dict, template: Template, loss_roles: Collection[str]) -> dict:
    messages = [
        {"role": turn["role"], "content": turn["text"]} for turn in row["turns"]
    ]
    rendered, spans, rewrites_history = locate_turns(template, messages)
    num_lead_turns = sum(turn["is_lead"] for turn in row["turns"])
    segment_start = spans[num_lead_turns - 1].end if num_lead_turns else 0
    turns = [
        (
            message["role"],
            *(max(offset - segment_start, 0) for offset in span),
            message["role"] in loss_roles,
        )
        for message, span in zip(messages[num_lead_turns:], spans[num_lead_turns:])
    ]
    return {
        **row,
        "text": rendered[segment_start:],
        "turns": turns,
        "rewrites_history": rewrites_history,
    }


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
    lead_turns: int = 2,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into formatted `text`, with per-turn spans in `turns`.

    The loss mask covers the content of turns flagged `in_loss`. Conversations longer than `segment_turns`
    are split into rows numbered by `segment`, with `is_last` set on the final one. This avoids processing
    a long conversation in a single task or rendering all of its prefixes. Each segment is rendered with
    the preceding `lead_turns` turns as context. The segment texts concatenate to the full rendered
    conversation unless the template needs more context or `rewrites_history` is set.

    Rows are ordered by turn, nulls last, with ties broken by role and text prefixes and then by their hash.
    Duplicate rows become duplicate turns, and texts are never truncated. A null role or text is treated as
    empty, rows with a null id form one conversation, and empty input returns an empty DataFrame.
    """
    if not 0 < lead_turns <= segment_turns:
        raise ValueError("lead_turns must be from 1 to segment_turns.")
    rows = turns.select(
        col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Long conversations are range-partitioned on samples of this sort key, so it must stay small for any text length.
    order_by = [
        "turn IS NULL",
        "turn",
        "left(role, 32)",
        "left(text, 32)",
        "xxhash64(role, text)",
    ]
    numbered_df = with_window_columns(
        rows, ["conv_id"], order_by, totals={"place": "1"}, after={"has_next": "true"}
    )
    segment_id = expr(f"(place - 1) div {segment_turns}")
    overlaps_next = expr(
        f"has_next AND (place - 1) % {segment_turns} >= {segment_turns - lead_turns}"
    )
    is_lead = (col("segment") != segment_id).alias("is_lead")
    segments = (
        numbered_df.withColumn(
            "segment",
            explode(
                when(overlaps_next, array(segment_id, segment_id + 1)).otherwise(
                    array(segment_id)
                )
            ),
        )
        .groupBy("conv_id", "segment")
        .agg(
            bool_or(isnull("has_next")).alias("is_last"),
            sort_array(collect_list(struct("place", is_lead, "role", "text"))).alias(
                "turns"
            ),
        )
        .filter(~element_at("turns", -1)["is_lead"])
    )
    return map_rows(
        segments,
        lambda records: (_format_segment(row, template, loss_roles) for row in records),
        _SEGMENT_SCHEMA,
    )


def _audit_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for segment in segments:
        for role, content in parse_tagged(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            audit["n_turns"] += 1
        for turn in segment["turns"]:
            if turn["in_loss"]:
                content = unescape(
                    segment["text"][turn["content_start"] : turn["content_end"]]
                )
                loss_hash.update(content.encode())
                audit["loss_chars"] += len(content)
        audit["conv_id"] = segment["conv_id"]
        audit["formatted_chars"] += len(segment["text"])
        audit["rewrites_history"] |= segment["rewrites_history"]
    return {
        **audit,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _audit_unsplit(segments: Iterator[dict]) -> Iterator[dict]:
    return (
        _audit_conversation([row]) if row["segment"] == 0 and row["is_last"] else row
        for row in segments
    )


def _audit_split(rows: Iterator[dict]) -> Iterator[dict]:
    for _, conversation in groupby(rows, lambda row: row["conv_id"]):
        first_row = next(conversation)
        yield (
            first_row
            if first_row["segment"] is None
            else _audit_conversation(chain([first_row], conversation))
        )


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse the default template's output and return per-conversation checksums to compare with the source.

    `turns_sha256` covers each parsed turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Text is shuffled only for multi-segment
    conversations, which are hashed incrementally, one segment at a time.
    """
    partial_df = map_rows(
        formatted_df, _audit_unsplit, pa.unify_schemas([_SEGMENT_SCHEMA, _AUDIT_SCHEMA])
    )
    return map_rows(
        partial_df.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        _audit_split,
        _AUDIT_SCHEMA,
    )
