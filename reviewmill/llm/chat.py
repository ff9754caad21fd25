"""Format conversations for training and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one message, each with its own delimiter::

    <turn>user<say>Hello.<say>Are you there?</turn>
    <turn>assistant<say>Yes.</turn>

In roles and text, ``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;`` to prevent delimiter
injection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from reviewmill.llm.documents import broadcast_if_small
from reviewmill.operators.ranking import with_global_row_number
from reviewmill.workspace import materialize

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))


def _escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _assign_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Long conversations are ranked by a distributed sort."""
    unsplit_df = df.withColumns({"segment": lit(0), "n_segments": lit(1)})
    oversized_df = materialize(
        df.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    if oversized_df.isEmpty():
        return unsplit_df
    oversized_df = broadcast_if_small(oversized_df)
    ranked_df = with_global_row_number(
        df.join(oversized_df, "conversation"), ["conversation", "turn"], "rank"
    )
    min_ranks_df = materialize(
        ranked_df.groupBy("conversation").agg(F.min("rank").alias("first"))
    )
    split_df = ranked_df.join(broadcast_if_small(min_ranks_df), "conversation").select(
        *df.columns,
        floor((col("rank") - col("first")) / max_turns).cast("int").alias("segment"),
        ceil(col("count") / max_turns).cast("int").alias("n_segments"),
    )
    return unsplit_df.join(oversized_df, "conversation", "left_anti").unionByName(
        split_df
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``role`` and ``texts`` structs."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(previous_texts: Column) -> Column:
            texts = concat(previous_texts, array(turn["text"]))
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last = try_element_at(messages, lit(-1))
        merged = concat(
            F.slice(messages, 1, size(messages) - 1), build_message(last["texts"])
        )
        appended = concat(messages, build_message(array()))
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _render_fragments(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Render delimiters and escaped text in order; ``learnt`` flags fragments in the loss mask."""

    def build_fragment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return array(struct(text.alias("text"), lit(in_loss_mask).alias("learnt")))

    def render_message(message: Column) -> Column:
        in_loss_mask = message["role"].isin(list(loss_roles))
        body = transform(
            message["texts"],
            lambda text: concat(
                build_fragment(lit(SAY)), build_fragment(_escape(text), in_loss_mask)
            ),
        )
        header = concat(lit(OPEN), _escape(message["role"]))
        return concat(build_fragment(header), flatten(body), build_fragment(lit(CLOSE)))

    return flatten(transform(messages, render_message))


def _loss_spans(fragments: Column) -> Column:
    def build_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def update_state(acc: Column, fragment: Column) -> Column:
        end = acc["at"] + length(fragment["text"])
        span = array(struct(acc["at"].alias("start"), end.alias("end")))
        spans = when(fragment["learnt"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return build_state(end, spans)

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(fragments, build_state(lit(0), empty_spans), update_state)["spans"]


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1_000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a ``text`` per conversation.

    ``loss_spans`` lists the code point ranges [start, end) of the text from ``loss_roles``,
    excluding delimiters. At most ``max_turns`` turns are collected per group: longer conversations
    are split without truncation into ``n_segments`` well-formed texts, with a zero-based
    ``segment`` index.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Null roles and
    texts become empty strings, duplicate rows remain separate turns, and rows with a null id form
    one conversation. Text is never truncated, empty input returns no rows, and other columns are
    ignored.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    keyed_df = turns_df.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    segments = _assign_segments(keyed_df, max_turns)
    segments = segments.groupBy("conversation.conv_id", "segment", "n_segments")
    collected_df = segments.agg(sort_array(collect_list("turn")).alias("turns"))
    rendered_df = collected_df.withColumn(
        "pieces", _render_fragments(_merge_turns(col("turns")), loss_roles)
    )
    return rendered_df.select(
        "conv_id",
        "segment",
        "n_segments",
        array_join("pieces.text", "").alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into its original turns, as structs of ``role`` and ``text``."""

    def parse_message(parts: Column) -> Column:
        role = _unescape(parts[0]).alias("role")
        texts = F.slice(parts, 2, size(parts))
        return transform(
            texts, lambda escaped: struct(role, _unescape(escaped).alias("text"))
        )

    messages = regexp_extract_all(text, lit(f"(?s){OPEN}(.*?){CLOSE}"))
    return flatten(
        transform(transform(messages, lambda x: split(x, SAY)), parse_message)
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text in the loss mask without separators and unescape it."""
    loss_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return _unescape(array_join(loss_texts, ""))
