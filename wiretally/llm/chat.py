"""Format conversations as training text with a loss mask, using any chat template."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wiretally.functions.numbers import ceil_div, int_div
from wiretally.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from wiretally.llm.frames import broadcast_if_small
from wiretally.operators.running import with_running_totals
from wiretally.workspace import spool

_RESULT_SCHEMA = """
    formatted string,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    loss_spans array<struct<start: long, end: long>>,
    rewrites_history boolean
"""


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
    key: str = "conv_id",
) -> DataFrame:
    """Render rows of ``key``, ``turn``, ``role`` and ``text`` as one string per conversation.

    Returns the ``formatted`` text, the spans of its ``turns``, the ``loss_spans`` covering the text
    of ``loss_roles``, and a ``rewrites_history`` flag. Spans are zero-based code point offsets.

    Rendering every prefix is quadratic, so a conversation with more than ``part_turns`` turns is
    split into independently rendered rows, with a zero-based ``part`` index and a ``parts`` count.

    Each input row is one turn, and duplicates are kept. Null turn numbers sort last, and ties are
    broken by role and text. A null role or text is treated as empty, and rows with a null key form
    one conversation. Text is never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = conversations.select(
        F.struct(key).alias("conversation"), turn.alias("turn")
    )
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        parts = (
            list(map(Turn, part_roles.as_py(), part_texts.as_py()))
            for part_roles, part_texts in zip(roles, texts)
        )
        return pa.array(
            [_render_conversation(part, template, loss_roles) for part in parts],
            result_type,
        )

    rendered = F.arrow_udf(render, _RESULT_SCHEMA)("turns.role", "turns.text")
    return (
        _split_into_parts(turns, part_turns)
        .groupBy("conversation", "part", "parts")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("rendered", rendered)
        .select("conversation.*", "part", "parts", "rendered.*")
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part`` and ``parts``, numbering the turns of long conversations in parallel."""
    turn_counts = turns.groupBy("conversation").count()
    long_keys = spool(
        turn_counts.where(F.col("count") > part_turns).select("conversation")
    )
    unsplit_turns = turns.withColumns(
        {"part": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")}
    )
    if long_keys.isEmpty():
        return unsplit_turns
    long_keys = broadcast_if_small(long_keys)
    # A unique tiebreaker lets range partitioning split a run of duplicate rows.
    long_turns = turns.join(long_keys, "conversation").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered_turns = with_running_totals(
        long_turns, ["turn", "serial"], {"n": F.lit(1)}, ["conversation"]
    )
    split_turns = numbered_turns.select(
        *turns.columns,
        int_div(F.col("running_n") - 1, part_turns).alias("part"),
        ceil_div(F.col("overall_n"), part_turns).alias("parts"),
    )
    return unsplit_turns.join(long_keys, "conversation", "left_anti").unionByName(
        split_turns
    )


def _render_conversation(
    turns: list[Turn], template: ChatTemplate, loss_roles: Collection[str]
) -> dict:
    formatted, spans, rewrites_history = template.locate_turns(turns)
    role_spans = [(turn.role, span) for turn, span in zip(turns, spans)]
    return {
        "formatted": formatted,
        "turns": [(role, *span) for role, span in role_spans],
        "loss_spans": [
            (span.text_start, span.text_end)
            for role, span in role_spans
            if role in loss_roles
        ],
        "rewrites_history": rewrites_history,
    }
