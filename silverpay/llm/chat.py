r"""Convert chat transcripts into training examples, one per assistant reply.

Each turn is formatted as::

    ### <role>:
    <text></turn>

Backslashes and template delimiters in roles and texts are replaced with two-character escape
sequences, so text cannot inject a turn and every example can be parsed back losslessly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.operators.joins import lookup
from silverpay.operators.ordering import add_running_aggregate
from silverpay.storage.scratch import materialize

_OPEN, _ROLE_END, _CLOSE = "### ", ":\n", "</turn>\n"

# Applied in this order and undone in reverse. No escape sequence ends in a backslash, so every
# backslash in escaped text starts one, and plain string replacement is enough to unescape.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": r"\n"}

# Maximum number of examples a task generates for one conversation.
BLOCK_SIZE = 64

# SQL expression that packs a turn into a struct that sorts in conversation order.
_TURN = """struct(
    turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"""


def prefix_examples(
    turns_df: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool | Column = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    An example's ``text`` contains the first ``n_turns`` turns of its conversation and ends with the
    reply. The loss mask covers only that reply: ``loss_length`` code points from the zero-based
    ``loss_start``. With ``keep_unanswered``, a conversation that does not end in a reply gets an
    extra example with all its turns and an empty mask. ``is_whole`` flags examples with all turns.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.

    Turns are shuffled once, then prefixes are built one at a time. Output size is quadratic in
    conversation length, so conversations longer than ``block_size`` turns are repartitioned across
    tasks in blocks of that many examples. A conversation must fit in one row, since its last
    example is a single row; use ``prefix_example_parts`` if that is not guaranteed.
    """
    conversations_df = _collect_turns(turns_df)
    is_long = F.size("turns") > block_size
    short_df = _with_example_boundaries(
        conversations_df.filter(~is_long), trained_role, keep_unanswered
    )
    blocks_df = (
        _with_example_boundaries(
            conversations_df.filter(is_long), trained_role, keep_unanswered
        )
        .selectExpr(
            "*", f"explode(sequence(0, size(endings), {block_size})) AS skipped"
        )
        .withColumn("endings", F.slice("endings", F.col("skipped") + 1, block_size))
        .repartition("conv_id", "skipped")
        .drop("skipped")
    )
    return _explode_examples(short_df.union(blocks_df))


def prefix_example_parts(
    turns_df: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    part_turns: int = 256,
) -> DataFrame:
    """Return the output of ``prefix_examples``, split into rows of at most ``part_turns`` turns.

    Rows with the same ``conv_id`` and ``n_turns`` form one example, whose text is their texts
    concatenated in order of the zero-based ``part``. The loss mask is relative to each row's text
    and is empty in all but the last part. Nulls, ties, duplicate rows and other columns are
    handled as in ``prefix_examples``.

    No task collects more than one part of a conversation, regardless of its length.
    """
    short_df, long_df = short_and_long_examples(
        turns_df,
        trained_role=trained_role,
        keep_unanswered=keep_unanswered,
        part_turns=part_turns,
    )
    return long_df.unionByName(short_df)


def short_and_long_examples(
    turns_df: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    part_turns: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``prefix_example_parts`` separately for short and long conversations.

    Short conversations are expanded by a single task and stay partitioned by ``conv_id``, so
    grouping them by conversation needs no shuffle. A union would lose that partitioning.
    """
    short_df, long_df = _split_conversations(turns_df, part_turns)
    short_examples_df = _explode_examples(
        _with_example_boundaries(
            _collect_turns(short_df), trained_role, keep_unanswered
        )
    )

    keep_unanswered_part = F.col("conv_id.is_last") & F.lit(keep_unanswered)
    examples_df = prefix_examples(
        long_df, trained_role=trained_role, keep_unanswered=keep_unanswered_part
    )
    last_parts_df = examples_df.selectExpr(
        "conv_id.conversation",
        f"conv_id.part * {part_turns} + n_turns AS n_turns",
        "is_whole AND conv_id.is_last AS is_whole",
        "conv_id.part",
        "text",
        "loss_start",
        "loss_length",
    )
    text = F.concat_ws("", F.transform("turns", _format_turn)).alias("text")
    part_texts_df = _collect_turns(long_df).select(
        "conv_id.conversation", "conv_id.part", text
    )
    earlier_parts_df = (
        last_parts_df.filter("part > 0")
        .selectExpr(
            "conversation",
            "n_turns",
            "is_whole",
            "explode(sequence(0, part - 1)) AS part",
        )
        .join(part_texts_df, ["conversation", "part"])
        .selectExpr(
            "*", f"length(text) - {len(_CLOSE)} AS loss_start", "0 AS loss_length"
        )
    )
    long_examples_df = last_parts_df.unionByName(earlier_parts_df)
    return (
        short_examples_df.withColumns(
            {"n_turns": F.expr("bigint(n_turns)"), "part": F.expr("0L")}
        ),
        long_examples_df.selectExpr("conversation.conv_id", "* EXCEPT (conversation)"),
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), _ROLE_END, 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        content = _unescape(parts[1])
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def extract_trained_text(
    text: Column, loss_start: Column, loss_length: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(F.substr(text, loss_start + 1, loss_length))


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conv_id").agg(
        F.expr(f"sort_array(collect_list({_TURN})) AS turns")
    )


def _with_example_boundaries(
    conversations_df: DataFrame, role: str, keep_unanswered: bool | Column
) -> DataFrame:
    """Return each conversation's formatted turns (``written``) and example ends (``endings``)."""

    def build_boundary(turn: Column, index: Column) -> Column:
        reply_length = F.when(turn.role == role, F.length(_escape(turn.text)))
        return F.struct(
            (index + 1).alias("n_turns"),
            (index + 1 == F.size("turns")).alias("is_whole"),
            reply_length.alias("reply_length"),
        )

    boundaries = F.filter(
        F.transform("turns", build_boundary),
        lambda end: end.reply_length.isNotNull()
        | (end.is_whole & F.lit(keep_unanswered)),
    )
    formatted = F.transform("turns", _format_turn)
    return conversations_df.select(
        "conv_id", formatted.alias("written"), boundaries.alias("endings")
    )


def _explode_examples(conversations_df: DataFrame) -> DataFrame:
    """Explode each conversation into one example per boundary in ``endings``."""
    loss_length = F.coalesce("reply_length", F.lit(0))
    return (
        conversations_df.select("conv_id", "written", F.inline("endings"))
        .withColumn("text", F.concat_ws("", F.slice("written", 1, F.col("n_turns"))))
        .select(
            "conv_id",
            "n_turns",
            "is_whole",
            "text",
            (F.length("text") - len(_CLOSE) - loss_length).alias("loss_start"),
            loss_length.alias("loss_length"),
        )
    )


def _split_conversations(
    turns_df: DataFrame, part_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Split turns into short conversations, which fit in one part and one block, and long ones.

    Only long conversations are sorted. Each part is treated as its own conversation, with a
    composite ``conv_id`` of the original ``conversation``, the ``part`` index and ``is_last``.
    """
    df = turns_df.selectExpr("struct(conv_id) AS conversation", f"{_TURN} AS said")
    sizes_df = df.groupBy("conversation").agg(F.count("*").alias("total"))
    long_sizes_df = materialize(
        sizes_df.filter(F.col("total") > min(part_turns, BLOCK_SIZE))
    )
    df = df.withColumn("origin", F.spark_partition_id())
    # Salt with the source partition id so that even a heavily duplicated row spreads across tasks.
    df = lookup(df, long_sizes_df, "conversation", spread_by="said, origin")
    long_df = df.filter("total IS NOT NULL")
    order = ["said", "origin"]
    indexed_df = add_running_aggregate(
        long_df, "sum", F.lit(1), "place", keys=["conversation"], order=order
    )

    turn_columns = "said.turn", "said.role", "said.text"
    part = f"coalesce(place, 0) DIV {part_turns}"
    last_part = f"(total - 1) DIV {part_turns}"
    part_key = f"struct(conversation, {part} AS part, {part} = {last_part} AS is_last) AS conv_id"
    short_df = df.filter("total IS NULL").select("conversation.conv_id", *turn_columns)
    return short_df, indexed_df.selectExpr(part_key, *turn_columns)


def _format_turn(turn: Column) -> Column:
    role = _escape(turn.role, _ROLE_ESCAPES)
    content = _escape(turn.text)
    return F.concat(F.lit(_OPEN), role, F.lit(_ROLE_END), content, F.lit(_CLOSE))


def _escape(text: Column, escapes: Mapping[str, str] = _TEXT_ESCAPES) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Mapping[str, str] = _TEXT_ESCAPES) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})
