"""Tests for prefix examples and their loss masks. All chat turns are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from silverpay.llm.chat import (
    parse_turns,
    prefix_example_parts,
    prefix_examples,
    short_and_long_examples,
    extract_trained_text,
)
from tests.llm.corpus import make_df, generate_text, with_clashing_columns
from tests.support import AT_SCALE_CONF, get_physical_plan, settings, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_chats(spark, rows, **options):
    examples_df = prefix_examples(
        with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA)), **options
    )
    trained_text = extract_trained_text(
        F.col("text"), F.col("loss_start"), F.col("loss_length")
    )
    parsed_rows = examples_df.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), trained_text
    ).collect()
    return {
        (conv_id, n_turns): (list(map(tuple, turns)), reply)
        for conv_id, n_turns, turns, reply in parsed_rows
    }


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"😀{turn}") for turn, role in enumerate(roles)]
    first = "### user:\n😀0</turn>\n### assistant:\n😀1</turn>\n"
    second = first + "### user:\n😀2</turn>\n### assistant:\n😀3</turn>\n"
    assert collect_tuples(prefix_examples(make_df(spark, rows, TURNS_SCHEMA))) == [
        (1, 2, False, first, first.index("😀1"), 2),
        (1, 4, False, second, second.index("😀3"), 2),
    ]


def test_escapes_turn_delimiters_in_role_and_text(spark):
    fragments = ["", "\\", "#", "###", "</turn>", "</", "\n", ":\n", "b", "e", "h", "n"]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    assert round_trip_chats(spark, rows) == {
        (n, 2): ([(text, text), ("assistant", text)], text)
        for n, text in enumerate(texts)
    }


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None, "unnumbered"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
        (None, 0, "assistant", long_text),
        (2, 0, "user", ""),
    ]
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("", "unnumbered"),
    ]
    assert round_trip_chats(spark, rows, keep_unanswered=True) == {
        **{(1, n_turns): (turns[:n_turns], "") for n_turns in (3, 4, 5)},
        (None, 1): ([("assistant", long_text)], long_text),
        (2, 1): ([("user", "")], ""),
    }


def test_empty_input_returns_no_examples(spark):
    assert round_trip_chats(spark, []) == {}


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [(1, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(81)]
    assert round_trip_chats(spark, rows, block_size=2) == round_trip_chats(
        spark, rows, block_size=100
    )
    with settings(spark, AT_SCALE_CONF):
        examples_df = prefix_examples(make_df(spark, rows, TURNS_SCHEMA), block_size=2)
        partition_sizes = [
            count
            for _, count in collect_tuples(
                examples_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 40 and max(partition_sizes) <= 12


@pytest.mark.parametrize(
    ("keep_unanswered", "planning"), [(False, {}), (True, AT_SCALE_CONF)]
)
def test_bounded_parts_reassemble_into_full_examples(spark, keep_unanswered, planning):
    rows = [
        *(
            (1, 7 * turn, ["user", "assistant"][turn % 2], f"### {turn}😀")
            for turn in range(41)
        ),
        *[(None, 0, "assistant", "again")] * 9,
        *((2, None, None, text) for text in (None, "", "a", generate_text(1, 100_000))),
        *((3, turn, "assistant", None) for turn in range(3)),
    ]
    turns_df = with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA)).withColumn(
        "part", F.lit(9)
    )
    with settings(spark, planning):
        parts = prefix_example_parts(
            turns_df, keep_unanswered=keep_unanswered, part_turns=3
        ).collect()
    assert max(part.text.count("</turn>") for part in parts) == 3

    reassembled = {}
    for part in sorted(parts, key=lambda part: part.part):
        context, _, loss_length = reassembled.get(part[:3], ("", 0, 0))
        assert loss_length == 0
        reassembled[part[:3]] = (
            context + part.text,
            len(context) + part.loss_start,
            part.loss_length,
        )
    full_examples = prefix_examples(turns_df, keep_unanswered=keep_unanswered).collect()
    assert reassembled == {example[:3]: example[3:] for example in full_examples}


def test_short_conversations_are_regrouped_without_a_shuffle(spark):
    turn_counts = {1: 64, 2: 65, None: 1}
    rows = [
        (conv_id, turn, "assistant", "x")
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    short_df, long_df = short_and_long_examples(make_df(spark, rows, TURNS_SCHEMA))
    counts_df = short_df.groupBy("conv_id").count()
    assert get_physical_plan(counts_df).count("Exchange") == get_physical_plan(
        short_df
    ).count("Exchange")
    assert collect_tuples(counts_df) == [(1, 64), (None, 1)]
    assert collect_tuples(long_df.groupBy("conv_id").count()) == [(2, 65)]


def test_example_parts_handle_empty_input_and_avoid_cross_joins_and_python_udfs(
    spark, data_dir
):
    turns_df = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet")
    assert prefix_example_parts(turns_df.limit(0)).collect() == []
    plan = get_physical_plan(prefix_example_parts(turns_df, part_turns=3))
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


def test_prefix_examples_plan_has_no_joins_or_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        prefix_examples(spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet"))
    )
    assert not any(node in plan for node in ("Join", "Python", "Arrow"))
