"""Tests for grouping turns into conversation parts. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from spokehouse.llm.chat_rows import group_conversation_parts
from tests.llm.made_up import EDGE_CASE_TEXTS


def make_turns_df(spark, rows):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    turns_df = spark.createDataFrame(
        shuffled_rows, "conv_id BIGINT, turn INT, role STRING, text STRING"
    )
    return turns_df.withColumns(
        {name: lit(name) for name in ("lane", "number", "part", "turns", "count")}
    )


def reassemble_turns(parts):
    turns = defaultdict(list)
    for part in sorted(parts, key=lambda part: part.part):
        turns[part.conv_id] += part.turns
    return turns


def test_preserves_order_and_full_text_of_edge_case_turns(spark):
    rows = [
        (1, turn - 3, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (2, 0, "a", "x"),
        (2, 0, "a", "x"),
        (2, 0, "a", None),
        (2, 0, None, "w"),
        (2, None, "a", "a"),
    ]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none either")]
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role, text))
    parts = group_conversation_parts(
        make_turns_df(spark, rows), turns_per_part=3
    ).collect()
    assert reassemble_turns(parts) == expected
    assert max(len(part.turns) for part in parts) == 3


@pytest.mark.parametrize("crowded_id", [-1, None])
def test_only_skewed_conversation_is_split_across_partitions(
    spark, configure, crowded_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(crowded_id, turn, "user", str(turn)) for turn in [*range(1000), None]]
    rows += [
        (conv_id, turn, "user", str(turn))
        for conv_id in range(400)
        for turn in range(5)
    ]
    parts_df = group_conversation_parts(make_turns_df(spark, rows), turns_per_part=4)
    parts = parts_df.withColumn("task", spark_partition_id()).collect()

    partitions_by_conv = defaultdict(set)
    for part in parts:
        partitions_by_conv[part.conv_id].add(part.task)
    assert all(part.is_spread is (part.conv_id == crowded_id) for part in parts)
    assert len(partitions_by_conv.pop(crowded_id)) > 4 and all(
        len(ids) == 1 for ids in partitions_by_conv.values()
    )
    assert [turn.text for turn in reassemble_turns(parts)[crowded_id]] == [
        *map(str, range(1000)),
        "None",
    ]


def test_empty_input_returns_no_parts(spark):
    assert group_conversation_parts(make_turns_df(spark, [])).collect() == []
