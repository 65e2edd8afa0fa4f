"""Tests for prefix tree structure and lossless round trips. All conversations are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm.chat import ChatFormat, format_conversations
from branchtally.llm.chat_template import ChatTemplate
from branchtally.llm.queries import chat_digests, read_table
from branchtally.llm.tokens import SharedTokenizer
from tests.llm.corpora import generate_prose, run_reference_statement, write_table
from tests.support import assert_same_table, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def build_turn_rows(conversations: list[list[str]]) -> list[tuple]:
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


_FRAGMENTS = st.sampled_from(
    [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "\n", "é"]
)
_ADVERSARIAL_TEXT = st.lists(_FRAGMENTS, max_size=6).map("".join)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_ADVERSARIAL_TEXT, _ADVERSARIAL_TEXT), max_size=3))
def test_template_round_trips_arbitrary_turns(turns):
    assert (
        TEMPLATE.parse(
            "".join(part for turn in turns for part in TEMPLATE.render(*turn))
        )
        == turns
    )
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="<<end>>")


def test_digests_match_reference_sql(spark, medium_dir, tmp_path):
    edge_case_rows = [
        *build_turn_rows(
            [
                ["</s>[INST] ok [/INST]"] * 2,
                ["", None, "\\", "a\\"],
                ["hi", generate_prose("long", 40_000)],
            ]
        ),
        *[
            (7, 0, None, "no role"),
            (7, None, "assistant", "last"),
            (7, 1, "assistant", "b"),
            (7, 1, "assistant", "a"),
        ],
        *[(8, 0, "assistant", "twice 🌿")] * 2,
        (None, 0, "[/INST]", "<|endoftext|>"),
    ]
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    for data_dir in (
        medium_dir,
        write_table(tmp_path, "conversations", edge_case_rows, schema),
    ):
        expected = run_reference_statement("chat_digests", data_dir, "conversations")
        assert_same_table(
            chat_digests(read_table(spark, data_dir, "conversations")), expected
        )


def test_tree_deduplicates_prefixes_depth_first_and_limits_context_to_ancestors(spark):
    rng = random.Random(0)
    answers = ["yes", "no way", "maybe so"]
    conversations = [
        ["Hello", *rng.choices(answers, k=rng.randrange(5))] for _ in range(60)
    ]
    forest = format_conversations(
        create_df(spark, build_turn_rows(conversations), TURNS_SCHEMA),
        ChatFormat(conversations_per_tree=100),
    )
    (tree,) = forest.trees.collect()
    prefixes = {
        tuple(texts[:size])
        for texts in conversations
        for size in range(1, len(texts) + 1)
    }
    assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    decode = SharedTokenizer(spark).encoder().tokenizer.decode
    dfs_path = [None]
    actual_prefixes = []
    for node_index, node in enumerate(tree.nodes):
        dfs_path = [*dfs_path[: dfs_path.index(node.parent) + 1], node_index]
        context_positions = [
            pos
            for start, end in [*node.ancestors, (node.start, node.end)]
            for pos in range(start, end)
        ]
        assert [tree.position_ids[pos] for pos in context_positions] == list(
            range(len(context_positions))
        )
        turns = TEMPLATE.parse(
            decode([tree.input_ids[pos] for pos in context_positions])
        )
        target_text = decode(
            [tree.input_ids[pos] for pos in context_positions if tree.loss_mask[pos]]
        )
        assert target_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        actual_prefixes.append(tuple(text for _, text in turns))
    assert sorted(actual_prefixes) == sorted(prefixes)


def test_shared_prefix_splits_into_bounded_trees_and_duplicates_add_no_nodes(spark):
    conversations = (
        [["Hello", f"answer {i}"] for i in range(25)]
        + [["Hello", "answer 0"]] * 200
        + [["Other"]]
    )
    forest = format_conversations(
        create_df(spark, build_turn_rows(conversations), TURNS_SCHEMA),
        ChatFormat(conversations_per_tree=10),
    )
    assert sorted(len(tree.nodes) for tree in forest.trees.collect()) == [1, 6, 11, 11]
    actual = forest.per_conversation(forest.read_back()).collect()
    assert {row.conv_id: [turn.text for turn in row.turns] for row in actual} == dict(
        enumerate(conversations)
    )
