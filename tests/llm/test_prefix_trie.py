"""Tests for the conversation prefix trie against a brute-force reference. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    read_sample_rows,
    table,
)
from trastienda.llm.prefix_trie import PrefixTrie, build_trie

COLUMNS = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
EDGE_CASE_TURNS = [
    *[(1, 0, "user", "hi  there"), (1, 1, "bot", LONG_TEXT), (1, 2, "user", "bye")],
    *[(2, 7, "user", "hi  there"), (2, 9, "bot", LONG_TEXT)],
    *[(3, 5, "bot", LONG_TEXT + "!"), (3, None, "user", "hi  there")],
    *[(4, 0, None, None), (5, 0, "", ""), (5, 0, "", "")],
    *[
        (6, 1, "user", "b"),
        (6, 1, "user", "a"),
        (7, 1, "user", "a"),
        (7, 2, "user", "b"),
    ],
    *[(8, 0, "us", "era"), (-9, None, "user", "hi there"), (-9, None, "bot", " \t")],
    (None, 0, "user", "nobody's"),
]


def make_turns_df(spark, rows):
    names = dict.fromkeys(
        (
            *CONFLICTING_COLUMN_NAMES,
            "depth",
            "node",
            "path",
            "tiebreak",
            "place",
            "digest",
        )
    )
    return table(spark, rows, **COLUMNS).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in names)
    )


def collect_nodes(trie: PrefixTrie) -> list[tuple]:
    members_by_end_node = defaultdict(list)
    for member, conv_id, depth in sorted(trie.ends.collect()):
        members_by_end_node[conv_id, depth].append(member)
    nodes = trie.nodes.drop("n_words").collect()
    return sorted((*node, tuple(members_by_end_node[node[:2]])) for node in nodes)


def test_edge_case_rows_and_empty_conversations(spark):
    trie = build_trie(
        make_turns_df(spark, EDGE_CASE_TURNS), spark.range(8, 11).toDF("conv_id")
    )
    conversations = {9: [], 10: [], **brute_force.group_conversations(EDGE_CASE_TURNS)}
    assert collect_nodes(trie) == sorted(brute_force.build_prefix_trie(conversations))


def test_empty_input(spark):
    assert collect_nodes(build_trie(make_turns_df(spark, []))) == []


@pytest.mark.parametrize("band_height", [2, 5, 16])
def test_deep_branching_paths_aggregate_for_any_band_height(
    spark, thin_slices, band_height
):
    rng, paths = Random(3), [[]]
    for length in [80, *rng.choices(range(1, 9), k=30)]:
        base_path = rng.choice(paths)
        paths.append(
            base_path[: rng.randint(0, len(base_path))]
            + rng.choices(["a", "b c"], k=length)
        )
    paths += paths[-3:] + [paths[1][:32], paths[1][:25]]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, path in enumerate(paths)
        for turn, text in enumerate(path)
    ]
    expected = brute_force.build_prefix_trie(brute_force.group_conversations(rows))
    assert collect_nodes(
        build_trie(make_turns_df(spark, rows), band_height=band_height)
    ) == sorted(expected)


def test_skewed_conversation_is_split_into_slices(spark, thin_slices):
    rows = [(0, turn // 3, "user", "so on") for turn in range(300)] + [
        (1, 0, "user", "so on")
    ]
    expected = brute_force.build_prefix_trie(brute_force.group_conversations(rows))
    assert collect_nodes(build_trie(make_turns_df(spark, rows))) == sorted(expected)


def test_conversations_round_trip_through_trie(spark, small_dir):
    rows = read_sample_rows(small_dir, "conversations", *COLUMNS) + [
        (conv_id + 100, *rest) for conv_id, *rest in EDGE_CASE_TURNS[:-1]
    ]
    trie = build_trie(make_turns_df(spark, rows))
    nodes = {
        node[:2]: node for node in trie.with_texts(make_turns_df(spark, rows)).collect()
    }

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    reconstructed = {
        member: reconstruct_turns(*node) for member, *node in trie.ends.collect()
    }
    assert reconstructed == brute_force.group_conversations(rows)
