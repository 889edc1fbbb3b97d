"""Tests for the prefix trie, checked against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from muster.llm.prefix_trie import ID_BYTES, build_prefix_trie, sort_paths
from muster.operators.small import create_local_df
from tests.builders import rows
from tests.llm.corpus import add_passthrough_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_trie_brute_force(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)

    leaf_counts, saved_chars, nodes = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_chars[node] = sum(saved_chars[child] for child in child_nodes) + (
            (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_chars[node],
                digest,
            )
        )
    return sorted(nodes)


def collect_trie_rows(spark, conversations: dict, **options):
    turns = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    random.Random(0).shuffle(turns)
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return rows(
        build_prefix_trie(create_local_df(spark, turns, TURN_SCHEMA), ids_df, **options)
    )


@for_all(
    st.lists(
        st.tuples(
            st.sampled_from([0, 7, 8, 16, 40]), st.lists(st.sampled_from([0, 1, 255]))
        ),
        min_size=1,
    )
)
def test_sort_paths_returns_order_and_common_prefix_lengths_across_bands(path_specs):
    paths = [[1] * prefix_length + suffix for prefix_length, suffix in path_specs]
    encoded_paths = [
        b"".join(bytes([turn]) * ID_BYTES for turn in path) for path in paths
    ]
    order, lcp_lengths = sort_paths(encoded_paths, [-np.arange(len(paths))])
    assert order.tolist() == sorted(
        range(len(paths)), key=lambda row: (paths[row], -row)
    )
    for prev_row, row, lcp_length in zip(order, order[1:], lcp_lengths[1:]):
        depths = range(min(len(paths[prev_row]), len(paths[row])) + 1)
        assert lcp_length == max(
            depth for depth in depths if paths[prev_row][:depth] == paths[row][:depth]
        )


@pytest.mark.parametrize("shard_turns", [60, 10**6])
def test_trie_is_independent_of_shard_size(spark, shard_turns):
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "é😀"),
        ("", ""),
        ("a:b", "c"),
        ("a", "b:c"),
    ]
    conversations = {
        n: rng.choices(messages, [9, 3, 2, 1, 1, 1], k=rng.randrange(6))
        for n in range(-20, 200)
    }
    conversations |= {n: messages[:3] for n in range(950, 1_060)}
    conversations |= {
        2_000 + n: [messages[0]] * 70 + [messages[n]] * 30 for n in range(3)
    } | {2**63 - 1: messages[::-1]}
    assert collect_trie_rows(
        spark, conversations, shard_turns=shard_turns
    ) == build_trie_brute_force(conversations)


@pytest.mark.parametrize("segment_turns", [1, 10])
def test_long_conversations_are_truncated_only_after_diverging_from_all_others(
    spark, segment_turns
):
    long_conversation = [("user", f"turn {n}") for n in range(95)]
    conversations = {
        n: long_conversation[:length]
        for n, length in enumerate([0, 9, 10, 11, 30, 30, 41, 95])
    }
    conversations |= {
        20
        + index: [
            *long_conversation[:index],
            ("bot", "no"),
            *long_conversation[index + 1 : 70],
        ]
        for index in (0, 9, 10, 55, 69)
    }
    assert collect_trie_rows(
        spark, conversations, segment_turns=segment_turns
    ) == build_trie_brute_force(conversations)


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    long_text = "x" * 1_000_000
    turns = [
        (1, 5, "bot", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "bot", long_text),
        (2, 1, "bot", long_text),
    ]
    turns += [(3, 0, "", ""), (3, 9, "bot", long_text + "y"), (None, 0, "user", "lost")]
    trie_df = build_prefix_trie(
        add_passthrough_columns(
            create_local_df(spark, turns, TURN_SCHEMA), "depth", "path", "step"
        )
    )
    empty_turn, reply = ("", ""), ("bot", long_text)
    assert rows(trie_df) == build_trie_brute_force(
        {
            1: [empty_turn, reply],
            2: [empty_turn, reply, reply],
            3: [empty_turn, ("bot", long_text + "y")],
        }
    )


def test_duplicate_turn_numbers_are_ordered_deterministically(spark):
    turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert rows(
        build_prefix_trie(create_local_df(spark, turns, TURN_SCHEMA)),
        "depth",
        "n_convs",
    ) == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 11: []}], ids=["none", "turnless"]
)
def test_input_without_turns_returns_at_most_a_root_node(spark, conversations):
    assert collect_trie_rows(spark, conversations) == build_trie_brute_force(
        conversations
    )
