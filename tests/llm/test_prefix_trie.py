"""Tests for the prefix trie against a reference that enumerates every prefix. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents
from tests.samples import create_df
from tieout.llm import prefix_trie as module
from tieout.llm.prefix_trie import (
    NODE_COLUMNS,
    build_conversation_paths,
    compute_terminal_digests,
    build_prefix_trie,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(
                [tuple(turns[: depth + 1])] if depth < len(turns) else []
            )
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        saved_bytes = sum(
            (len(conv_ids_by_node[descendant]) - 1) * len(descendant[-1][1].encode())
            for descendant in subtree
            if descendant
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtree),
            saved_bytes,
        )
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                *stats,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def build_trie(paths, **options):
    nodes = build_prefix_trie(paths, **options).join(
        compute_terminal_digests(paths), "node", "left"
    )
    return nodes.select(
        *NODE_COLUMNS[1:], F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))
    )


def generate_branching_conversations(count: int) -> dict:
    rng = random.Random(0)
    prompt = [("system", "be kind"), ("user", "héllo")]

    def generate_conversation() -> list:
        texts = rng.choices(["a", "bb", "😀"], k=rng.randint(1, 5))
        return prompt[: rng.randint(0, 4)] + [("user", text) for text in texts]

    return {
        conv_id: generate_conversation()
        for conv_id in rng.sample(range(-20_000, 20_000), count)
    }


@pytest.mark.parametrize("turns_per_task", [10**9, 200, 1])
def test_trie_matches_reference_for_any_turns_per_task(spark, turns_per_task):
    conversations = generate_branching_conversations(300)
    paths = build_conversation_paths(
        documents(spark, to_turn_rows(conversations), SCHEMA)
    )
    assert_same_rows(
        build_trie(paths, turns_per_task=turns_per_task), reference_trie(conversations)
    )


def test_splits_skewed_common_prefix_across_tasks(spark):
    conversations = {
        conv_id: [("system", "rules")] * 3 + [("user", str(conv_id))]
        for conv_id in range(3000)
    }
    paths = build_conversation_paths(
        create_df(spark, to_turn_rows(conversations), SCHEMA)
    )
    split_paths, has_skew = module._with_floors(paths, turns_per_task=1000)
    assert (
        has_skew
        and split_paths.selectExpr("count(distinct path[floor])").first()[0] == 3000
    )


def test_log_with_every_prefix_of_long_conversation_takes_two_passes(
    spark, monkeypatch
):
    original_with_floors = module._with_floors
    calls = []
    monkeypatch.setattr(
        module,
        "_with_floors",
        lambda *args: calls.append(1) or original_with_floors(*args),
    )
    conversations = {
        conv_id: [("user", str(turn)) for turn in range(conv_id)]
        for conv_id in range(1, 200)
    }
    paths = build_conversation_paths(
        create_df(spark, to_turn_rows(conversations), SCHEMA)
    )
    assert_same_rows(build_trie(paths), reference_trie(conversations))
    assert len(calls) == 2


def test_handles_edge_case_turns(spark):
    long_conversation = [("user", str(i)) for i in range(700)]
    rows = [
        *(
            (1, 5, "user", "late"),
            (1, None, None, None),
            (2, 0, "", ""),
            (None, 0, "user", "nobody"),
        ),
        *(
            (3, 0, "ab", "c"),
            (4, 0, "a", "bc"),
            (5, 0, "user", "twice"),
            (5, 0, "user", "twice"),
        ),
        *to_turn_rows(
            {
                6: long_conversation,
                7: long_conversation[:400],
                8: [("user", "x" * 1_000_000)],
                2**63 - 1: [("user", "x" * 1_000_000)],
            }
        ),
    ]
    expected = {
        1: [("", ""), ("user", "late")],
        2: [("", "")],
        3: [("ab", "c")],
        4: [("a", "bc")],
        0: [],
    }
    expected |= {
        5: [("user", "twice")] * 2,
        6: long_conversation,
        7: long_conversation[:400],
    }
    expected |= dict.fromkeys([8, 2**63 - 1], [("user", "x" * 1_000_000)])
    paths = build_conversation_paths(
        documents(spark, rows, SCHEMA),
        ids=create_df(spark, [(0,), (1,), (None,)], "conv_id long"),
    )
    assert_same_rows(build_trie(paths), reference_trie(expected))


def test_orders_tied_turns_deterministically_and_accepts_custom_cost(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c"),
        (2, 0, "user", "c"),
        (2, 0, "user", "a b"),
    ]
    nodes = build_prefix_trie(
        build_conversation_paths(
            create_df(spark, rows, SCHEMA), cost=F.size(F.split("text", " "))
        )
    )
    assert nodes.count() == 3 and nodes.filter("depth = 0").first().saved_tokens == 3


def test_root_node_requires_at_least_one_conversation(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert build_trie(build_conversation_paths(empty_df)).collect() == []
    assert_same_rows(
        build_trie(
            build_conversation_paths(
                empty_df, ids=create_df(spark, [(4,)], "conv_id long")
            )
        ),
        reference_trie({4: []}),
    )
