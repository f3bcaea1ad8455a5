"""Tries of made-up conversations."""

import random

from planprep.llm.conversation_trie import conversation_trie, subtree_totals

COLUMNS = "conv_id long, turn long, role string, text string"


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(3)
    parents = {0: None, **{i: i - 1 for i in range(1, 130)}, **{i: 40 for i in range(130, 200)}, 500: None,
               **{i: rng.choice([500, *range(501, i)]) for i in range(501, 700)}}
    values = {i: rng.randrange(100) for i in parents}
    totals = dict(values)
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            totals[parents[i]] += totals[i]
    degree = {i: sum(p == i for p in parents.values()) for i in parents}
    tree = spark.createDataFrame([(i, parents[i], degree[i], values[i]) for i in parents],
                                 "id long, parent long, children long, v long")
    found = subtree_totals(tree, ["v"]).collect()
    assert len(found) == len(parents)
    assert {r.id: r.v for r in found} == totals


def test_small_trie(spark):
    # Made-up turns: ties, nulls, repeated rows, a conversation without turns and one without an id.
    turns = [(3, 1, "user", "Hé"), (3, 2, "assistant", "B"), (5, 9, "assistant", "B"), (5, None, "user", "Hé"),
             (7, 1, "user", "Hé"), (8, 1, None, None), (8, 1, None, None), (None, 1, "user", "Hé")]
    rows = [(*t, b"x", 1) for t in turns]
    ids = spark.createDataFrame([(i,) for i in (3, 5, 7, 8, 9, 9, None)], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, COLUMNS + ", key binary, depth long"), ids)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert sorted(tuple(r[c] for c in columns) for r in nodes.collect()) == [
        (3, 0, None, 5, 2, 2, 7), (3, 1, 3, 3, 1, 1, 7), (3, 2, 3, 2, 0, 1, 1), (8, 1, 3, 1, 1, 1, 0), (8, 2, 8, 1, 0, 1, 0)]
    assert sorted((r.member, r.conv_id, r.depth) for r in ends.collect()) == [
        (3, 3, 2), (5, 3, 2), (7, 3, 1), (8, 8, 2), (9, 3, 0)]


def test_a_null_character_does_not_move_the_end_of_a_role(spark):
    # Made-up turns that read alike once role and text are joined by a null character.
    turns = [(1, 1, "a", "b\0c"), (2, 1, "a\0b", "c")]
    nodes, _ = conversation_trie(spark.createDataFrame(turns, COLUMNS))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 1), (2, 1, 1)]


def test_no_conversations(spark):
    for table in conversation_trie(spark.createDataFrame([], COLUMNS)):
        assert table.count() == 0
