"""The trie of all conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns.
Totals of subtrees come from parallel tree contraction: rounds of joins rake the
leaves off and shorten chains, however deep the trie is; then the nodes taken
out of chains are put back, the last ones first, and get their totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planprep.llm.common import stored
from planprep.llm.streams import gathered, per_group


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``id`` of every node of a forest and the sums of ``values`` over its
    subtree.

    ``tree`` has ``id``, ``parent`` (null at a root), ``children``, their number,
    and the node's own ``values``.  Each round rakes all leaves into their
    parents and then takes out every node that is alone between its parent and
    its only child and has the highest random rank of the three.  So each round
    removes a constant share of the nodes, and no task ever holds a subtree.
    """
    left = stored(tree.select("id", "parent", "children", *values), "trie_contraction")
    done, chained, turn = [], [], 0
    while not left.isEmpty():
        done.append(left.filter("children = 0").select("id", *values))

        leaf = F.col("children") == 0
        own = F.struct("parent", "children", *values)
        sent = left.filter("parent IS NOT NULL").select(
            F.col("parent").alias("id"), F.lit(None).alias("own"), F.when(~leaf, F.col("id")).alias("child"),
            leaf.cast("long").alias("raked"), *[F.when(leaf, F.col(v)).otherwise(0).alias(v) for v in values])
        kept = left.filter(~leaf).select("id", own.alias("own"), F.lit(None).alias("child"), F.lit(0).alias("raked"),
                                         *[F.lit(0).alias(v) for v in values])
        raked = kept.unionByName(sent).groupBy("id").agg(
            F.max("own").alias("own"), F.min("child").alias("child"), F.sum("raked").alias("raked"),
            *[F.sum(v).alias(v) for v in values])
        raked = stored(raked.select("id", "own.parent", (F.col("own.children") - F.col("raked")).alias("children"),
                                    "child", *[(F.col(f"own.{v}") + F.col(v)).alias(v) for v in values]),
                       "trie_contraction")

        rank = {c: F.xxhash64(c, F.lit(turn)) for c in ("id", "parent", "child")}
        out = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull()
                         & (rank["id"] > rank["parent"]) & (rank["id"] > rank["child"]), F.lit(False))
        marked = raked.withColumn("out", out)
        removed = marked.filter("out")
        chained.append(removed.select("id", "child", *values))
        # A removed node's values go to its parent, and its child to that parent too.
        own = F.struct("parent", "children", *values)
        stay = marked.filter("NOT out").select("id", own.alias("own"), F.lit(None).alias("up"),
                                               *[F.lit(0).alias(v) for v in values])
        to_parent = removed.select(F.col("parent").alias("id"), F.lit(None).alias("own"), F.lit(None).alias("up"), *values)
        to_child = removed.select(F.col("child").alias("id"), F.lit(None).alias("own"), F.col("parent").alias("up"),
                                  *[F.lit(0).alias(v) for v in values])
        joined = reduce(DataFrame.unionByName, [stay, to_parent, to_child]).groupBy("id").agg(
            F.max("own").alias("own"), F.max("up").alias("up"), *[F.sum(v).alias(v) for v in values])
        left = stored(joined.select("id", F.coalesce("up", "own.parent").alias("parent"), "own.children",
                                    *[(F.col(f"own.{v}") + F.col(v)).alias(v) for v in values]), "trie_contraction")
        turn += 1

    totals: DataFrame | None = None
    for ended, taken in zip(reversed(done), reversed(chained)):
        if totals is not None:
            below = totals.select(F.col("id").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
            back = taken.join(below, "child").select("id", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
            ended = ended.unionAll(totals).unionAll(stored(back, "trie_expansion"))
        totals = ended
    return tree.select("id", *values) if totals is None else totals


def prefixes(conversation: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """A row per turn: a key for all turns up to it, and one for those before."""
    before, depth = b"", 0
    ended = None
    for _, digest, size in rows:
        if ended:
            yield (*ended, False)
        key = md5(before + digest).digest()
        depth += 1
        ended = (*conversation, depth, key, before, size)
        before = key
    yield (*ended, True)


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where conversations end.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, null first, and equal numbers by role
    and text; a null role or text is empty.  ``ids`` holds the ``conv_id`` of all
    conversations, so that those without turns count too; rows without an id
    belong to none.  No conversation, no nodes.

    A node is a distinct sequence of first turns, the root being the empty one,
    and is named by its ``depth`` and the smallest ``conv_id`` that begins so.
    Columns: these two, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` below or at the node, and ``saved_bytes``: what storing each
    shared turn of the subtree once saves.

    The second table has the ``conv_id`` and ``depth`` of the node where each
    conversation (``member``) ends.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")])
    ids = (turns if ids is None else ids.filter("conv_id IS NOT NULL")).select("conv_id").distinct()
    marks = gathered(turns, ["conv_id"], ["turn", "role", "text"]).select(
        # The role's length tells where it ends, whatever characters follow.
        "conv_id", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))).alias("digest"),
        F.octet_length("text").cast("long").alias("size"))
    steps = stored(per_group(marks, prefixes, "conv_id long, depth long, key binary, before binary, size long, ended boolean"),
                   "trie_prefixes")

    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
            .select(F.unhex(F.lit("")).alias("key"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
                    F.lit(None).cast("binary").alias("before"), F.lit(0).cast("long").alias("size")))
    nodes = stored(steps.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                            F.min("depth").alias("depth"), F.min("before").alias("before"),
                                            F.min("size").alias("size")).unionByName(root), "trie_nodes")
    parents = nodes.select(F.col("key").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    counts = nodes.groupBy(F.col("before").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(parents, "before", "left").join(counts, "key", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")), "trie_nodes")

    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = nodes.select(F.struct("conv_id", "depth").alias("id"), parent.alias("parent"),
                        F.col("n_children").alias("children"), "saved_bytes",
                        (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    totals = subtree_totals(tree, ["saved_bytes", "n_leaves"]).select("id.conv_id", "id.depth", "saved_bytes", "n_leaves")
    found = nodes.drop("saved_bytes", "key").join(totals, ["conv_id", "depth"])

    last = steps.filter("ended").select("key", F.col("conv_id").alias("member"))
    turnless = ids.join(last, ids["conv_id"] == last["member"], "left_anti").select(
        F.unhex(F.lit("")).alias("key"), F.col("conv_id").alias("member"))
    ends = last.unionByName(turnless).join(nodes.select("key", "conv_id", "depth"), "key").drop("key")
    return found, ends
