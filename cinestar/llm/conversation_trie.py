"""The prefix trie of all conversations, with what sharing prefixes saves.

Conversations that begin with the same turns share a path from the root; each distinct sequence of first
turns is a node.  The turns of a conversation stand in positional columns, ``COLUMNS`` at a time, and one
ROLLUP over these columns counts the prefixes of all lengths together.  Longer conversations go on in further
rows of columns, whose groups start from the node that the row before has reached.

A turn is known by two 64-bit hashes of its position, role and text; a node by the exclusive or of its turns'
hashes, so every row of columns knows its first node without waiting for the others.  What a subtree adds up
to is handed up along the conversation of each node's smallest member: a running sum from its last turn to its
first, and then one sum per node.

Cases: turns are ordered by ``turn`` (null first), then role and text; repeated rows are repeated turns.  A
null role or text is empty.  Rows without ``conv_id`` belong to no conversation.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.operators.keys import stored

COLUMNS = 8
IDS_PER_PIECE = 4096


def _node(*turns: Column) -> Column:
    """The node that these turns, or a node and further turns, lead to."""
    return F.struct(*(reduce(Column.bitwiseXOR, (t[part] for t in turns)).alias(part) for part in ("x", "y")))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn."""
    filled = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def _with_nodes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every turn with its hash and its node; each of ``members`` also gets the root, as position 0."""
    hashes = F.struct(*(F.xxhash64(F.lit(seed), "position", "role", "text").alias(part) for seed, part in ((1, "x"), (2, "y"))))
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    rows = turns.select("conv_id", "position", hashes.alias("hash"), F.octet_length("text").cast("long").alias("size")).union(
        members.select("conv_id", F.lit(0), root, F.lit(0).cast("long")))
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(F.bit_xor("hash.x").over(so_far).alias("x"), F.bit_xor("hash.y").over(so_far).alias("y"))
    last = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position")).isNull()
    return rows.select("*", node.alias("node"), last.alias("is_last"))


def prefix_counts(turns: DataFrame) -> DataFrame:
    """``node``, ``parent`` (a node), ``depth``, ``conv_id`` (the smallest member) and ``n_convs`` of every node."""
    names = [f"t{i}" for i in range(COLUMNS)]
    place, row = F.col("position") % COLUMNS, F.floor(F.col("position") / COLUMNS)
    columns = turns.groupBy("conv_id", row.alias("row")).agg(
        F.min(F.when(place == 0, _node(F.col("node"), F.col("hash")))).alias("start"),
        *(F.min(F.when(place == i, F.col("hash"))).alias(name) for i, name in enumerate(names)))
    listed = ", ".join(names)
    rolled = columns.sparkSession.sql(
        f"SELECT row, start, {listed}, grouping_id() AS left_out, min(conv_id) AS conv_id, count(*) AS n_convs "
        f"FROM {{columns}} GROUP BY row, start, ROLLUP ({listed})", columns=columns)
    # The grouping id has a set bit for each column that a prefix leaves out.
    found = None
    for i, name in enumerate(names):
        level = (F.col("left_out") == 2 ** (COLUMNS - 1 - i) - 1) & F.col(name).isNotNull()
        before = _node(F.col("start"), *map(F.col, names[:i]))
        value = F.struct((F.col("row") * COLUMNS + i).alias("depth"), before.alias("parent"), _node(before, F.col(name)).alias("node"))
        found = F.when(level, value) if found is None else found.when(level, value)
    return rolled.select(found.alias("found"), "conv_id", "n_convs").where("found is not null").select("found.*", "conv_id", "n_convs")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node, whose pieces come one after another."""
    node = digest = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if digest and row["node"] == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = row["node"], hashlib.sha256()
            digest.update(row["ids"].encode())
        yield _hashed(done)
    if digest:
        yield _hashed([(node, digest.hexdigest())])


def _hashed(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    nodes = pa.array([n for n, _ in rows], pa.struct([("x", pa.int64()), ("y", pa.int64())]))
    return pa.RecordBatch.from_arrays([nodes, pa.array([h for _, h in rows], pa.string())], ["node", "ends_sha256"])


def ends(turns: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the hash of the ids, in order and joined by commas, of conversations that end there.

    Ids are joined in pieces of bounded size first, so a conversation that a third of all are copies of costs few rows.
    """
    pieces = turns.where("is_last").groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _hash_ids, "node struct<x: long, y: long>, ends_sha256 string")


def build_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``position`` from 1 without gaps, ``role``, ``text``).

    ``members`` lists each ``conv_id`` once, also of conversations without turns.  Returns ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of
    last texts that the subtree's other members needn't repeat) and ``ends_sha256``; id and depth name a node.
    """
    placed = stored(_with_nodes(turns, members))
    nodes = stored(prefix_counts(placed))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = known.select("conv_id", F.col("depth").alias("position"), "n_convs", (F.col("n_children") == 0).cast("long").alias("leaf"))
    upward = Window.partitionBy("conv_id").orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (F.col("n_convs") - 1) * F.col("size")
    sums = (placed.join(own, ["conv_id", "position"], "left")
            .select("node", *(F.coalesce(F.sum(c).over(upward), F.lit(0)).alias(n) for c, n in ((F.col("leaf"), "n_leaves"), (saved, "saved_tokens"))))
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (known.join(sums, "node").join(ends(placed), "node", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def branch_conversations(conversations: DataFrame, group: int = 5, most: int = 9) -> tuple[DataFrame, DataFrame]:
    """Conversations as if some had been continued from a common start: (turns, members) for ``build_trie``.

    Conversation c keeps its own turns after its first h, and takes its first h from the first conversation of its
    group of ``group`` ids; h is the CRC-32 of its id as text, modulo ``most``.
    """
    turns = stored(numbered_turns(conversations))
    c = F.col("conv_id")
    taken = F.crc32(c.cast("string").cast("binary")) % most
    members = turns.where("position = 1").select("conv_id", (c - c % group).alias("origin"), taken.alias("taken"))
    starts = turns.where(F.col("position") < most).select(F.col("conv_id").alias("origin"), "position", "role", "text")
    begun = members.join(starts, "origin").where("position <= taken").select("conv_id", "position", "role", "text")
    lengths = starts.groupBy("origin").agg(F.max("position").alias("length"))
    shift = F.col("taken") - F.least("taken", F.coalesce("length", F.lit(0)))
    rest = turns.join(members.join(lengths, "origin", "left"), "conv_id").where("position > taken").select(
        "conv_id", (F.col("position") - shift).alias("position"), "role", "text")
    return begun.unionByName(rest), members.select("conv_id")
