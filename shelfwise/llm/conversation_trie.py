"""The prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one.  Every
conversation is cut into blocks of ``WIDTH`` turns, a row each, whose columns hold
the identities of its turns by position.  One ``ROLLUP`` over these columns
aggregates the prefixes of every length together; ``grouping_id`` tells their
lengths.  Blocks after the first are also grouped by the node that the block
before them ended in, so long conversations need more rows but no more columns.

Each node is owned by its smallest conversation.  From the first node it owns,
a conversation owns all its longer prefixes too, so the tree is one chain per
conversation and the figures of a subtree are sums over its conversations:
those other than the node's owner save their text up to where their own chain starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import stored

#: Turns in a block, and columns in the rollup.
WIDTH = 8
#: Turn numbers in a span: a long conversation is sorted span by span.
SPAN = 1024
#: Conversation ids in a piece of a node's list of ids.
PIECE = 10_000
NODE = ["depth", "key_a", "key_b"]


def numbered_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with ``position`` 1, 2, ... by turn within each conv_id, null first, equal turns by ``ties``."""
    spanned = turns.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))))
    sizes = spanned.groupBy("conv_id", "span").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", *ties))
    return spanned.withColumn("inside", inside).join(starts, ["conv_id", "span"]).withColumn(
        "position", F.col("start") + F.col("inside")).drop("span", "inside", "start")


BLOCKS_SQL = """
    WITH placed AS (
        SELECT conv_id, position, bytes, xxhash64(position, a, b) AS a, xxhash64(b, a, position) AS b FROM {{turns}}),
    packed AS (
        SELECT conv_id, (coalesce(position, 1) - 1) DIV {width} AS block, {slots}, count(position) AS held, coalesce(sum(bytes), 0) AS block_bytes,
               coalesce(bit_xor(a) FILTER (WHERE position IS NOT NULL), 0) AS own_a,
               coalesce(bit_xor(b) FILTER (WHERE position IS NOT NULL), 0) AS own_b
        FROM placed GROUP BY 1, 2),
    summed AS (
        SELECT *, coalesce(bit_xor(own_a) OVER earlier, 0) AS key_a, coalesce(bit_xor(own_b) OVER earlier, 0) AS key_b,
               coalesce(sum(block_bytes) OVER earlier, 0) AS bytes_before_block, sum(held) OVER whole AS n_turns, sum(block_bytes) OVER whole AS all_bytes
        FROM packed
        WINDOW whole AS (PARTITION BY conv_id), earlier AS (PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT conv_id, block, key_a, key_b, key_a ^ own_a AS end_a, key_b ^ own_b AS end_b, bytes_before_block, n_turns, all_bytes, {turns}
    FROM summed
"""

PREFIXES_SQL = """
    WITH rolled AS (
        SELECT block, key_a, key_b, bytes_before_block, {turns}, {width} - bit_count(grouping_id()) AS taken,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest, {{sums}}
        FROM {{{{blocks}}}}
        GROUP BY block, key_a, key_b, bytes_before_block, ROLLUP({turns})),
    ended AS (
        SELECT *, block * {width} + taken AS depth, get(array({turns}), taken - 1) AS last FROM rolled),
    keyed AS (
        SELECT * EXCEPT (key_a, key_b), key_a ^ {a} AS key_a, key_b ^ {b} AS key_b, bytes_before_block + {bytes} - coalesce(last.bytes, 0) AS bytes_before
        FROM ended WHERE last IS NOT NULL OR depth = 0)
    SELECT * EXCEPT (block, bytes_before_block, taken, last, {turns}), key_a ^ coalesce(last.a, 0) AS parent_a, key_b ^ coalesce(last.b, 0) AS parent_b
    FROM keyed
"""

_each = lambda form, between=", ": between.join(form.format(i=i) for i in range(WIDTH))
BLOCKS_SQL = BLOCKS_SQL.format(
    width=WIDTH,
    slots=", ".join(_each(f"max(CASE WHEN (position - 1) % {WIDTH} = {{i}} THEN {name} END) AS {name}{{i}}") for name in ("a", "b", "bytes")),
    turns=_each("CASE WHEN a{i} IS NOT NULL THEN named_struct('a', a{i}, 'b', b{i}, 'bytes', bytes{i}) END AS t{i}"))
PREFIXES_SQL = PREFIXES_SQL.format(
    width=WIDTH, turns=_each("t{i}"), a=_each("coalesce(t{i}.a, 0)", " ^ "), b=_each("coalesce(t{i}.b, 0)", " ^ "), bytes=_each("coalesce(t{i}.bytes, 0)", " + "))


def _blocks(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row per conversation and block of turns; a member without turns has one empty block.

    A turn's identity is two independent 64-bit hashes of its place, role and text, and a
    node's key is the XOR of its turns.  key_a and key_b name the node that the blocks before
    this one end in, end_a and end_b the one that this block ends in.
    """
    known = turns.where("conv_id IS NOT NULL").selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text").selectExpr(
        "conv_id", "turn", "xxhash64(role, text) AS a", "xxhash64(text, role) AS b", "CAST(octet_length(text) AS bigint) AS bytes")
    placed = numbered_turns(known, ["a", "b"]).drop("turn")
    if members is not None:
        placed = placed.unionByName(members.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    return turns.sparkSession.sql(BLOCKS_SQL, turns=placed)


def _prefixes(blocks: DataFrame, sums: str) -> DataFrame:
    """Every node with its owner, size, key and parent's key, and the text before its last turn."""
    return blocks.sparkSession.sql(PREFIXES_SQL.format(sums=sums), blocks=blocks)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ids of conversations that end there, in ascending order.

    Ids are joined in pieces of bounded size; the pieces of a node then run
    through one digest in order, none kept.
    """
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64()) for name in NODE] + [("ends_sha256", pa.string())])
        node, running = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != node:
                    if running:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
        if running:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, running.hexdigest()), strict=True))], schema)

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "piece", "ids")
    return ordered.mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def _parents(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id) for the first node of every chain.

    Nodes where over a thousandth of all chains start are fewer than a thousand and
    travel to the chains; the other chains meet their parents in a shuffle.
    """
    links = chains.where("depth > 0").select("conv_id", "depth", F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    many = max(1, chains.count() // 1000)
    parents = nodes.where("n_branches > 0").select((F.col("depth") + 1).alias("depth"), "key_a", "key_b", F.col("conv_id").alias("parent_conv_id"), "n_branches")
    usual = parents.where(F.col("n_branches") <= many).drop("n_branches")
    hot = F.broadcast(parents.where(F.col("n_branches") > many).drop("n_branches"))
    return links.join(hot, NODE).unionByName(links.join(hot, NODE, "left_anti").join(usual, NODE)).select("conv_id", "depth", "parent_conv_id")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``members`` (conv_id) may name conversations that have no turns.  Returns, per
    node: conv_id, the smallest conversation that starts with it; depth, its
    number of turns; parent_conv_id; n_convs; n_children; n_leaves, nodes without
    children in its subtree; saved_tokens, the UTF-8 bytes that repeat in its subtree
    and need to be processed only once; ends_sha256, a digest of the conversations that are exactly this
    sequence.  A null turn comes first, equal turns stand in a fixed order, null role and
    text count as empty, rows without a conv_id are left out, and an empty table has no nodes.
    Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    blocks = stored(_blocks(turns, members), "conversation_blocks")
    first = _prefixes(blocks, "0 AS unused").groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent_a", "parent_b", "bytes_before")).alias("first"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    chains = stored(first.select("conv_id", "first.*", "leaf"), "conversation_chains")

    owners = chains.select("conv_id", "leaf", "bytes_before")
    shared = F.coalesce("bytes_before", "all_bytes")
    weighed = blocks.join(owners, "conv_id", "left").withColumns({"leaf": F.coalesce("leaf", F.lit(0)), "shared": shared}).drop("bytes_before")
    summed = _prefixes(weighed, "sum(leaf) AS n_leaves, sum(shared) AS shared, min_by(shared, conv_id) AS owner_shared, min_by(n_turns, conv_id) AS owner_turns")
    branches = chains.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(
        F.count("*").alias("n_branches"))
    last = F.col("n_turns") <= (F.col("block") + 1) * WIDTH
    ends = blocks.where(last).select(F.col("n_turns").alias("depth"), F.col("end_a").alias("key_a"), F.col("end_b").alias("key_b"), "conv_id")
    nodes = stored(summed.join(branches, NODE, "left").join(_digests(ends), NODE, "left").select(
        *NODE, "conv_id", "n_convs",
        F.coalesce("n_branches", F.lit(0)).alias("n_branches"),
        (F.coalesce("n_branches", F.lit(0)) + (F.col("owner_turns") > F.col("depth")).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("shared") - F.col("owner_shared") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "conversation_nodes")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return nodes.join(_parents(chains, nodes), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
