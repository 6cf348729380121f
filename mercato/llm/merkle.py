"""Merkle trees over the rows of a dataset, with a proof for each row.

Rows are sorted within their group and cut into blocks of consecutive leaves.
Each block builds the tree over its own leaves. Above that, blocks exchange
subtree roots in butterfly rounds: in each round up to ``FANOUT`` blocks, one
from each of as many neighbouring subtrees, swap their roots and all hash the
common ancestor. After the last round every block has the upper part of its
proofs and the root, so nothing is sent back down the tree. The groups' roots
are the leaves of one more tree, built the same way.

Scale: leaves are range-partitioned, so a group that holds most of the table
is spread over many tasks; a block is a few thousand digests. The exchange
moves one row for each block and round, and there are log(blocks) rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCKS_PER_TASK = 8
DIGEST = 64  # hexadecimal characters


def field_bytes(value: Column) -> Column:
    """A value as part of a leaf: ``-`` if NULL, else its length in bytes, a colon and its text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_bytes, values)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _div(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, F.lit(b) if isinstance(b, int) else b).cast("long")


def _runs(nodes: Column) -> Column:
    """The digests of each ``FANOUT`` neighbouring nodes, joined."""
    numbers = F.sequence(F.lit(0), _div(F.size(nodes) - 1, FANOUT).cast("int"))
    return F.transform(numbers, lambda i: _joined(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))))


def _siblings(run: Column, place: Column) -> Column:
    """One level of a proof: the digests of a run before and after the one at ``place`` (from 0)."""
    start = (place * DIGEST).cast("int")
    return F.struct(F.substr(run, F.lit(1), start).alias("before"), F.substr(run, start + DIGEST + 1).alias("after"))


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``group``, ``order``, ``digest``, ``row``) with their place in their group and the group's size."""
    ranged = leaves.repartitionByRange("group", "order", "digest").sortWithinPartitions("group", "order", "digest")
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle-leaves")
    parts = ranged.groupBy(F.col("group").alias("of"), F.col("part").alias("in")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # A few rows for each group: one for each partition it lies in.
    group = Window.partitionBy("of")
    before = F.sum("n").over(group.orderBy("in")) - F.col("n")
    parts = parts.select("of", "in", "first", before.alias("before"), F.sum("n").over(group).alias("leaves"))
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return ranged.join(parts, same).select("group", "digest", "row", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "leaves")


def block_trees(leaves: DataFrame, total: int) -> DataFrame:
    """Each of ``total`` leaves with the lower part of its proof, its block and the root of the block's subtree.

    A block with all its proofs takes megabytes, so it is never stored as one row, and a task gets few blocks.
    """
    size = FANOUT**BLOCK_LEVELS
    entry = F.struct("place", "digest", "row")
    leaves = leaves.withColumn("block", _div(F.col("place"), size)).repartition(total // (BLOCKS_PER_TASK * size) + 1, "group", "leaves", "block")
    blocks = leaves.groupBy("group", "leaves", "block").agg(F.array_sort(F.collect_list(entry), _by_place).alias("entries"))
    blocks = blocks.withColumn("level0", F.transform("entries", lambda e: e["digest"]))
    for level in range(BLOCK_LEVELS):
        # The runs of this level, each as one text; none once the group has a single node.
        nodes = F.col(f"level{level}")
        blocks = blocks.withColumn(f"runs{level}", F.when(F.col("leaves") > FANOUT**level, _runs(nodes)))
        blocks = blocks.withColumn(f"level{level + 1}", F.coalesce(F.transform(f"runs{level}", lambda run: F.sha2(run, 256)), nodes))

    def proven(entry: Column) -> Column:
        at = entry["place"] % size
        lower = [
            F.when(F.col(f"runs{level}").isNotNull(), _siblings(F.get(f"runs{level}", _div(at, FANOUT ** (level + 1)).cast("int")), _div(at, FANOUT**level) % FANOUT))
            for level in range(BLOCK_LEVELS)
        ]
        return F.struct(entry["row"].alias("row"), F.array_compact(F.array(*lower)).alias("proof"))

    last_block, node = _div(F.col("leaves") - 1, size), F.get(f"level{BLOCK_LEVELS}", F.lit(0))
    return blocks.select("group", "block", last_block.alias("last_block"), node.alias("node"), F.explode(F.transform("entries", proven)).alias("e")).select("*", "e.*").drop("e")


def _by_place(a: Column, b: Column) -> Column:
    return F.when(a["place"] < b["place"], -1).when(a["place"] > b["place"], 1).otherwise(0)


def exchange(blocks: DataFrame) -> DataFrame:
    """For the distinct ``blocks``: ``group``, ``block``, ``root`` of the group and ``upper``, the levels of its proofs above the block."""
    state = blocks.select("group", "block", "last_block", "node", F.array().cast("array<struct<before:string,after:string>>").alias("upper"))
    most = blocks.agg(F.max("last_block")).first()[0] or 0
    width = 1  # blocks below a node of this round
    while most >= width:
        node, lane = _div(F.col("block"), width), F.col("block") % width
        # A lane joins one block of each neighbouring subtree. The group's last subtree may have fewer blocks than lanes;
        # they then serve several lanes, unless it has no neighbours.
        members = F.least(F.lit(width), F.col("last_block") + 1 - node * width)
        lanes = F.when(node % FANOUT == 0, F.array(lane)).otherwise(F.sequence(lane, F.lit(width - 1).cast("long"), members))
        sent = state.select("*", node.alias("subtree"), lane.alias("own"), F.explode(lanes).alias("lane"))
        member = F.when(F.col("lane") == F.col("own"), F.struct("block", "node", "upper"))
        met = sent.groupBy("group", "last_block", _div(F.col("subtree"), FANOUT).alias("parent"), "lane").agg(
            _joined(F.transform(F.array_sort(F.collect_list(F.struct("subtree", "node"))), lambda s: s["node"])).alias("run"), F.collect_list(member).alias("members")
        )
        met = met.select("group", "last_block", "run", F.sha2("run", 256).alias("ancestor"), F.explode("members").alias("m"))
        more = F.col("last_block") >= width
        siblings = _siblings(F.col("run"), _div(F.col("m.block"), width) % FANOUT)
        state = met.select(
            "group", F.col("m.block").alias("block"), "last_block",
            F.when(more, F.col("ancestor")).otherwise(F.col("m.node")).alias("node"),
            F.when(more, F.array_append("m.upper", siblings)).otherwise(F.col("m.upper")).alias("upper"),
        )
        width *= FANOUT
    return state.select("group", "block", F.col("node").alias("root"), "upper")


def trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves of all groups with their blocks, and what the exchange gave each block."""
    leaves = stored(block_trees(numbered(leaves), leaves.count()), "merkle-blocks")
    blocks = stored(leaves.select("group", "block", "last_block", "node").distinct(), "merkle-nodes")
    return leaves, stored(exchange(blocks), "merkle-roots")


def leaves_with_proofs(leaves: DataFrame, upper: DataFrame) -> DataFrame:
    """Each leaf's ``row``, its whole ``proof``, and what else ``upper`` holds for its block."""
    upper = upper.withColumnsRenamed({"group": "of", "block": "in"})
    found = leaves.join(upper, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return found.select(*(c for c in upper.columns if c not in ("of", "in")), "row", F.concat("proof", "upper").alias("proof"))


def prove_rows(rows: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot``, the root over all rows of their ``group``, ``root`` over all subroots, and ``proof``.

    ``digest`` names the column with a row's leaf: 64 hexadecimal characters.
    Within a group leaves follow ``order``, then their digest; subroots follow
    the groups' text, NULL first. Each ``FANOUT`` neighbouring nodes, or as many
    as are left, become the digest of their joined texts until one node is
    left. ``proof`` lists from the leaf up what stands ``before`` and ``after``
    a node among its neighbours. Repeated rows are leaves of their own; an
    empty table gives an empty result. Columns of ``rows`` that are called like
    the new ones are replaced.
    """
    leaves = rows.select(F.col(group).alias("group"), F.struct(*order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    leaves, upper = trees(stored(leaves, "leaves"))
    groups = upper.select("group", "root").distinct()
    tops = leaves_with_proofs(*trees(groups.select(F.lit(0).alias("group"), F.col("group").alias("order"), F.col("root").alias("digest"), F.struct("group").alias("row"))))
    tops = tops.select(F.col("row.group").alias("of"), F.col("root").alias("top"), F.col("proof").alias("top_proof"))
    upper = upper.join(tops, F.col("group").eqNullSafe(F.col("of"))).select("group", "block", "root", "top", F.concat("upper", "top_proof").alias("upper"))
    new = {"subroot": F.col("root"), "root": F.col("top"), "proof": F.col("proof")}
    return leaves_with_proofs(leaves, upper).select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in new), *(c.alias(name) for name, c in new.items()))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """A digest of all sibling digests in a proof, from the leaf up and from left to right."""
    return F.sha2(_joined(F.transform(proof, lambda level: F.concat(level["before"], level["after"]))), 256)
