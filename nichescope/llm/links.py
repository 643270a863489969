"""Cluster linked rows from candidate buckets without materializing all pairs of a large group.

A *node* represents a set of exact duplicates and is identified by their minimum id. Nodes are compared in *cells* of
bounded size, and each cell emits one row per linked node instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nichescope.llm.arrays import flat_values
from nichescope.llm.execution import materialize_to_storage
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join

CELL_KEY = ["low_block", "high_block"]
LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"

_BLOCK_COUNT_EXPR = "ceil(sum(CAST(load AS decimal(20, 9))))"


def assign_cells(buckets: DataFrame) -> DataFrame:
    """Assign nodes to cells so that any two nodes sharing a bucket are compared in exactly one cell.

    `buckets` has the columns `node`, `bucket` and `load`, the fraction of a block's capacity that the node uses. Nodes
    that are close in the candidate graph are packed into the same few *blocks*, and a cell is a pair of blocks. A node
    is replicated to one cell per block containing its candidates: a small group needs one cell regardless of how many
    buckets it shares, while a very large group is split across many tasks. Returns each candidate `node` with its
    `cells` (`CELL_KEY` and `is_high`).
    """
    members = filter_shared_buckets(buckets)
    members = materialize_to_storage(
        members.hint("merge")
        .join(_blocks(_homes(members)), "node")
        .select("node", "block", "bucket")
    )
    partner_blocks = aggregate(members, ["bucket"], partners="collect_set(block)")
    return _cells_per_node(
        lookup_join(members.hint("merge"), partner_blocks, ["bucket"], "inner")
    )


def filter_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the rows of buckets with multiple nodes, adding each bucket's `size` and minimum node id (`least`).

    Forces a sort-merge join: Spark estimates the size of exploded rows from their source rows, and would otherwise
    collect them all on the driver for a broadcast.
    """
    bucket_stats = aggregate(
        buckets, ["bucket"], least="min(node)", size="count(*)"
    ).filter("size > 1")
    return materialize_to_storage(
        lookup_join(buckets.hint("merge"), bucket_stats, ["bucket"], "inner")
    )


def assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition the nodes of buckets larger than a block into per-`hub` blocks, replicating the hub to each.

    A node's hub is its candidate with the largest total bucket size. This is the most representative member of a group
    of near-duplicates, and therefore the most likely to link to the others. Returns `node`, `hub` and `block`.
    """
    oversized = members.filter("size * load > 1")
    hub_scores = aggregate(oversized, ["node"], pull="sum(size)")
    bucket_hubs = aggregate(
        oversized.join(hub_scores, "node"), ["bucket"], top="max(struct(pull, node))"
    )
    candidates = lookup_join(oversized, bucket_hubs, ["bucket"], "inner")
    node_hubs = materialize_to_storage(
        aggregate(candidates, ["node"], hub="max(top).node", load="max(load)").filter(
            "node <> hub"
        )
    )
    block_counts = aggregate(node_hubs, ["hub"], n_blocks=_BLOCK_COUNT_EXPR)
    assignments = lookup_join(node_hubs, block_counts, ["hub"], "inner")
    return assignments.selectExpr(
        "node", "hub", "pmod(xxhash64(node), bigint(n_blocks)) AS block"
    ).unionByName(
        block_counts.selectExpr(
            "hub AS node", "hub", "explode(sequence(0, bigint(n_blocks) - 1)) AS block"
        )
    )


def assign_remaining_cells(members: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Like `assign_cells`, for when only components are needed and some nodes are already connected to their `hub`.

    In each bucket, pairs of nodes both connected to the most common hub are skipped. All other pairs are compared.
    """
    anchors = _homes(members).join(hub_links, "node", "left")
    blocks = _blocks(
        anchors.selectExpr(
            "node", "load", "xxhash64(nvl(hub, home), hub IS NULL) AS home"
        )
    )
    members = members.select("node", "bucket").join(hub_links, "node", "left")
    dominant_hubs = aggregate(
        members.filter("hub IS NOT NULL"), ["bucket"], commonest="mode(hub, true)"
    )
    members = lookup_join(members.join(blocks, "node"), dominant_hubs, ["bucket"])
    members = materialize_to_storage(
        members.selectExpr(
            "node", "block", "bucket", "(hub = commonest) IS TRUE AS united"
        )
    )
    partner_blocks = aggregate(
        members,
        ["bucket"],
        everyone="collect_set(block)",
        rest="collect_set(IF(united, NULL, block))",
    )
    partner_blocks = partner_blocks.selectExpr(
        "bucket", "stack(2, false, everyone, true, rest) AS (united, partners)"
    )
    return _cells_per_node(
        lookup_join(
            members,
            partner_blocks.filter("size(partners) > 0"),
            ["bucket", "united"],
            "inner",
        )
    )


def _homes(members: DataFrame) -> DataFrame:
    """Find each node's anchor (`home`) by two hops to the minimum candidate id. Nearby nodes tend to share one."""
    min_neighbors = aggregate(members, ["node"], least="min(least)", load="max(load)")
    return lookup_join(
        min_neighbors,
        min_neighbors.selectExpr("node AS least", "least AS home"),
        ["least"],
        "inner",
    )


def _blocks(anchors: DataFrame) -> DataFrame:
    block_counts = aggregate(anchors, ["home"], n_blocks=_BLOCK_COUNT_EXPR)
    return lookup_join(anchors, block_counts, ["home"], "inner").selectExpr(
        "node", "xxhash64(home, pmod(xxhash64(node), n_blocks)) AS block"
    )


def _cells_per_node(members: DataFrame) -> DataFrame:
    """Build each node's `cells` from `partners`, the blocks it must be compared against for each of its buckets."""
    node_partners = aggregate(
        members,
        ["node", "block"],
        partners="array_distinct(flatten(collect_list(partners)))",
    )
    cell_expr = "struct(least(block, other) AS low_block, greatest(block, other) AS high_block, block > other AS is_high)"
    return materialize_to_storage(
        node_partners.selectExpr(
            "node", f"transform(partners, other -> {cell_expr}) AS cells"
        )
    )


def select_cell_pairs(
    cell: pa.Table, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in a symmetric adjacency matrix that are assigned to this cell."""
    if cell["low_block"][0] != cell["high_block"][0]:
        is_high = cell["is_high"].to_numpy()
        adjacency = adjacency & (is_high[:, None] != is_high)
    return np.nonzero(np.triu(adjacency, 1))


def pair_table(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, **metrics: np.ndarray
) -> pa.Table:
    """Build a table of `left_id` (the smaller node id), `right_id` and metrics from pairs of a cell's rows."""
    nodes = cell["node"].to_numpy()
    endpoints = np.sort([nodes[left], nodes[right]], axis=0)
    return pa.table({"left_id": endpoints[0], "right_id": endpoints[1], **metrics})


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union all pairs in place, in a union-find forest where every element points directly to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def summarize_links(
    cell: pa.Table, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Reduce a cell's row pairs, each given once, to `LINK_SUMMARY_SCHEMA`: each node's linked row count and root."""
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_sets(roots, left, right)
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    return pa.table({"node": nodes, "n_links": n_links, "root": min_ids[roots]}).filter(
        n_links > 0
    )


def hub_connected_nodes(block: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return `node` and `hub` for the block's rows that are connected to its hub in a symmetric adjacency matrix."""
    roots = np.arange(len(block))
    union_sets(roots, *np.nonzero(np.triu(adjacency, 1)))
    is_hub = block["node"].to_numpy() == block["hub"].to_numpy()
    return block.select(["node", "hub"]).filter((roots == roots[is_hub]) & ~is_hub)


def count_links(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links` to `members`, which must have `node` and `copies` columns. Exact duplicates count as links."""
    return _with_link_counts(
        members, aggregate(summaries, ["node"], outside="sum(n_links)")
    )


def link_classes(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links` as in `count_links`, and `class_id`, the minimum node id in the connected component."""
    nodes = materialize_to_storage(
        aggregate(
            summaries, ["node"], outside="sum(n_links)", roots="collect_set(root)"
        )
    )
    return _with_link_counts(members, _with_component_ids(nodes)).selectExpr(
        "* EXCEPT (leader)", "nvl(leader, node) AS class_id"
    )


def _with_link_counts(members: DataFrame, nodes: DataFrame) -> DataFrame:
    n_links_expr = "copies - 1 + coalesce(outside, 0) AS n_links"
    return lookup_join(members, nodes, ["node"]).selectExpr(
        "* EXCEPT (outside)", n_links_expr
    )


def _with_component_ids(nodes: DataFrame) -> DataFrame:
    """Replace `roots`, the minimum ids of the sets containing a node, with its connected component id (`leader`).

    A node in multiple sets connects them. Each batch of such nodes unions their roots, which reduces the problem to
    the roots alone. This repeats until no node is in two sets. Near-duplicate groups converge in one or two levels.
    Long chains are repartitioned by a random root of each node, which shortens them by a constant fraction per level.
    """
    levels = [nodes]
    while not (
        overlaps := levels[-1].filter("size(roots) > 1").select("roots")
    ).isEmpty():
        if len(levels) > 2:
            keyed = overlaps.selectExpr(
                "roots",
                f"array_min(transform(roots, r -> xxhash64({len(levels)}, r))) AS lot",
            )
            overlaps = keyed.hint("rebalance", "lot").sortWithinPartitions("lot")
        merged = overlaps.mapInArrow(
            lambda batches: map(_union_roots, batches), "node long, root long"
        )
        levels.append(
            materialize_to_storage(
                aggregate(merged, ["node"], roots="collect_set(root)")
            )
        )
    *lower_levels, labeled = (
        level.selectExpr("* EXCEPT (roots)", "array_min(roots) AS leader")
        for level in levels
    )
    for level in reversed(lower_levels):
        with_parents = lookup_join(
            level, labeled.selectExpr("node AS leader", "leader AS above"), ["leader"]
        )
        labeled = with_parents.selectExpr(
            "* EXCEPT (leader, above)", "nvl(above, leader) AS leader"
        )
    return labeled


def _union_roots(joints: pa.RecordBatch) -> pa.RecordBatch:
    flat_roots, offsets = flat_values(joints["roots"])
    nodes, indices = np.unique(flat_roots, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, indices, np.repeat(indices[offsets[:-1]], np.diff(offsets)))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
