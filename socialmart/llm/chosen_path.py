"""Candidate pair generation using the Chosen Path similarity join.

See Christiani, Pagh and Sivertsen, ICDE 2018.

All sets start at the root of a tree. Each node samples MinHash signature positions, 1 / threshold
on average, and for each position routes every set to a child keyed by its token there. A pair at
the similarity threshold therefore shares one child in expectation, while less similar pairs are
separated. Small nodes are compared by brute force, and enough independent trees are built that a
similar pair shares a leaf with high probability.

Sets already known to be connected need no comparison, so a node is small if it has few sets outside
its largest group (`outsiders`), regardless of that group's size. Branching is least effective on
large clusters of variants just below the threshold. Sets in large nodes therefore first get an
exact upper bound on the size of a match (`reach`) and are pruned from nodes where every set
exceeds it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.shingles import SIGNATURE_LENGTH
from socialmart.operators.frames import join_lookup, alias_columns, union_all
from socialmart.workspace import materialize

# Reject pairs whose signature match count is more than this many standard deviations too low.
_MAX_STD_DEVIATIONS = 4.5
# Up to this many `outsiders`, brute-force comparison is cheaper than computing size bounds.
_SMALL_NODE_SIZE = 8
_SIZE_FILTER = "reach >= smallest"
_ROUNDING_TOLERANCE = 1e-6
_PROBE_BATCH_SIZE = 32


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters for the Chosen Path forest.

    `recall` is the probability of finding a pair that is exactly at the threshold and traverses all
    `max_depth` levels. Nearly all pairs reach a small node immediately and have much higher recall.
    A small node has at most `node_limit` sets outside its largest group.
    """

    recall: float = 0.99
    node_limit: int = 256
    max_depth: int = 12

    def trees(self, threshold: float) -> int:
        """Return the number of trees needed for `recall`, given the per-tree miss probability."""
        extra_branch_prob, min_branches = math.modf(1 / threshold)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def find_candidate_pairs(
    sets: DataFrame,
    groups: DataFrame,
    threshold: float,
    config: ForestConfig,
    compute_size_bounds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `low` and `high` IDs of cross-group pairs that may meet the similarity `threshold`.

    `sets` has columns `id`, `size`, `signature` and `parity`. `groups` maps each `node` known to be
    connected to a smaller ID to its `root`. `compute_size_bounds` uses the full contents of the
    given sets to bound the size of their possible matches.
    """
    leaves = _build_leaves(sets, groups, threshold, config, compute_size_bounds)
    sketch_expr = (
        "transform(signature, token -> tinyint(shiftright(token, 1) & 127)) AS sketch"
    )
    sketches = apply_bloom_filter(sets, leaves, "id").selectExpr(
        "id", "size", "parity", sketch_expr
    )
    members = _split_into_tiles(leaves, config.node_limit).join(sketches, "id")
    member_struct = F.struct(members.drop("node", "tile").columns)
    tiles = members.groupBy("node", "tile").agg(
        F.collect_list(member_struct).alias("members")
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_tiles(batch["members"], threshold)

    return tiles.select("members").mapInArrow(
        compare_batches, "low BIGINT, high BIGINT"
    )


def _build_leaves(
    sets: DataFrame,
    groups: DataFrame,
    threshold: float,
    config: ForestConfig,
    compute_size_bounds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members of all leaf nodes, each with its maximum match size as `reach`."""
    num_trees = config.trees(threshold)
    nodes_expr = f"flatten(transform(sequence(1L, {num_trees}L), node -> {_child_nodes_expr(threshold)}))"
    assigned_df = sets.select("id", "size", *alias_columns(nodes=nodes_expr))
    with_roots_df = assigned_df.join(groups.toDF("id", "root"), "id", "left")
    level_df = _filter_multi_group_nodes(
        with_roots_df.selectExpr(
            "id", "size", "coalesce(root, id) AS root", "explode(nodes) AS node"
        )
    )
    skip_size_bounds, is_leaf = (
        F.col("outsiders") <= limit for limit in (_SMALL_NODE_SIZE, config.node_limit)
    )
    leaves = [
        level_df.filter(skip_size_bounds).withColumn(
            "reach", F.ceil(F.col("size") / threshold)
        )
    ]

    # Prune sets that collide with other groups on too few root-level tokens to match any of them.
    tree_roots = sets.sparkSession.range(1, num_trees + 1, numPartitions=1).toDF("node")
    [num_positions] = tree_roots.selectExpr(
        f"sum({_branch_count_expr(threshold)})"
    ).first()
    needs_bounds = F.bool_or(~skip_size_bounds) & (
        F.count("*") >= _min_signature_matches(num_positions, threshold)
    )
    candidate_sets = (
        level_df.groupBy("id", "root")
        .agg(*alias_columns(contested=needs_bounds))
        .filter("contested")
    )
    level_df = level_df.filter(~skip_size_bounds).join(
        materialize(compute_size_bounds(candidate_sets), "reaches"), "id"
    )

    for _ in range(1, config.max_depth):
        oversized_df = level_df.filter(~is_leaf).filter(_SIZE_FILTER)
        if oversized_df.count() == 0:
            break
        leaves.append(level_df.filter(is_leaf))
        signatures_df = oversized_df.join(
            apply_bloom_filter(sets.select("id", "signature"), oversized_df, "id"), "id"
        )
        children_expr = f"explode({_child_nodes_expr(threshold)}) AS node"
        level_df = _filter_multi_group_nodes(
            signatures_df.selectExpr("id", "size", "root", "reach", children_expr)
        )
    return union_all([*leaves, level_df]).filter(_SIZE_FILTER)


def _min_signature_matches(num_positions: int, threshold: float) -> float:
    """Return a high-confidence lower bound on a similar pair's matching signature positions."""
    return num_positions * threshold - _MAX_STD_DEVIATIONS * math.sqrt(
        num_positions * threshold * (1 - threshold)
    )


def _branch_count_expr(threshold: float) -> str:
    """Return SQL for the number of signature positions that `node` samples."""
    return f"int({1 / threshold}D + pmod(xxhash64(node), 1024) / 1024)"


def _child_nodes_expr(threshold: float) -> str:
    """Return SQL for the children of `node` that a set is routed to by its `signature`."""
    token_expr = f"signature[int(pmod(xxhash64(node, branch), {SIGNATURE_LENGTH}))]"
    child_expr = f"xxhash64(node, branch, {token_expr})"
    return f"transform(sequence(1, {_branch_count_expr(threshold)}), branch -> {child_expr})"


def _filter_multi_group_nodes(members: DataFrame) -> DataFrame:
    """Keep the members of nodes that contain multiple groups, and add per-node statistics.

    The statistics are `total` (set count), `main` (largest group), `outsiders` (number of sets
    outside that group) and `smallest` (minimum set size).
    """
    group_stats = members.groupBy("node", "root").agg(
        *alias_columns(count="count(*)", size="min(size)")
    )
    node_stats = group_stats.groupBy("node").agg(
        *alias_columns(
            total="sum(count)",
            outsiders="sum(count) - max(count)",
            main="max(struct(count, root)).root",
            smallest="min(size)",
        )
    )
    return materialize(
        join_lookup(members, node_stats.filter("outsiders > 0"), ["node"]), "tree-level"
    )


def _split_into_tiles(leaves: DataFrame, tile_size: int) -> DataFrame:
    """Split each leaf's `outsiders` x `total` comparison matrix into square tiles.

    Tiles have about `tile_size` sets per side. A small node has one row of tiles. A node that is
    still oversized at maximum depth has several, so it is compared in full while no task holds more
    than one of its tiles.
    """
    grid_df = leaves.selectExpr(
        *("node", "id", "root", "reach"),
        f"int(ceil(outsiders / {tile_size})) AS height",
        f"int(ceil(total / {tile_size})) AS width",
        "if(root = main, NULL, pmod(hash(id, 1), height)) AS y",
        "pmod(hash(id, 2), width) AS x",
    )
    target_tiles = "transform(sequence(0, height - 1), it -> bigint(it) * width + x)"
    probe_tiles = "transform(sequence(0, width - 1), it -> bigint(y) * width + it)"
    tiles = f"if(y IS NULL, {target_tiles}, array_union({target_tiles}, {probe_tiles}))"
    return grid_df.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        *("node", "tile", "id", "root", "reach"),
        "tile DIV width <=> y AS is_probe",
        "tile % width = x AS is_target",
    )


def _compare_tiles(tiles: pa.ListArray, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield each tile's probe-target pairs that pass the size, parity and signature filters."""
    min_matches = _min_signature_matches(SIGNATURE_LENGTH, threshold)
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    ids, roots, sizes, size_bounds, is_probe, is_target = (
        tiles.values.field(name).to_numpy(zero_copy_only=False)
        for name in ("id", "root", "size", "reach", "is_probe", "is_target")
    )
    sketches, parities = (
        tiles.values.field(name).flatten().to_numpy().reshape(len(ids), -1)
        for name in ("sketch", "parity")
    )
    for start, stop in pairwise(tiles.offsets.to_pylist()):
        probes = start + np.flatnonzero(is_probe[start:stop])
        targets = start + np.flatnonzero(is_target[start:stop])
        for offset in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_batch = probes[offset : offset + _PROBE_BATCH_SIZE, None]
            size_mask = (sizes[probe_batch] <= size_bounds[targets]) & (
                sizes[targets] <= size_bounds[probe_batch]
            )
            rows, columns = np.nonzero(
                size_mask & (roots[probe_batch] != roots[targets])
            )
            left = probe_batch[rows, 0]
            right = targets[columns]
            parity_xor = (parities[left] ^ parities[right]).view(np.uint64)
            hamming_distance = np.bitwise_count(parity_xor).sum(axis=1)
            parity_mask = (
                hamming_distance
                <= max_diff_ratio * (sizes[left] + sizes[right]) + _ROUNDING_TOLERANCE
            )
            left = left[parity_mask]
            right = right[parity_mask]
            signature_mask = (sketches[left] == sketches[right]).sum(
                axis=1
            ) >= min_matches
            if signature_mask.any():
                low, high = np.sort(
                    [ids[left[signature_mask]], ids[right[signature_mask]]], axis=0
                )
                yield pa.record_batch({"low": low, "high": high})
