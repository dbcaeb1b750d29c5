"""Exact top-k set similarity join: for each set, find the sets that share the most members.

A self-join on member is quadratic in the member's *reach*, the number of sets containing it, and
a single bot can appear in every set. Members are therefore processed in tiers of increasing reach:

* First-tier members appear in few sets, so they generate a bounded number of candidate pairs.
  Members of wider tiers only add to the counts of existing candidates.
* A set is searched in a later tier only if it has enough remaining members for a new candidate to
  match its current k-th best overlap. This prunes most sets.
* Sets with identical remaining members have the same new candidates, so only one representative
  is searched. A member that is in every set then costs one search instead of one per set.
* The search is partitioned into tiles (pairs of blocks of sets), so no task generates all pairs
  for a member, and the last tier keeps only each tile's top rows. Very frequent members are packed
  into 64-bit *words* and compared as bitmasks; every other member gets its own word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.ranking import assign_surrogate_keys, top_n_per_group
from socialmart.workspace import materialize

FIRST_TIER_REACH = 64
SETS_PER_BLOCK = 256
_TIER_GROWTH = 8
# Bit-packing 64 members pays off once each is in an eighth of the sets. These form the last tier.
_PACKED_RATIO = 1 / 8
_PACKED_TIER = 99

_OVERLAP_ORDER = "shared DESC, other"
_OVERLAP_COUNT_SQL = "sum(bit_count(mask & other_mask))"


def find_top_overlaps(
    memberships: DataFrame, limit: int, first_tier_reach: int = FIRST_TIER_REACH
) -> DataFrame:
    """Return, for each owner, the `limit` other owners with the most `shared` members.

    `memberships` has the columns `owner` and `member`. The result has `owner`, `place`, `other`,
    `shared` and `jaccard`. Ties are broken by `other` in ascending order.
    """
    memberships = materialize(memberships.distinct(), "memberships")
    num_owners = memberships.select("owner").distinct().count()
    masks = materialize(
        _encode_bitmasks(memberships, num_owners, first_tier_reach), "member-words"
    )
    later_tiers = masks.filter("tier > 0").select("tier").distinct()
    tiers = [0, *sorted(tier for (tier,) in later_tiers.collect())]

    top_df = None
    for tier in tiers:
        wider_masks = masks.filter(f"tier > {tier}") if tier < tiers[-1] else None
        tier_masks = masks.filter(f"tier = {tier}")
        if top_df is None:
            pairs = tier_masks.join(
                tier_masks.selectExpr("word", "owner AS other", "mask AS other_mask"),
                "word",
            )
            candidates = _add_wider_tier_overlaps(
                pairs.groupBy("owner", "other").agg(
                    *alias_columns(shared=_OVERLAP_COUNT_SQL)
                ),
                wider_masks,
            )
        else:
            top_df = materialize(top_df, "closest-sets")
            unresolved_df = _find_unresolved_owners(
                masks.filter(f"tier >= {tier}"), top_df.filter(f"place = {limit}")
            )
            blocks = num_owners // SETS_PER_BLOCK + 1
            new_candidates = _search_once_per_profile(
                unresolved_df, tier_masks, wider_masks, limit, blocks
            )
            # Pairs found in an earlier tier already have a full count; their count here is partial.
            combined_df = new_candidates.unionByName(top_df.drop("place"))
            candidates = combined_df.groupBy("owner", "other").agg(
                *alias_columns(shared="max(shared)")
            )
        top_df = top_n_per_group(
            candidates.filter("owner <> other"), ["owner"], _OVERLAP_ORDER, limit
        )

    return _with_set_sizes(top_df, memberships).selectExpr(
        "owner",
        "place",
        "other",
        "shared",
        "shared / (owner_size + other_size - shared) AS jaccard",
    )


def count_overlaps_by_tile(
    query_masks: DataFrame, candidate_masks: DataFrame, blocks: int
) -> DataFrame:
    """Count the members `shared` by each query set (`owner`) and candidate set (`other`).

    Both inputs have `owner`, `word` and `mask`. Each pair is aggregated within a single tile, so
    pairs are never shuffled and tiles with no common word are skipped. Disjoint pairs are omitted.
    """
    tile_cols = ["block", "other_block"]
    block_id = F.pmod(F.xxhash64("owner"), F.lit(blocks))
    blocked_dfs = [
        df.withColumn(name, block_id)
        for df, name in zip((query_masks, candidate_masks), tile_cols)
    ]
    query_blocks, candidate_blocks = (
        df.select("word", name).distinct() for df, name in zip(blocked_dfs, tile_cols)
    )
    tiles = query_blocks.join(candidate_blocks, "word")
    queries, candidates = (
        df.join(tiles, ["word", name]) for df, name in zip(blocked_dfs, tile_cols)
    )
    tiled_df = queries.selectExpr(
        *tile_cols, "word", "struct(owner, mask) AS seeker"
    ).unionByName(
        candidates.selectExpr(
            *tile_cols, "word", "struct(owner AS other, mask AS other_mask) AS sought"
        ),
        allowMissingColumns=True,
    )
    # This step has a high fan-out, so the partition count must not depend on the input size.
    num_partitions = int(
        query_masks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped = tiled_df.repartition(num_partitions, *tile_cols).groupBy(
        *tile_cols, "word"
    )
    grouped = grouped.agg(
        *alias_columns(seekers="collect_list(seeker)", others="collect_list(sought)")
    )
    pairs = grouped.selectExpr("*", "inline(seekers)").selectExpr("*", "inline(others)")
    overlaps = pairs.groupBy(*tile_cols, "owner", "other").agg(
        *alias_columns(shared=_OVERLAP_COUNT_SQL)
    )
    return overlaps.filter("shared > 0").drop(*tile_cols)


def _encode_bitmasks(
    memberships: DataFrame, num_owners: int, first_tier_reach: int
) -> DataFrame:
    """Encode each `owner`'s members as one `mask` per `word`, along with the word's `tier`.

    Tiers are logarithmic in reach, so there are few of them. Members that appear in only one set
    cannot contribute to an overlap and are dropped.
    """
    members = (
        memberships.groupBy("member")
        .agg(*alias_columns(reach="count(*)"))
        .filter("reach > 1")
    )
    frequent_members = members.filter(
        F.col("reach") > max(first_tier_reach, _PACKED_RATIO * num_owners)
    )
    indexed_members = members.join(
        assign_surrogate_keys(frequent_members.select("member"), "bit", start=0),
        "member",
        "left",
    )
    tier_expr = (
        f"int(greatest(ceil(log({_TIER_GROWTH}, reach / {first_tier_reach})), 0))"
    )
    encoding_cols = alias_columns(
        tier=f"nvl2(bit, {_PACKED_TIER}, {tier_expr})",
        word="nvl2(bit, string(bit DIV 64), concat(':', member))",
        mask="shiftleft(1L, nvl(bit, 0) % 64)",
    )
    masks = join_lookup(
        memberships, indexed_members.select("member", *encoding_cols), ["member"]
    )
    return masks.groupBy("owner", "tier", "word").agg(
        *alias_columns(mask="bit_or(mask)")
    )


def _add_wider_tier_overlaps(
    pairs: DataFrame, wider_masks: DataFrame | None
) -> DataFrame:
    """Add each pair's overlap in the wider tiers to its `shared` count."""
    if wider_masks is None:
        return pairs
    # Scan the set with fewer wider-tier words and probe the other set for each word.
    oriented_pairs = _with_set_sizes(pairs, wider_masks).selectExpr(
        "owner",
        "other",
        "if(owner_size <= other_size, owner, other) AS walked",
        "if(owner_size <= other_size, other, owner) AS probed",
    )
    common_words = oriented_pairs.join(
        wider_masks.selectExpr("owner AS walked", "word", "mask"), "walked"
    ).join(
        wider_masks.selectExpr("owner AS probed", "word", "mask AS other_mask"),
        ["probed", "word"],
    )
    wider_overlaps = common_words.selectExpr(
        "owner", "other", "bit_count(mask & other_mask) AS shared"
    )
    return (
        pairs.unionByName(wider_overlaps)
        .groupBy("owner", "other")
        .agg(*alias_columns(shared="sum(shared)"))
    )


def _find_unresolved_owners(
    remaining_masks: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return owners whose top k can change, with a 128-bit `profile` hash of remaining members."""
    profiles = remaining_masks.groupBy("owner").agg(
        *alias_columns(
            left="sum(bit_count(mask))",
            profile="struct(bit_xor(xxhash64(0, word, mask)), bit_xor(xxhash64(1, word, mask)))",
        )
    )
    unresolved_df = profiles.join(thresholds, "owner", "left").filter(
        "left >= coalesce(shared, 0)"
    )
    return materialize(unresolved_df.select("owner", "profile"), "unsettled-sets")


def _search_once_per_profile(
    unresolved_df: DataFrame,
    tier_masks: DataFrame,
    wider_masks: DataFrame | None,
    limit: int,
    blocks: int,
) -> DataFrame:
    representatives = unresolved_df.groupBy("profile").agg(
        F.min("owner").alias("owner")
    )
    overlaps = count_overlaps_by_tile(
        join_lookup(tier_masks, representatives, ["owner"], "left_semi"),
        tier_masks,
        blocks,
    )
    # Keep one extra row, since an owner may appear in its own representative's results.
    top_df = top_n_per_group(
        _add_wider_tier_overlaps(overlaps, wider_masks),
        ["owner"],
        _OVERLAP_ORDER,
        limit + 1,
    )
    top_df = top_df.join(representatives, "owner").select("profile", "other", "shared")
    return join_lookup(unresolved_df, top_df, ["profile"]).drop("profile")


def _with_set_sizes(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add both sets' row counts in `memberships`, dropping pairs where either set has no rows."""
    sizes = memberships.groupBy("owner").count()
    for side in ("owner", "other"):
        pairs = join_lookup(pairs, sizes.toDF(side, f"{side}_size"), [side])
    return pairs
