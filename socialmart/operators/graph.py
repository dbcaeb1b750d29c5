"""Graph algorithms over an edge table with the columns `source` and `target`.

Each iteration is a join and a grouped sum or maximum, so adjacency lists are never collected.
Results are checkpointed to shared storage, so losing an executor costs only a few iterations.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup, alias_columns, union_all
from socialmart.workspace import materialize

_STEPS_PER_TABLE = 4


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` and `in_degree` of each `node`, ignoring duplicate edges.

    Initial scores are uniform, and dangling nodes distribute their score across all nodes.

    Each iteration adds a uniform base score to all nodes, which later iterations propagate along
    the edges. It is therefore enough to propagate a unit weight from each node and scale each step
    by its base score afterwards. This avoids a global aggregation between iterations.
    """
    edges = edges.distinct()
    edge_weights = edges.groupBy("source").agg(
        *alias_columns(share=f"{damping}D / count(*)")
    )
    weighted_edges = materialize(join_lookup(edges, edge_weights, ["source"]), "links")
    endpoints = weighted_edges.selectExpr(
        "stack(2, source, 0, target, 1) AS (node, incoming)"
    )
    initial_df = endpoints.groupBy("node").agg(
        *alias_columns(step="0", weight="1D", in_degree="sum(incoming)")
    )
    initial_df = materialize(initial_df, "nodes")
    steps_df = initial_df.unionByName(
        _propagate_weights(weighted_edges, initial_df, iterations),
        allowMissingColumns=True,
    )

    # Scores sum to 1, so each iteration redistributes the mass that was not propagated.
    step_totals = dict(steps_df.groupBy("step").sum("weight").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * step_totals.get(step, 0) for step, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / step_totals.get(0, 1))
    score = F.sum(F.col("weight") * F.lit(base_scores)[F.col("step")])
    return steps_df.groupBy("node").agg(
        *alias_columns(in_degree="max(in_degree)", score=score)
    )


def _propagate_weights(
    edges: DataFrame, initial_df: DataFrame, num_steps: int
) -> DataFrame:
    """Propagate the initial weights along `edges` and return the `weight` per `node` and `step`."""
    # The next step's join would infer this filter. Applying it up front enables shuffle reuse.
    edges = edges.filter("target IS NOT NULL")
    weights = initial_df
    batch_dfs = [initial_df.select("node", "step", "weight").limit(0)]
    for batch in batched(range(1, num_steps + 1), _STEPS_PER_TABLE):
        step_dfs = []
        for step in batch:
            contributions = join_lookup(
                edges, weights.selectExpr("node AS source", "weight"), ["source"]
            )
            by_target = contributions.groupBy(*alias_columns(node="target"))
            weights = by_target.agg(*alias_columns(weight="sum(weight * share)"))
            step_dfs.append(weights.selectExpr("*", f"{step} AS step"))
        batch_dfs.append(materialize(union_all(step_dfs), "walks"))
        weights = batch_dfs[-1].filter(f"step = {batch[-1]}")
    return union_all(batch_dfs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, identified by an arbitrary member.

    The graph is contracted until no edges remain: each node is replaced by the highest-degree node
    among itself and its neighbours, which merges a hub's neighbours in one iteration. Ties are
    broken by a hash reseeded every iteration, so long chains shrink by a constant factor each time.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        for endpoint in ("source", "target"):
            relabelled_edges = edges.join(
                leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabelled_edges.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        edges = _simplify_edges(edges)

    components = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined_df = join_lookup(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops."""
    undirected_edges = edges.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(undirected_edges.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, leader)"
    )
    degrees = directed_edges.groupBy("leader").agg(*alias_columns(degree="count(*)"))
    candidates = join_lookup(directed_edges, degrees, ["leader"]).unionByName(
        degrees.withColumn("node", F.col("leader"))
    )
    leader_expr = f"max(struct(degree, xxhash64({seed}, leader), leader)).leader"
    return candidates.groupBy("node").agg(*alias_columns(leader=leader_expr))
