"""Connected components, labeled by their minimum node ID.

Edges point from the larger node to the smaller. In each iteration, a node keeps only the edge to
its smallest neighbor and reconnects its other neighbors to that one. Pointer jumping then advances
the retained edge to its target's parent. The algorithm converges when every component is a star
centered on its minimum node. Iterations never add edges or require all edges of a high-degree node
in one partition. Each shortens paths by a constant factor and is materialized to shared storage.
"""

from pyspark.sql import DataFrame

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component.

    `edges` has two columns of the same orderable type. Self-loops and edges with a null endpoint
    are ignored.
    """
    edges = edges.toDF("one", "other").filter("one <> other")
    edges = edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while not _is_star_forest(edges := materialize(edges, "components")):
        parents = edges.groupBy("node").agg(*alias_columns(parent="min(root)"))
        joined_df = join_lookup(edges, parents, ["node"])
        joined_df = join_lookup(
            joined_df, parents.toDF("root", "onward"), ["root"], "left"
        )
        edges = joined_df.selectExpr(
            "if(root = parent, node, root) AS node",
            "if(root = parent, coalesce(onward, root), parent) AS root",
        )
    return edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    roots_by_node = edges.selectExpr(
        "explode(array(node, root)) AS node", "root"
    ).groupBy("node")
    return (
        roots_by_node.agg(*alias_columns(is_torn="min(root) < max(root)"))
        .filter("is_torn")
        .count()
        == 0
    )
