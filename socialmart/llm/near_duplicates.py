"""Near-duplicate document clustering using a chosen-path similarity join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. Each set is then compared with one
pivot on each of a few fixed paths, which connects large clusters of near-duplicates in a linear
number of comparisons. The chosen-path trees search for the remaining edges between clusters. All
edges are verified against the full shingle sets.
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.chosen_path import ForestConfig, find_candidate_pairs
from socialmart.llm.components import find_component_roots
from socialmart.llm.corpus import sanitize_text
from socialmart.llm.shingles import confirm_pairs, partner_sizes, compute_signatures
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.workspace import materialize

_PIVOT_PATH_LENGTHS = (3, 3, 4, 4, 6, 12)


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Two documents match if their sets of ASCII-lowercased word shingles have a Jaccard similarity of
    at least `min_percent` percent. Each connected component is identified by its smallest document
    id, and that document is kept. Shingles are compared by their 64-bit hashes.

    A text shorter than `shingle_words` forms a single shingle. Null or blank texts have no shingles
    and never match. Rows with a null id never match either, and are kept. Every row is returned;
    rows that share an id are treated as one document, which matches if any of its texts does. Other
    input columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    signatures = materialize(compute_signatures(texts, shingle_words), "signatures")
    eligible = signatures.filter("size > 0 AND id IS NOT NULL")
    first_aggs = {name: F.first(name) for name in ("size", "signature", "parity")}
    shingle_sets = eligible.groupBy("digest").agg(
        *alias_columns(id="min(id)", copies="count(*)", **first_aggs)
    )
    shingle_sets = materialize(shingle_sets, "distinct-sets")

    shingle_kwargs = {
        "texts": texts,
        "width": shingle_words,
        "min_percent": min_percent,
    }
    verify_pairs = partial(confirm_pairs, **shingle_kwargs)
    get_size_bounds = partial(partner_sizes, **shingle_kwargs)
    pivot_components = find_component_roots(
        verify_pairs(_find_pivot_pairs(shingle_sets))
    )
    candidates = find_candidate_pairs(
        shingle_sets, pivot_components, min_percent / 100, forest, get_size_bounds
    )
    edges = verify_pairs(materialize(candidates, "candidate-pairs"))
    canonical_ids = shingle_sets.filter("copies > 1").selectExpr(
        "digest", "id AS original"
    )
    exact_duplicates = join_lookup(
        eligible.select("digest", "id"), canonical_ids, ["digest"]
    ).drop("digest")
    components = find_component_roots(
        exact_duplicates.union(pivot_components).union(edges)
    )

    return signatures.join(components.toDF("id", "root"), "id", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def _find_pivot_pairs(shingle_sets: DataFrame) -> DataFrame:
    """Bucket sets by each fixed signature path and pair them with their bucket's smallest id."""
    starts = accumulate(_PIVOT_PATH_LENGTHS, initial=1)
    path_hashes = [
        F.xxhash64(F.slice("signature", *band))
        for band in zip(starts, _PIVOT_PATH_LENGTHS)
    ]
    members = shingle_sets.select("id", F.explode(F.array(path_hashes)).alias("path"))
    pivots = members.groupBy("path").agg(
        *alias_columns(low="min(id)", members="count(*)")
    )
    pairs = join_lookup(members, pivots.filter("members > 1"), ["path"]).filter(
        "low < id"
    )
    return pairs.selectExpr("low", "id AS high")
