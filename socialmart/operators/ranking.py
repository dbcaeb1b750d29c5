"""Ranking operators: latest record per key, top N per group and surrogate key assignment."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group by the SQL ordering `order_by`, ranked in `place`.

    Spark applies the limit in every input partition before the shuffle (a partial
    WindowGroupLimit), so even a very large group shuffles at most `limit` rows per partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("place", F.expr(rank_expr)).filter(f"place <= {limit}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest record per key by `order_cols`, keeping the entire row including nulls.

    As in `top_n_per_group`, older rows are dropped before the shuffle, so hot keys cause no skew.
    """
    return top_n_per_group(
        df, keys, ", ".join(f"{column} DESC" for column in order_cols), 1
    ).drop("place")


def assign_surrogate_keys(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive keys, in ascending order, to a single-column DataFrame's distinct values.

    Values are sorted globally and numbered within each partition. Only the per-partition row
    counts are collected to the driver, to compute each partition's key offset.
    """
    [column] = df.columns
    sorted_df = (
        df.distinct()
        .orderBy(column)
        .withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed_df = materialize(sorted_df, "sorted-values").selectExpr(
        column,
        f"CAST(shiftright(_slot, {_ROW_BITS}) AS INT) AS _partition",
        f"_slot & {2**_ROW_BITS - 1} AS _row",
    )
    sizes = dict(indexed_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = ", ".join(map(str, accumulate(preceding_sizes, initial=start)))
    return indexed_df.selectExpr(
        f"CAST(array({offsets})[_partition] + _row AS INT) AS {output_col}", column
    )
