"""Running aggregates over groups too large for one task.

A standard window sorts each group in a single task. Here each group is split into blocks of
contiguous `order` values. One window runs within each block, and a second window over per-block
aggregates adds the contribution of the other blocks.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns

# A block spans 2**16 order values.
BLOCK_BITS = 16

_WINDOW_FRAMES = {
    "before": "ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    # Spark recomputes UNBOUNDED FOLLOWING frames for every row; this reversed frame is incremental.
    "after": "ORDER BY {} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "all": "",
}
_COMBINE_EXPRS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a group's preceding, following or all rows."""

    aggregate: Literal["sum", "min", "max"]
    value: str
    span: Literal["before", "after", "all"]

    def over(self, value: str, partition_cols: Sequence[str], order: str) -> str:
        """Build the SQL window expression that applies this aggregate to `value`."""
        frame = _WINDOW_FRAMES[self.span].format(order)
        return f"{self.aggregate}({value}) OVER (PARTITION BY {', '.join(partition_cols)} {frame})"


def with_running(
    rows: DataFrame, keys: Sequence[str], order: str, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by the integer expression `order`.

    Keys and order must be non-null, and each group should have few rows per order value to keep
    block sizes bounded. Over an empty frame, a sum is 0 and a minimum or maximum is null.
    """
    block_keys = [*keys, "_block"]
    blocked_df = rows.withColumn("_block", F.expr(f"shiftright({order}, {BLOCK_BITS})"))

    block_aggs = {}
    carry_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for name, spec in columns.items():
        block_aggs[name] = f"{spec.aggregate}({spec.value})"
        carry_exprs[f"_carried_{name}"] = spec.over(name, keys, "_block")
        output_exprs[name] = f"_carried_{name}"
        if spec.span != "all":
            local_exprs[f"_local_{name}"] = spec.over(spec.value, block_keys, order)
            output_exprs[name] = _COMBINE_EXPRS[spec.aggregate].format(
                output_exprs[name], f"_local_{name}"
            )

    carry_df = (
        blocked_df.groupBy(block_keys)
        .agg(*alias_columns(**block_aggs))
        .select(*block_keys, *alias_columns(**carry_exprs))
    )
    local_df = blocked_df.select("*", *alias_columns(**local_exprs))
    return local_df.join(carry_df, block_keys).select(
        *rows.columns, *alias_columns(**output_exprs)
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, sorted by `order`, an integer unique in the group."""
    return with_running(
        rows, keys, order, **{output_col: RunningAggregate("sum", "1", "before")}
    )


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Compute the exact median of the non-null integers in `value_col` for each group.

    Spark's built-in `median` collects a group's values in one buffer. This uses cumulative value
    counts instead. Each row counts `weight` times, and groups with only nulls are omitted.
    """
    grouped = rows.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col)
    cumulative_df = with_running(
        grouped.agg(*alias_columns(_equal=f"sum({weight})")),
        keys,
        value_col,
        _below=RunningAggregate("sum", "_equal", "before"),
        _size=RunningAggregate("sum", "_equal", "all"),
    )
    middle_df = cumulative_df.filter(
        "2 * _below <= _size AND _size <= 2 * (_below + _equal)"
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
