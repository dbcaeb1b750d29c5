"""Bounded-size summaries of arbitrarily large tables, safe to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BLOOM_FILTER_WORDS = 1 << 19


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` to rows whose `key` may be in `keys_df`, without shuffling `df`.

    Uses a blocked Bloom filter stored as a table of at most 2^19 64-bit words. Follow it with an
    exact join to remove false positives, which become more frequent beyond about 10 million keys.
    """
    word_index = F.expr(f"pmod(xxhash64({key}), {_MAX_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (32, 40)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def select_most_frequent(counts: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Select the rows with the most `occurrences`, keeping their total `cost` within `budget`.

    The cutoff comes from a log-scale histogram of a few hundred bins, which avoids a global sort.
    """
    frequency_bin = F.floor(8 * F.log2("occurrences"))
    histogram = counts.groupBy(frequency_bin).agg(F.sum(cost)).collect()
    for bin_index, bin_cost in sorted(histogram, reverse=True):
        budget -= bin_cost
        if budget < 0:
            return counts.filter(frequency_bin > bin_index)
    return counts
