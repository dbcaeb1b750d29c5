"""SQL expressions for the partition keys of growing tables."""

KEY_BUCKETS = 32

_WEEK_SECONDS = 7 * 24 * 3600


def epoch_week_expr(epoch_seconds: str) -> str:
    """Return SQL for the number of whole weeks since the Unix epoch, or 0 for null input."""
    return f"int(coalesce(floor(({epoch_seconds}) / {_WEEK_SECONDS}), 0))"


def hash_bucket_expr(*keys: str) -> str:
    """Return SQL that deterministically hashes `keys` into one of `KEY_BUCKETS` buckets."""
    return f"int(pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS}))"
