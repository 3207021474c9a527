"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 48


def sampling_hash(key: Column) -> Column:
    """Return the hash used to sample rows. It is independent of partitioning and retries."""
    return pmod(xxhash64(key), lit(_HASH_RANGE))


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``total_rows`` in ``df``, by lowest hash of ``key``."""
    # Oversample slightly so that enough rows almost surely pass while tasks send few extra rows.
    fraction = (1.2 * max_rows + 100) / max(total_rows, 1)
    return (
        df.where(sampling_hash(key) < fraction * _HASH_RANGE)
        .sort(sampling_hash(key))
        .limit(max_rows)
    )
