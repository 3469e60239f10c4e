"""Deterministic pseudo-random values derived from a row's key.

Each value is a hash of a seed, a salt and the key. Unlike ``rand``, it is stable across partitioning, row order
and task retries, and identical in streaming and batch. Different salts give independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Limit precision so that scaling a draw to a range of days never rounds up to the exclusive upper bound.
_FRACTION_BITS = 48


def keyed_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer. Sorting by it gives a reproducible random order."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *key_cols)


def keyed_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic draw from the uniform distribution on [0, 1)."""
    return F.shiftrightunsigned(
        keyed_hash(seed, salt, *key_cols), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)
