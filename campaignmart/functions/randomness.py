"""Deterministic pseudorandom values computed by hashing a seed and a row key.

Unlike ``rand``, the results are unaffected by input order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, *key: Column | str) -> Column:
    """Hash the seed and key to a value uniformly distributed on [0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *key), 64 - _MANTISSA_BITS
    )
    return hash_bits / float(2**_MANTISSA_BITS)


def random_position(key: Column | str, seed: int, scale: int) -> Column:
    """Return a pseudorandom integer in ``[0, scale]``. Each endpoint is half as likely as an interior value."""
    return F.floor(uniform(seed, key) * scale + 0.5).cast("int")
