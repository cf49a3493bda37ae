"""A Bloom filter on join keys, used to drop unmatched rows before a join and its shuffle.

All bits for a key are in one 64-bit cell (Putze, Sanders and Singler, WEA 2007), so a membership test is one lookup.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These settings give a false positive rate of about 1 in 200.
KEYS_PER_CELL = 4
BITS_PER_KEY = 4

# Maximum number of cells per filter. Caps the broadcast size at 32 MiB.
MAX_CELLS = 1 << 22

# Above this load the false positive rate would exceed 50%, so no filter is built.
MAX_KEYS_PER_CELL = 32


def might_be_in(key: Column, keys_df: DataFrame) -> Column:
    """Test whether ``key`` is in ``keys_df``, with rare false positives and no false negatives.

    ``keys_df`` must have a single column of the same type as ``key``. Null is treated as a regular key, and the result
    is never null. If there are too many keys for a filter, the result is always true.
    """
    n_keys = keys_df.count()
    n_cells = min(n_keys // KEYS_PER_CELL + 1, MAX_CELLS)
    if not 0 < n_keys <= n_cells * MAX_KEYS_PER_CELL:
        return F.lit(n_keys > 0)

    build_key = F.col("key")
    cell_masks = (
        keys_df.toDF("key")
        .groupBy(_cell_index(build_key, n_cells))
        .agg(F.bit_or(_bit_mask(build_key)))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    cells_bc = keys_df.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf("boolean")
    def are_bits_set(indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(masks.to_numpy() & ~cells_bc.value[indices.to_numpy()] == 0)

    return are_bits_set(_cell_index(key, n_cells), _bit_mask(key))


def _cell_index(key: Column, n_cells: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6 * BITS_PER_KEY) % n_cells


def _bit_mask(key: Column) -> Column:
    """Return the key's bit mask within its cell. Each bit position comes from six of the hash's low-order bits."""
    positions = (
        F.shiftright(F.xxhash64(key), 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
