"""Hamming-distance search over bit-sliced fingerprints.

A block stores 64 fingerprints as 64 machine words: word ``p`` holds bit ``p`` of each fingerprint, one per lane. A
single XOR compares a query bit against all lanes, and carry-save addition accumulates the 64 distances in a few words.
"""

import numpy as np

from campaignmart.llm.batches import bounded_slices, expand_counts

LANES = 64

# Target number of query-block comparisons per vectorized batch.
COMPARISONS_AT_ONCE = 1 << 14

# Number of bit planes between pruning checks, which drop comparisons with no lane still within the radius.
PLANES_PER_LOOK = 8

# Bitmask lookup table: element ``n`` has the lowest ``n`` lanes set.
_LOW_LANES = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(LANES + 1)], np.uint64
)


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span the connected components of same-bucket fingerprints within Hamming distance ``radius``.

    ``fingerprints`` must be stored contiguously by bucket. Each edge links a fingerprint to its component's root, so
    there are fewer edges than fingerprints regardless of how many pairs match.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(
        indices + 1 < bucket_ends,
        (bucket_ends - 1) // LANES - (indices + 1) // LANES + 1,
        0,
    )
    roots = indices.copy()
    for batch in bounded_slices(block_counts, COMPARISONS_AT_ONCE):
        queries, block_offsets = expand_counts(block_counts[batch])
        queries += batch.start
        blocks = (queries + 1) // LANES + block_offsets
        start, end = (
            np.clip(bound - blocks * LANES, 0, LANES)
            for bound in (queries + 1, bucket_ends[queries])
        )
        matches, lane_masks = find_lanes_within_radius(
            planes,
            fingerprints[queries],
            blocks,
            _LOW_LANES[end] & ~_LOW_LANES[start],
            radius,
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        _union_components(
            roots, queries[matches[rows]], blocks[matches[rows]] * LANES + lanes
        )
    is_non_root = roots != indices
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by plane and block. The last block is zero-padded."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each signed 64-bit query against the lanes of its block selected by ``lane_masks``.

    Return the indices of comparisons with a match within ``radius``, and a bitmask of the matching lanes for each.
    Counters are initialized with a bias so that a lane overflows exactly when its distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.array(
        [lane_masks * np.uint64(bias >> bit & 1) for bit in range(counter_bits)]
    )
    indices = np.arange(len(queries))

    def xor_plane(plane: int) -> np.ndarray:
        return planes[plane][blocks] ^ (-(queries >> plane & 1)).view(np.uint64)

    for start in range(0, 64, PLANES_PER_LOOK):
        for plane in range(start, start + PLANES_PER_LOOK, 2):
            diff_a = xor_plane(plane)
            diff_b = xor_plane(plane + 1)
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for counter in counters[1:]:
                counter ^= carry
                carry &= ~counter
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        indices, queries, blocks, lane_masks = (
            indices[active],
            queries[active],
            blocks[active],
            lane_masks[active],
        )
        counters = counters.take(active, axis=1)
    return indices, lane_masks


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths so every node points to its component's lowest index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
