"""Weighted apportionment of a total across sources, as exact fractions or integer seat counts."""

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to the weights, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    exact_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        shares[source] = min(
            remaining * exact_weights[source] / remaining_weight, Fraction(caps[source])
        )
        remaining = remaining - shares[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return shares


def sainte_lague(
    total_seats: int, weights: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate ``total_seats`` using the Sainte-Laguë method with per-source caps.

    Each seat goes to the source with the highest quotient ``weight / (2 * seats + 1)`` among those below their cap.
    Ties go to the lowest source index. Increasing ``total_seats`` never reduces an allocation (house monotonicity).
    """
    caps = [cap if weight > 0 else 0 for weight, cap in zip(weights, caps, strict=True)]
    if total_seats >= sum(caps):
        return caps
    seats = _guaranteed_seats(total_seats, np.array(weights, float), np.array(caps))

    def make_heap_entry(source: int) -> tuple[Fraction, int]:
        return -Fraction(weights[source]) / (2 * seats[source] + 1), source

    heap = sorted(
        make_heap_entry(source)
        for source, cap in enumerate(caps)
        if seats[source] < cap
    )
    for _ in range(total_seats - sum(seats)):
        _, source = heapq.heappop(heap)
        seats[source] += 1
        if seats[source] < caps[source]:
            heapq.heappush(heap, make_heap_entry(source))
    return seats


def _guaranteed_seats(
    total_seats: int, weights: np.ndarray, caps: np.ndarray
) -> list[int]:
    """Find a lower bound within a seat or two of each allocation, using bisection to avoid one iteration per seat."""

    def allocate_seats(seats_per_weight: float) -> np.ndarray:
        return np.minimum(np.floor(weights * seats_per_weight + 0.5), caps)

    low = 0.0
    high = (total_seats + 1) / weights[weights > 0].min()
    while low < (mid := (low + high) / 2) < high:
        low, high = (
            (mid, high) if allocate_seats(mid).sum() <= total_seats else (low, mid)
        )
    return np.maximum(allocate_seats(low) - 1, 0).astype(np.int64).tolist()
