"""Adaptive context-mixing model that combines order-0, order-1 and order-2 predictions of the next token.

Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the symbol that recently followed the
previous one or two symbols, and track a confidence in that prediction. The probability of a symbol ``x`` is::

    w0 * frequency(x) + w1 * (x is the order-1 prediction) + w2 * (x is the order-2 prediction)

The weights are selected by a mixing context (the two confidences and whether the predictions agree) and adapt towards
each order's contribution to the probability of the observed symbols. A block's lanes share the model and advance in
lockstep, vectorized with NumPy. All arithmetic uses integers, so data encoded on one machine decodes on any other.
"""

import numpy as np

WEIGHT_BITS = 8
ORDER_2_BITS = 18
CONFIDENCE_BITS = 2
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
NUM_MIXING_CONTEXTS = 2 << 2 * CONFIDENCE_BITS

# Frequencies and weights are recomputed after steps 1, 2, 4, ... up to this value, and then at every multiple of it.
REFRESH_STEPS = 32

# Number of steps between updates to the per-order contribution counts.
COUNT_UPDATE_STEPS = 8

_GOLDEN_RATIO = 0x9E3779B1


class SymbolPredictor:
    """Tracks one predicted symbol per context, replacing it only after misses have reduced its confidence to zero."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        """Set ``guess`` and ``confidence`` for each lane's context."""
        entries = self._entries.take(contexts)
        self._contexts, self.guess, self.confidence = (
            contexts,
            entries >> CONFIDENCE_BITS,
            entries & MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update predictions from the observed symbols. If several lanes share a context, the last write wins."""
        is_hit = self.guess == symbols
        is_replaceable = self.confidence == 0
        delta = (is_hit & (self.confidence < MAX_CONFIDENCE)).view(np.int8) - (
            ~(is_hit | is_replaceable)
        ).view(np.int8)
        prediction = self.guess + (symbols - self.guess) * is_replaceable
        self._entries[self._contexts] = (
            (prediction << CONFIDENCE_BITS) + self.confidence + delta
        )


class ContextModel:
    """Assigns each of ``alphabet_size`` symbols a coding interval within ``range(2 ** total_bits)`` in every lane.

    At each step, call :meth:`predict`, then :meth:`symbols_at` (when decoding), then :meth:`advance`.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._frequency_bits = max(16, alphabet_size.bit_length() + 2)
        self.total_bits = self._frequency_bits + WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        self._shares = np.full((3, NUM_MIXING_CONTEXTS), 1 << WEIGHT_BITS, np.int64)
        self._first = SymbolPredictor(alphabet_size)
        self._second = SymbolPredictor(1 << ORDER_2_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.intp)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's predictions and the weights for its mixing context."""
        order1, order2 = self._first, self._second
        order1.look_up(self._last)
        order2.look_up(
            ((self._before_last * _GOLDEN_RATIO >> 14) + self._last)
            & ((1 << ORDER_2_BITS) - 1)
        )
        confidences = (order1.confidence << CONFIDENCE_BITS) + order2.confidence
        self._situations = (2 * confidences + (order1.guess == order2.guess)).astype(
            np.intp
        )
        self._lane_weights = [
            weights.take(self._situations) for weights in self._weights
        ]

    def symbols_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``slots``.

        Subtracting the order-1 and order-2 probability mass reduces the search to a single table lookup.
        """
        scale, mass1, mass2 = self._lane_weights
        pred1 = self._first.guess
        pred2 = self._second.guess
        offset1 = slots - (scale * self._starts.take(pred1) + mass2 * (pred2 < pred1))
        offset2 = slots - (scale * self._starts.take(pred2) + mass1 * (pred1 <= pred2))
        predicted_mass = np.minimum(offset1 * (offset1 > 0), mass1)
        predicted_mass += np.minimum(offset2 * (offset2 > 0), mass2)
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        return self._symbol_at.take((slots - predicted_mass) // scale)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the symbols and return their interval starts and widths from before the update."""
        scale, mass1, mass2 = self._lane_weights
        pred1 = self._first.guess
        pred2 = self._second.guess
        indices = symbols.astype(np.intp)
        starts = (
            scale * self._starts.take(indices)
            + mass1 * (pred1 < symbols)
            + mass2 * (pred2 < symbols)
        )
        predicted_masses = mass1 * (pred1 == symbols), mass2 * (pred2 == symbols)
        contributions = scale * self._frequencies.take(indices), *predicted_masses
        widths = contributions[0] + contributions[1] + contributions[2]

        self._first.learn(symbols)
        self._second.learn(symbols)
        self._before_last, self._last = self._last, indices
        self._uncounted.append(indices)
        if self._steps % COUNT_UPDATE_STEPS == 0:
            for shares, contribution in zip(self._shares, contributions, strict=True):
                np.add.at(
                    shares,
                    self._situations,
                    (contribution.astype(np.int64) << WEIGHT_BITS) // widths,
                )
        self._steps += 1
        if self._steps % REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._refresh()
        return starts, widths

    def _refresh(self) -> None:
        self._frequencies = _normalize_counts(
            4 * self._counts + 1, self._frequency_bits
        )
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._symbol_at = None
        self._weights = _normalize_counts(self._shares, WEIGHT_BITS)
        self._weights[1:] <<= self._frequency_bits
        self._shares -= self._shares >> 2


def _normalize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` to approximately proportional positive integers that sum to ``2 ** bits`` along axis 0."""
    cumulative_counts = np.cumsum(counts, axis=0)
    ends = cumulative_counts * ((1 << bits) - len(counts)) // cumulative_counts[-1]
    return (np.diff(ends, axis=0, prepend=0) + 1).astype(np.int32)
