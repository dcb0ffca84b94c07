"""SetSketch: a compact, mergeable and locality-sensitive summary of a set.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantised to an integer on a logarithmic scale. The fraction of equal registers in two
sketches approximates their Jaccard similarity, and the register-wise maximum is the sketch of their
union (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).
"""

import math

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16 bits cover cardinalities from 1 to 10^18.
_BASE = 1.001
_RATE = 20.0
# The increment and the multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def compute_sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes; all zero for the empty set.

    Each element seeds an increasing sequence of values with exponential spacings, each assigned to
    a random register. The sequence stops once it exceeds every register's minimum, so a large set
    costs about one draw per element rather than one per element per register.
    """
    if not len(elements):
        return np.zeros(num_registers, REGISTER_DTYPE)
    minima = np.full(num_registers, np.inf)
    draws_per_round = math.ceil(
        num_registers * (math.log(num_registers) + 2) / len(elements)
    )
    increments = (
        np.arange(1, draws_per_round + 1, dtype=np.uint64)[:, None]
        * _SPLITMIX_INCREMENT
    )
    states, last_values = elements, 0.0
    while len(states):
        next_states = states + increments
        bits = _splitmix64(next_states)
        spacings = -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
        spacings[0] += last_values
        values = np.cumsum(spacings, axis=0)
        register_indices = ((bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
        np.minimum.at(minima, register_indices.ravel(), values.ravel())
        is_active = values[-1] < minima.max()
        states = next_states[-1][is_active]
        last_values = values[-1][is_active]
    levels = np.floor(1 - np.log(minima / (_RATE * num_registers)) / math.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(a, b)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches of non-empty sets, one pair per row.

    The likelihood uses how many registers are greater, smaller and equal, and the two set sizes.
    This is more accurate than using the fraction of equal registers alone.
    """

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        self._greater = (a > b).mean(axis=1)
        self._smaller = (a < b).mean(axis=1)
        self._registers = a.shape[1]
        self._share_a = size_a / (size_a + size_b)
        self._share_b = 1 - self._share_a

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity (closed form for a base near 1)."""
        u, v = self._share_a, self._share_b
        left = u * u * (1 - self._greater)
        right = v * v * (1 - self._smaller)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._greater * self._smaller * (u * v) ** 2
        )
        return ((left + right - root) / (2 * u * v)).clip(0, 1)

    def evidence_below(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio of the estimate to ``threshold`` if below it, else 0."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return np.where(estimate < threshold, log_ratio, 0.0)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed registers at the given similarity."""

        def to_probability(difference: np.ndarray) -> np.ndarray:
            return -np.log1p(-difference.clip(0) * (_BASE - 1) / _BASE) / math.log(
                _BASE
            )

        p_greater = to_probability(self._share_a - self._share_b * similarity)
        p_smaller = to_probability(self._share_b - self._share_a * similarity)
        probabilities = np.stack(
            [p_greater, p_smaller, 1 - p_greater - p_smaller]
        ).clip(1e-300)
        observed = np.stack(
            [self._greater, self._smaller, 1 - self._greater - self._smaller]
        )
        return self._registers * (observed * np.log(probabilities)).sum(axis=0)


def _splitmix64(states: np.ndarray) -> np.ndarray:
    bits = (states ^ states >> 30) * _SPLITMIX_MULTIPLIERS[0]
    bits = (bits ^ bits >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return bits ^ bits >> 31
