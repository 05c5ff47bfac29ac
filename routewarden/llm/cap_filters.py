"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
Similar vectors share many filters, while dissimilar vectors share almost none. Each direction
concatenates one codeword per block of the rotated coordinates, so m blocks of B codewords define
B**m filters. List decoding finds a vector's filters from its sorted block scores, without
evaluating the remaining filters.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from routewarden.llm.batches import lengths_to_offsets, offsets_to_row_indices

SKETCH_BITS = 128

_VECTORS_PER_FILTER = 16
_MIN_FILTERS = 1 << 16
_MAX_CODEWORDS = 2048
_MIN_BLOCK_WIDTH = 32
_GROWTH_PER_BLOCK = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProductCode:
    """A random product code. ``codewords[block]`` holds one pre-rotated codeword per column."""

    codewords: np.ndarray
    hyperplanes: np.ndarray
    threshold: float
    fewest_passed: int

    @classmethod
    def draw(
        cls, dimension: int, vectors: int, passed: int, seed: int
    ) -> "ProductCode":
        """Sample a code with about ``passed`` filters per vector and few vectors per filter."""
        n_filters = max(_MIN_FILTERS, vectors * passed / _VECTORS_PER_FILTER)
        n_blocks = math.ceil(math.log(n_filters, _MAX_CODEWORDS))
        # Smaller caps separate similar vectors more often; compensate with more filters per vector.
        growth = _GROWTH_PER_BLOCK ** (n_blocks - 2)
        passed = passed * growth
        n_codewords = math.ceil((n_filters * growth) ** (1 / n_blocks))
        width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))

        rng = np.random.default_rng([seed, dimension])
        rotation, _ = np.linalg.qr(rng.standard_normal((n_blocks * width, dimension)))
        codebooks = rng.standard_normal((n_blocks, width, n_codewords))
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            n_blocks
        )
        # Derive the threshold from the fraction of the sphere that each cap should cover.
        z_score = -NormalDist().inv_cdf(passed / n_codewords**n_blocks)
        return cls(
            codewords=rotation.reshape(n_blocks, width, dimension).mT @ codebooks,
            hyperplanes=rng.standard_normal((dimension, SKETCH_BITS)),
            threshold=math.sqrt(-math.expm1(-(z_score**2) / (n_blocks * width - 1.5))),
            fewest_passed=passed,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the filters each unit vector passes, as a flat array and offsets."""
        scores = unit_vectors @ self.codewords
        order = np.argsort(-scores, axis=2)
        scores = np.take_along_axis(scores, order, axis=2)
        # A codeword's cost is its gap to the block's top score; the budget bounds the total cost.
        costs = scores[:, :, :1] - scores
        budget = np.maximum(
            scores[:, :, 0].sum(axis=0) - self.threshold, self._least_budget(costs)
        )

        # Costs are below 2, so offsetting rows by 4 lets one searchsorted call cover all rows.
        rows = np.arange(len(unit_vectors))
        n_codewords = scores.shape[2]
        vec_idx = rows
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for cost, codeword_ids in zip(costs, order, strict=True):
            ends = (
                (cost + 4 * rows[:, None])
                .ravel()
                .searchsorted(budget + 4 * vec_idx, "right")
            )
            offsets = lengths_to_offsets(ends - vec_idx * n_codewords)
            parent = offsets_to_row_indices(offsets)
            vec_idx = vec_idx[parent]
            rank = np.arange(offsets[-1]) - offsets[parent]
            filter_ids = filter_ids[parent] * n_codewords + codeword_ids[vec_idx, rank]
            budget = np.maximum(budget[parent] - cost[vec_idx, rank], 0)
        return filter_ids, lengths_to_offsets(
            np.bincount(vec_idx, minlength=len(unit_vectors))
        )

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign sketch: one bit per hyperplane, packed into 64-bit words."""
        return np.packbits(unit_vectors @ self.hyperplanes > 0, axis=1).view(np.int64)

    def _least_budget(self, costs: np.ndarray) -> np.ndarray:
        """Return the minimum budget each vector needs to pass enough filters.

        This relaxes the threshold for vectors that are far from every filter direction.
        """
        min_costs, *remaining_costs = costs[:, :, : self.fewest_passed]
        # The sum of the i-th and j-th lowest costs has a rank of at least i * j.
        ranks = np.arange(1, min_costs.shape[1] + 1)
        i, j = np.nonzero(np.outer(ranks, ranks) <= len(ranks))
        for cost in remaining_costs:
            min_costs = np.sort(min_costs[:, i] + cost[:, j], axis=1)[:, : len(ranks)]
        return min_costs[:, -1] + _ROUNDING_TOLERANCE


def max_hamming_distance(cosine: float) -> int:
    """Return the expected sketch Hamming distance at this cosine plus five standard deviations."""
    p_flip = math.acos(cosine) / math.pi
    return math.ceil(
        SKETCH_BITS * p_flip + 5 * math.sqrt(SKETCH_BITS * p_flip * (1 - p_flip))
    )
