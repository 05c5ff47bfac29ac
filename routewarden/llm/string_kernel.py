"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) on words.

Similarity is measured by the four-character subsequences two words share, contiguous or not. Each
skipped character multiplies a subsequence's weight by a decay factor. The start and end markers of
a word count as characters. Feature vectors are normalised to unit length, assuming that no
subsequence repeats.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routewarden.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
)

_FEATURE_BITS = 22
_SUBSEQUENCE_LENGTH = 4
_MAX_SKIPS = 2
_DECAY = 0.7
_MATCHES_PER_BATCH = 1 << 19
# An odd 32-bit multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SKIP_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, _SUBSEQUENCE_LENGTH + _MAX_SKIPS), _SUBSEQUENCE_LENGTH - 1
    )
]


def zero_vector() -> np.ndarray:
    return np.zeros(1 << _FEATURE_BITS, np.float32)


class Subsequences:
    """Hashed subsequence feature vectors for a batch of words."""

    def __init__(self, words: pa.StringArray):
        delimited = pc.binary_join_element_wise("^", words, "$", "")
        text = flatten_bytes(delimited)[0].tobytes().decode() + "\0" * max(
            map(max, _SKIP_PATTERNS)
        )
        lengths = pc.utf8_length(delimited).to_numpy()
        self.count = len(words)
        self._letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self._offsets = lengths_to_offsets(lengths)
        self._word = offsets_to_row_indices(self._offsets)
        self._room = (
            self._offsets[1:][self._word] - np.arange(len(self._word))
        ).astype(np.int32)
        squared_norms = sum(
            np.maximum(lengths - pattern[-1], 0) * _decay_weight(pattern) ** 2
            for pattern in _SKIP_PATTERNS
        )
        self._scale = 1 / np.sqrt(np.maximum(squared_norms, 1))

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's feature vector with ``vector``."""
        total = np.zeros(len(self._word), np.float32)
        for features, in_bounds, weight in self._by_shape():
            total += vector[features] * in_bounds * np.float32(weight)
        return np.bincount(self._word, total, self.count) * self._scale

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of the words' feature vectors, weighted by ``coefficients``."""
        vector = zero_vector()
        self.tally(coefficients * self._scale, vector)
        return vector

    def tally(self, counts: np.ndarray, vector: np.ndarray) -> None:
        """Add weighted subsequence counts to ``vector`` in place, given per-word ``counts``."""
        position_counts = counts[self._word].astype(np.float32)
        for features, in_bounds, weight in self._by_shape():
            np.add.at(
                vector,
                features[in_bounds],
                position_counts[in_bounds] * np.float32(weight),
            )

    def kernel(self, other: "Subsequences") -> np.ndarray:
        """Compute the kernel matrix between these words and those of ``other``."""
        word_ids, feature_ids, values = self._entries()
        other_word_ids, other_feature_ids, other_values = other._entries()
        first_match = other_feature_ids.searchsorted(feature_ids)
        n_matches = other_feature_ids.searchsorted(feature_ids, "right") - first_match
        sums = np.zeros(self.count * other.count)
        for batch in slice_by_size(
            pa.array(np.arange(len(word_ids))), n_matches, _MATCHES_PER_BATCH
        ):
            offsets = lengths_to_offsets(n_matches[batch])
            batch_idx = offsets_to_row_indices(offsets)
            left_idx = batch.to_numpy()[batch_idx]
            right_idx = (
                first_match[left_idx] + np.arange(offsets[-1]) - offsets[batch_idx]
            )
            flat_idx = word_ids[left_idx] * other.count + other_word_ids[right_idx]
            np.add.at(sums, flat_idx, values[left_idx] * other_values[right_idx])
        return sums.reshape(self.count, other.count)

    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word ID, feature ID and value of every subsequence, sorted by feature ID."""
        parts = [
            (
                self._word[in_bounds],
                features[in_bounds],
                self._scale[self._word[in_bounds]] * weight,
            )
            for features, in_bounds, weight in self._by_shape()
        ]
        word_ids, feature_ids, values = map(np.concatenate, zip(*parts, strict=True))
        order = feature_ids.argsort()
        return word_ids[order], feature_ids[order], values[order]

    def _by_shape(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield each skip pattern's per-position feature IDs, within-word mask and decay weight."""
        for pattern in _SKIP_PATTERNS:
            hashes = np.zeros(len(self._word), np.uint32)
            for offset in pattern:
                hashes ^= self._letters[offset : offset + len(hashes)]
                hashes *= _HASH_MULTIPLIER
            yield hashes >> np.uint32(32 - _FEATURE_BITS), self._room > pattern[
                -1
            ], _decay_weight(pattern)


def _decay_weight(pattern: tuple[int, ...]) -> float:
    return _DECAY ** (pattern[-1] + 1 - len(pattern))
