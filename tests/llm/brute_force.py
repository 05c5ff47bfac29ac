"""Brute-force, all-pairs reference implementations of the similarity operators in plain Python."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def is_similar(a: set, b: set, similarity: Fraction) -> bool:
    intersection = len(a & b)
    union = len(a) + len(b) - intersection
    return (
        intersection > 0
        and intersection * similarity.denominator >= union * similarity.numerator
    )


def groups(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """For each row, return the minimum ID in its connected component and the row's degree."""
    neighbors = defaultdict(set)
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            neighbors[a].add(b)
            neighbors[b].add(a)
    result = []
    for row in range(len(ids)):
        visited, frontier = {row}, {row}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        min_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        result.append((min_id, len(neighbors[row])))
    return result


def jaccard_groups(docs: Sequence[tuple], similarity: str, size: int) -> list[tuple]:
    ids = [row[0] for row in docs]
    shingle_sets = [shingles(row[1], size) for row in docs]
    threshold = Fraction(similarity)
    components = groups(
        ids, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], threshold)
    )
    return [
        (ids[row], len(shingle_sets[row]), *components[row]) for row in range(len(docs))
    ]


def embedding_groups(vectors: Sequence[tuple], min_cosine: float) -> list[tuple]:
    def normalize(vector: list | None, label: int | None) -> np.ndarray | None:
        array = np.array(vector or [], np.float32).astype(float)
        is_valid = label is not None and np.isfinite(array).all() and array.any()
        return array / np.linalg.norm(array) if is_valid else None

    def has_edge(a: int, b: int) -> bool:
        if (
            normalized[a] is None
            or normalized[b] is None
            or len(normalized[a]) != len(normalized[b])
        ):
            return False
        return (
            vectors[a][2] == vectors[b][2]
            and normalized[a] @ normalized[b] >= min_cosine
        )

    ids = [row[0] for row in vectors]
    normalized = [normalize(*row[1:]) for row in vectors]
    components = zip(ids, groups(ids, has_edge), strict=True)
    return [
        (vec_id, degree, min_id, min_id == vec_id)
        for vec_id, (min_id, degree) in components
    ]


def remove_duplicate_lines(docs: Sequence[tuple], similarity: str) -> list[tuple]:
    """Return the ID, deduplicated text and removed line numbers of each document."""
    threshold = Fraction(similarity)
    seen_word_sets = []
    results = {}
    for doc_id, text in sorted(set(docs), key=lambda row: (row[0] is not None, row[0])):
        kept_lines, removed_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            word_set = set(words(line))
            if any(is_similar(word_set, other, threshold) for other in seen_word_sets):
                removed_line_numbers.append(line_number)
            else:
                kept_lines.append(line)
            seen_word_sets.append(word_set)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            tuple(removed_line_numbers),
        )
    return [results[row] for row in docs]
