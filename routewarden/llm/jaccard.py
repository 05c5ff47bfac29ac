"""The bounds that a Jaccard threshold sets, in whole numbers, for columns and arrays alike."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

Numbers = TypeVar("Numbers", Column, np.ndarray, int)


@dataclass(frozen=True)
class Threshold:
    """Two sets match if ``parts`` of every ``whole`` elements of their union are in both."""

    parts: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.001 <= similarity <= 1:
            raise ValueError(
                f"a Jaccard threshold lies between 0.001 and 1, unlike {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(1000).as_integer_ratio())

    @property
    def distance(self) -> float:
        return 1 - self.parts / self.whole

    def is_met(self, shared: Numbers, both_sizes: Numbers) -> Numbers:
        return shared * self.whole >= (both_sizes - shared) * self.parts

    def least_shared(self, size: Numbers) -> Numbers:
        """How many elements a set shares with any match."""
        return ceil_div(size * self.parts, self.whole)

    def least_shared_with_larger(self, size: Numbers) -> Numbers:
        """How many elements a set shares with any match that is no smaller."""
        return ceil_div(size * 2 * self.parts, self.parts + self.whole)

    def largest_match(self, size: Numbers, most_shared: Numbers) -> Numbers:
        """How large a match of a set can be if they share no more than ``most_shared``."""
        return (
            ceil_div(most_shared * (self.parts + self.whole) + 1, self.parts) - 1 - size
        )

    def allows(self, differing: Numbers, both_sizes: Numbers) -> Numbers:
        """Whether two sets can match if so many elements are in only one of them."""
        return differing * (self.parts + self.whole) <= both_sizes * (
            self.whole - self.parts
        )


def ceil_div(number: Numbers, divisor: int) -> Numbers:
    padded = number + (divisor - 1)
    if isinstance(number, Column):
        return call_function("div", padded, lit(divisor))
    return padded // divisor
