"""Mean, population standard deviation and an exact outlier test for integers.

A count exactly two standard deviations from the mean is not an outlier, but in floating point the
result would depend on row order. All statistics are therefore derived from three integer sums.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, sqrt, struct

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


class Moments(NamedTuple):
    """The count, sum and sum of squares of a column."""

    size: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, value: Column, frequency: Column | None = None) -> "Moments":
        """Build the aggregates for ``value``, weighting each row by ``frequency``."""
        frequency = lit(1) if frequency is None else frequency
        weighted = value.cast(_EXACT_DECIMAL_TYPE) * frequency
        return cls(F.sum(frequency), F.sum(weighted), F.sum(weighted * value))

    def over(self, window: WindowSpec) -> "Moments":
        return Moments(*(aggregate.over(window) for aggregate in self))

    def centred(self) -> Column:
        """Return a struct of the sums centred on the integer part of the mean.

        This is the input to `mean`, `deviation` and `is_outlier`. Centring keeps all downstream
        products within 38 digits, even for tables with trillions of rows.
        """
        centre = call_function("div", self.total, self.size)
        remainder = self.total - centre.cast(_EXACT_DECIMAL_TYPE) * self.size
        return struct(
            self.size.alias("size"),
            centre.alias("centre"),
            remainder.alias("excess"),
            (self.squares - centre * (self.total + remainder)).alias("squares"),
        )


def mean(stats: Column) -> Column:
    return stats["centre"] + stats["excess"].cast("double") / stats["size"]


def deviation(stats: Column) -> Column:
    mean_offset = stats["excess"].cast("double") / stats["size"]
    return sqrt(
        stats["squares"].cast("double") / stats["size"] - mean_offset * mean_offset
    )


def is_outlier(value: Column, stats: Column, num_stddevs: float = 2) -> Column:
    """Flag values strictly more than ``num_stddevs`` (k) standard deviations from the mean.

    Given n values whose offsets from the centre have sum r and sum of squares Q, an offset d is an
    outlier if (nd - r)^2 > k^2 * (nQ - r^2). Dividing by n gives the integer comparison
    d * (nd - 2r) + ceil((k^2 + 1) * r^2 / n) > k^2 * Q.
    """
    k2_num, k2_den = (Fraction(str(num_stddevs)) ** 2).as_integer_ratio()
    n, remainder = stats["size"], stats["excess"]
    offset = value.cast(_EXACT_DECIMAL_TYPE) - stats["centre"]
    correction = call_function(
        "div", (k2_num + k2_den) * remainder * remainder + n - 1, n
    )
    return (
        k2_den * offset * (n * offset - 2 * remainder) + correction
        > k2_num * stats["squares"]
    )
