"""Single-pass mean and covariance for a small number of columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def mean_and_covariance(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and population covariance matrix, or zeros for empty input.

    Values must be non-null and of moderate magnitude. Each task accumulates a Gram matrix with one
    matrix multiplication per batch, which is much faster than an aggregate per pair of columns.
    """
    size = len(columns) + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), *batch.columns])
            gram += values.T @ values
        yield pa.record_batch({"entry": np.arange(gram.size), "product": gram.ravel()})

    partials = df.select(*columns).mapInArrow(
        compute_gram_matrix, "entry bigint, product double"
    )
    sums = np.zeros((size, size))
    for index, total in partials.groupBy("entry").sum("product").collect():
        sums.flat[index] = total
    moments = sums / max(sums[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)
