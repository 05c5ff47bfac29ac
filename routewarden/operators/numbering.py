"""Row numbers and increasing IDs without a single-partition sort."""

import logging
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from routewarden.session import create_local_df
from routewarden.workspace import materialize

log = logging.getLogger(__name__)

LARGEST_ID = 2**63 - 1

# monotonically_increasing_id() stores the row offset in the lower 33 bits, below the partition ID.
_ROW_OFFSET_BITS = 33
# Gaps may consume at most 1 / _GAP_ALLOWANCE of the remaining ID space.
_GAP_ALLOWANCE = 1024


class IdScheme(StrEnum):
    """Strategy for deriving new IDs from an ordering column.

    SHIFTED offsets the column, preserving its gaps without a shuffle. DENSE assigns consecutive IDs
    and requires a sort. AUTO uses SHIFTED unless the gaps would consume about 0.1% or more of the
    remaining ID space.
    """

    SHIFTED = "shifted"
    DENSE = "dense"
    AUTO = "auto"


def with_row_numbers(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add one-based row numbers, sorted by the ``order`` columns, which must form a unique key.

    Rows are range-partitioned and numbered within each partition. Only the partition row counts
    are collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS),
            }
        )
    )
    offsets, offset = [], 1
    for partition_id, row_count in sorted(
        indexed_df.groupBy("_partition").count().collect()
    ):
        offsets.append((partition_id, offset))
        offset += row_count
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_partition int, _start bigint"
    )
    return indexed_df.join(broadcast(offsets_df), "_partition").select(
        *df.columns, (col("_start") + col("_place")).alias(name)
    )


def with_increasing_ids(
    df: DataFrame,
    order: str,
    name: str,
    above: int,
    bounds_from: DataFrame | None = None,
    scheme: IdScheme = IdScheme.AUTO,
) -> DataFrame:
    """Add IDs greater than ``above`` that increase with the unique integer column ``order``.

    ``bounds_from`` is an optional, cheaper DataFrame for computing the min and max of ``order``.
    It must contain every value of that column.
    """
    min_value, max_value = (bounds_from or df).agg(F.min(order), F.max(order)).first()
    if min_value is None:
        return df.withColumn(name, col(order))
    span = max_value - min_value
    remaining_ids = LARGEST_ID - above
    if IdScheme(scheme) == IdScheme.AUTO:
        scheme = (
            IdScheme.SHIFTED
            if span < remaining_ids // _GAP_ALLOWANCE
            else IdScheme.DENSE
        )
    log.info("%s continues above %d by the %s scheme", name, above, scheme)
    if scheme == IdScheme.SHIFTED:
        if span >= remaining_ids:
            raise OverflowError(
                f"no room above {above} for the gaps in {order}; number densely"
            )
        return df.withColumn(name, col(order) - min_value + (above + 1))
    numbered_df = with_row_numbers(df, [order], name)
    if numbered_df.count() > LARGEST_ID - above:
        raise OverflowError(f"no room for more 64-bit values of {name} above {above}")
    return numbered_df.withColumn(name, col(name) + above)
