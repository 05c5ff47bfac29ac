"""Stage intermediate results for jobs whose shuffles are about as large as the corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from routewarden.workspace import TemporaryTables, stage

_PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result eagerly, then drop its temporary tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with TemporaryTables() as tables:
            result = stage(operator(*args, **kwargs))
            tables.spare(result)
        return result.rows

    return wrapper


@contextmanager
def without_dictionaries(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable Parquet dictionary encoding, which only adds overhead for hashes."""
    previous_value = spark.conf.get(_PARQUET_DICTIONARY_OPTION, None)
    spark.conf.set(_PARQUET_DICTIONARY_OPTION, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_PARQUET_DICTIONARY_OPTION)
        else:
            spark.conf.set(_PARQUET_DICTIONARY_OPTION, previous_value)
