"""Check for leaked temporary tables in the shared folder, which other applications may also use."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from routewarden import filesystem, workspace


@contextmanager
def leaving_tables(spark: SparkSession, count: int) -> Iterator[None]:
    """Run the block with an isolated subfolder and assert that ``count`` tables remain in it."""
    folder = workspace.create_scratch_folder(spark)
    with patch.object(workspace, "shared_folder", return_value=folder):
        yield
    assert len(filesystem.list_directory(spark, folder)) == count
