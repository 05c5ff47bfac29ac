"""Read delivered text files into a DataFrame of numbered lines.

A first pass counts the lines in each file split, which also verifies that every file is readable.
Line numbers are then assigned during the job's own scan, so the lines are never copied or shuffled.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from routewarden import filesystem
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.schemas import Table
from routewarden.sources.base import DATA_ERRORS, error_text
from routewarden.workspace import materialize

_FILE_SPLIT_KEY = ("file_path", "file_block_start")
_MODIFICATION_TIME_COLUMN = "file_modification_time"
_MAX_CHECKED_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class TextFiles:
    """Reads headerless ``.dat`` or ``.csv`` files, plain or compressed.

    ``paths`` maps each table name to files, folders or globs.
    """

    spark: SparkSession
    paths: Mapping[str, Sequence[str]]

    def lines(
        self,
        table: Table,
        skipped: list[str] | None = None,
        seen_files: set[str] | None = None,
    ) -> DataFrame:
        """Read all lines, numbered by file path and then by position within each file.

        The files must not change until the result has been consumed.
        """
        input_paths = self.paths.get(table.name, [])
        missing_paths = [
            path for path in input_paths if not filesystem.path_exists(self.spark, path)
        ]
        existing_paths = [path for path in input_paths if path not in missing_paths]
        if not existing_paths or (missing_paths and skipped is None):
            raise FileNotFoundError(f"no delivered {table.name} at {missing_paths}")
        if skipped is not None:
            skipped.extend(f"no file at {path}" for path in missing_paths)
        scan_df, offsets_df = self._counted(
            existing_paths, set(seen_files or ()), skipped
        )
        if seen_files is not None:
            seen_files.update(
                row.file_path
                for row in offsets_df.select("file_path").distinct().collect()
            )
        return join_lookups(
            scan_df, Lookup(offsets_df, _FILE_SPLIT_KEY), spread_by=["place"]
        ).select(
            (col("place") + col("id_shift")).alias("line_id"),
            "file_name",
            (col("place") + col("number_shift")).cast("int").alias("line_no"),
            col(_MODIFICATION_TIME_COLUMN).alias("exported_at"),
            col("value").alias("raw_line"),
        )

    def _counted(
        self, paths: list[str], excluded_files: set[str], skipped: list[str] | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the scan and its split offsets, skipping corrupt files if ``skipped`` is given.

        Corrupt files are excluded entirely; ``ignoreCorruptFiles`` would keep their leading lines.
        The first failure triggers a single-pass check of all gzip files. Only other kinds of
        corruption, which are rare, cost one pass per file.
        """
        gzip_checked = False
        while True:
            scan_df = self._scan(paths, excluded_files)
            try:
                return scan_df, materialize(_compute_split_offsets(scan_df))
            except DATA_ERRORS as error:
                corrupt_uri = _get_corrupt_file_uri(error)
                if (
                    skipped is None
                    or corrupt_uri is None
                    or corrupt_uri in excluded_files
                ):
                    raise
                file_errors = {corrupt_uri: error_text(error)}
            if not gzip_checked:
                file_errors, gzip_checked = (
                    file_errors | self._damaged_gzip_files(paths),
                    True,
                )
            skipped.extend(
                file_errors[path] for path in sorted(set(file_errors) - excluded_files)
            )
            excluded_files |= set(file_errors)

    def _scan(self, paths: list[str], excluded_files: set[str]) -> DataFrame:
        # Split on line feeds only; a carriage return within a line is data.
        text_df = self.spark.read.text(paths, lineSep="\n").select(
            "value", "_metadata.*"
        )
        filtered_df = text_df.filter(~col("file_path").isin(excluded_files)).select(
            "value", *_FILE_SPLIT_KEY, _MODIFICATION_TIME_COLUMN
        )
        return _pin_partitions(
            filtered_df.withColumn("place", monotonically_increasing_id())
        )

    def _damaged_gzip_files(self, paths: list[str]) -> dict[str, str]:
        def find_corrupt_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, content in zip(
                    batch["file_path"], batch["content"], strict=True
                ):
                    try:
                        with gzip.open(io.BytesIO(content.as_py())) as stream:
                            while stream.read(1 << 20):
                                pass
                    except (OSError, EOFError, zlib.error) as error:
                        message = f"cannot unpack {path}: {error}"
                        yield pa.record_batch(
                            {"file_path": [path.as_py()], "note": [message]}
                        )

        files_df = self.spark.read.load(paths, "binaryFile", pathGlobFilter="*.gz")
        files_df = files_df.filter(col("length") <= _MAX_CHECKED_FILE_BYTES)
        contents_df = files_df.select("_metadata.file_path", "content")
        return dict(
            contents_df.mapInArrow(
                find_corrupt_files, "file_path string, note string"
            ).collect()
        )


def _pin_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's partitioning with an RDD round trip that stays inside the JVM.

    Spark recomputes file splits for each job, based on the cores available at the time. A line's
    position in its partition must be the same in the counting pass and the numbering pass.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _get_corrupt_file_uri(error: Exception) -> str | None:
    """Extract the file URI from a read error, normalized to match the scan's ``file_path``."""
    _, marker, rest = error_text(error).partition("while reading file ")
    return (
        rest.split(" ")[0].removesuffix(".").replace(":///", ":/") if marker else None
    )


def _compute_split_offsets(scan_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert a line's ``place`` to its ID and line number.

    The unpartitioned window sees only one row per split, as many as Spark's own file listing.
    """
    splits_df = scan_df.groupBy(*_FILE_SPLIT_KEY).agg(
        F.max("place").alias("last"), count("*").alias("size")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    escaped_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    return splits_df.select(
        *_FILE_SPLIT_KEY,
        url_decode(escaped_name).alias("file_name"),
        (F.sum("size").over(Window.orderBy(*_FILE_SPLIT_KEY)) - col("last")).alias(
            "id_shift"
        ),
        (F.sum("size").over(file_window) - col("last")).alias("number_shift"),
    )
