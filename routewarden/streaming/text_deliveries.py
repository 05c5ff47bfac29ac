"""Ingest text files from a landing folder as numbered lines."""

import gzip
import io
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    row_number,
    shiftleft,
    split,
    substring_index,
    timestamp_micros,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.schemas import LINES_DDL, Table
from routewarden.sources.folders import BatchTable, VersionedTable
from routewarden.streaming.job import StreamJob

_FILES_DDL = "path string, modificationTime timestamp, length bigint, content binary"
_STORED_DDL = f"file_id bigint, table_name string, {LINES_DDL}"
# A line ID holds the file's arrival sequence in the high bits and the line number in the low bits.
_LINE_NO_BITS = 31


def format_landing_name(
    file_id: int, table_name: str, file_name: str, exported_micros: int | None
) -> str:
    """Build the name a producer uses when moving a completed file into the landing folder.

    The format is ``ID,table,export time,file name``. The export time is in epoch microseconds or
    empty, and the names are URL-encoded. Files are expected to arrive in ID order.
    """
    export_time = "" if exported_micros is None else exported_micros
    return f"{file_id},{quote(table_name, safe='')},{export_time},{quote(file_name, safe='')}"


class TextDeliveries(StreamJob):
    """Ingests each incoming file as numbered lines and quarantines invalid files.

    Other jobs can use this object as their source in place of a folder of line tables.
    """

    def start(self, landing_path: str) -> StreamingQuery:
        """Watch ``landing_path`` for files named by `format_landing_name`, each up to 2 GB on disk.

        Files ending in ``.gz`` are read as gzip. A file yields no lines if it is misnamed, fails to
        decompress or is not UTF-8. A leading BOM is stripped, and only a line feed ends a line.
        """
        files_df = self.spark.readStream.load(landing_path, "binaryFile", _FILES_DDL)
        return self._start(files_df.writeStream, self._store)

    def all_lines(self) -> DataFrame:
        return self._lines.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined files with their rejection ``reason``."""
        return self._quarantine.read()

    def lines(
        self,
        table: Table,
        skipped: list[str] | None = None,
        seen_files: set[str] | None = None,
    ) -> DataFrame:
        return _select_table_lines(self._lines.read(), table)

    def stream_lines(self, table: Table) -> DataFrame:
        self._lines.add_empty("none")
        lines = self.spark.readStream.schema(_STORED_DDL).parquet(
            self._lines.folder("") + "*"
        )
        return _select_table_lines(lines, table)

    @cached_property
    def _lines(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/lines", _STORED_DDL)

    @cached_property
    def _quarantine(self) -> BatchTable:
        ddl = "file_id bigint, table_name string, file_name string, reason string"
        return BatchTable(self.spark, f"{self.folder}/quarantine", ddl)

    @cached_property
    def _arrivals(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/arrivals", "path string, place bigint"
        )

    @cached_property
    def _last_batch(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/_last_batch", _STORED_DDL)

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{batch_id:09d}"
        files_df = _parse_landing_names(files_df)
        if not self._arrivals.has(batch_name):
            max_seq = (
                self._arrivals.read().agg(coalesce(F.max("place"), lit(0))).scalar()
            )
            # The unpartitioned window sees one small row per file, like Spark's own batch listing.
            arrival_seq = max_seq + row_number().over(Window.orderBy("file_id", "path"))
            self._arrivals.append(
                files_df.select("path", arrival_seq.alias("place")), batch_name
            )
        arrival_lookup = Lookup(self._arrivals.read(batch_name), ["path"])
        sequenced_df = join_lookups(
            files_df,
            arrival_lookup,
            spread_by=["path"],
            sample=lambda: arrival_lookup.table,
        )

        lines = _explode_file_lines(sequenced_df.drop("path"))
        line_id = shiftleft(col("place") - 1, _LINE_NO_BITS) + col("line_no")
        output_df = lines.withColumns(
            {"line_id": line_id, "damaged": isnotnull("reason")}
        )
        self._last_batch.replace(output_df.drop("place"), split_by="damaged")
        self._lines.adopt(self._last_batch.part("damaged", "false").path, batch_name)
        self._quarantine.adopt(
            self._last_batch.part("damaged", "true").path, batch_name
        )


def _select_table_lines(lines: DataFrame, table: Table) -> DataFrame:
    return lines.filter(col("table_name") == table.name).drop("file_id", "table_name")


def _parse_landing_names(files_df: DataFrame) -> DataFrame:
    """Parse the metadata encoded by `format_landing_name`. Misnamed files get a null ID."""
    name = substring_index("path", "/", -1)
    file_id, table_name, exported_micros, file_name = (
        get(split(name, ","), i) for i in range(4)
    )
    return files_df.select(
        "path",
        when(file_name.isNotNull(), file_id.try_cast("bigint")).alias("file_id"),
        try_url_decode(table_name).alias("table_name"),
        coalesce(try_url_decode(file_name), name).alias("file_name"),
        timestamp_micros(exported_micros.try_cast("bigint")).alias("exported_at"),
        "content",
    )


def _explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line, with ``line_no`` and ``raw_line``.

    An invalid file produces a single row with its rejection ``reason`` instead.
    """

    def read_line_chunks(content: bytes, is_gzip: bool) -> Iterator[list[str]]:
        stream = gzip.open(io.BytesIO(content)) if is_gzip else io.BytesIO(content)
        reader = io.TextIOWrapper(stream, "utf-8", newline="\n")
        first_line = reader.readline().removeprefix("\ufeff")
        yield [first_line] if first_line else []
        yield from iter(lambda: reader.readlines(1 << 20), [])

    def read_numbered_chunks(
        file: pa.RecordBatch,
    ) -> Iterator[tuple[list, list, str | None]]:
        (row,) = file.select(["file_id", "file_name", "content"]).to_pylist()
        read_args = row["content"], row["file_name"].endswith(".gz")
        if row["file_id"] is None:
            yield [None], [None], "not named ID,table,export time,file name"
            return
        try:
            deque(read_line_chunks(*read_args), maxlen=0)
        except (OSError, EOFError, zlib.error, UnicodeDecodeError) as error:
            yield [None], [None], str(error)
            return
        line_count = 0
        for lines in read_line_chunks(*read_args):
            line_numbers = list(range(line_count + 1, line_count + len(lines) + 1))
            yield line_numbers, [line.removesuffix("\n") for line in lines], None
            line_count += len(lines)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            for line_numbers, lines, reason in read_numbered_chunks(file):
                rows = file.drop_columns("content").take(pa.repeat(0, len(lines)))
                rows = rows.append_column("line_no", pa.array(line_numbers, pa.int32()))
                rows = rows.append_column("raw_line", pa.array(lines, pa.string()))
                yield rows.append_column(
                    "reason", pa.array([reason] * len(lines), pa.string())
                )

    metadata_ddl = files_df.drop("content").schema.toDDL()
    return files_df.mapInArrow(
        explode_batches, f"{metadata_ddl}, line_no int, raw_line string, reason string"
    )
