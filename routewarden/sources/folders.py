"""Parquet tables with atomic commits, so an interrupted job never leaves partial output.

Rows are written to a hidden staging folder and committed by renaming it. The rename is atomic on
HDFS and other hierarchical file systems. Each table assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, when, xxhash64
from pyspark.sql.types import StructType

from routewarden import filesystem
from routewarden.operators.keys import last_per_key
from routewarden.operators.lookup import prefilter_table
from routewarden.session import create_local_df
from routewarden.sizes import sort_partition_count
from routewarden.workspace import is_large

_BATCH_PREFIX = "batch-"
_PAGE_ROWS = 2000
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8
_VERSION_PATTERN = re.compile(r"v[0-9]{9}")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of named batches. Appending an existing batch name is a no-op."""

    spark: SparkSession
    path: str
    ddl: str

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read the whole table or a single batch. The result is empty before the first write."""
        folder = self.path if batch_name is None else self.folder(batch_name)
        if not filesystem.exists(self.spark, folder):
            return create_local_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(
            folder, recursiveFileLookup=True
        )

    def read_each(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the given batches into one DataFrame."""
        if not batch_names:
            return create_local_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*map(self.folder, batch_names))

    def has(self, batch_name: str) -> bool:
        return filesystem.exists(self.spark, self.folder(batch_name))

    def append(self, df: DataFrame, batch_name: str) -> None:
        if not self.has(batch_name):
            _write_to_staging(df, self.path).keep_as(self.folder(batch_name))

    def adopt(self, source_path: str, batch_name: str) -> None:
        """Move a newly written folder into the table. A missing folder adds an empty batch."""
        if self.has(batch_name):
            return
        if filesystem.exists(self.spark, source_path):
            filesystem.rename(self.spark, source_path, self.folder(batch_name))
        else:
            self.add_empty(batch_name)

    def add_empty(self, batch_name: str) -> None:
        filesystem.make_directory(self.spark, self.folder(batch_name))

    def batches(self) -> list[str]:
        names = filesystem.list_directory(self.spark, self.path)
        return [
            unquote(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def folder(self, batch_name: str) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{encode_folder_name(batch_name)}"


class VersionedTable:
    """A table that is overwritten in full. Readers see the latest committed version.

    The last few versions written by this instance are retained for in-flight readers. Versions
    from earlier runs are never deleted.
    """

    KEPT_VERSIONS = 3

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark, self.path, self.ddl = spark, path, ddl
        self._written: list[filesystem.ManagedDirectory] = []

    @property
    def current(self) -> BatchTable:
        return BatchTable(self.spark, self._folder(self._last_version()), self.ddl)

    def read(self) -> DataFrame:
        return self.current.read()

    def is_new(self) -> bool:
        """Return True if no version has been committed yet."""
        return not filesystem.exists(self.spark, self.current.path)

    def part(self, column: str, value: str) -> BatchTable:
        """Return the ``column=value`` partition of the current version."""
        return BatchTable(self.spark, f"{self.current.path}/{column}={value}", self.ddl)

    def replace(self, df: DataFrame, split_by: str | None = None) -> None:
        """Commit ``df`` as the next version. It may be derived from the current version."""
        self.replace_by(_write_to_staging(df, self.path, split_by))

    def replace_by(self, staging_dir: filesystem.ManagedDirectory) -> None:
        """Commit a folder from `create_staging_folder` as the next version."""
        staging_dir.keep_as(self._folder(self._last_version() + 1))
        self._written.append(staging_dir)
        if len(self._written) > self.KEPT_VERSIONS:
            self._written.pop(0).remove()

    def _last_version(self) -> int:
        names = filter(
            _VERSION_PATTERN.fullmatch, filesystem.list_directory(self.spark, self.path)
        )
        return max((int(name[1:]) for name in names), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"


class KeyedTable:
    """A merge-on-read table that keeps the latest row per key: the highest in ``order``.

    A latest row that fails the ``keep`` condition acts as a tombstone for its key. Upserts append
    a segment and reads deduplicate by key, so upserts are idempotent. Segments are compacted as
    described in `live_segments` and sorted by ``found_by``, which defaults to the key. Small
    updates therefore avoid a full rewrite, and point lookups read only a few Parquet pages.
    """

    UPSERTS_PER_REWRITE = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        order: Sequence[Column | str],
        keep: Column | None = None,
        found_by: Sequence[str] | None = None,
    ):
        self.key, self.order, self.keep = key, order, keep
        self._layout = HashSortedLayout(spark, ddl, found_by or key)
        self._segments = BatchTable(spark, path, ddl)
        self._written: dict[int, filesystem.ManagedDirectory] = {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or a superset of the rows matching ``near`` on ``found_by``."""
        df = self._layout.read(self._folders(self._live(self._last())), near)
        latest_df = last_per_key(df, self.key, self.order)
        return latest_df if self.keep is None else latest_df.filter(self.keep)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it has already been written to."""
        if self._last() < 0:
            self.upsert(df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. It is evaluated twice, so materialize it first if it is expensive."""
        segment_id = self._last() + 1
        df = self._layout.conformed(df)
        if ids_to_compact := self._live(segment_id - 1) - self._live(segment_id):
            merged_df = df.unionByName(self._layout.read(self._folders(ids_to_compact)))
            df = last_per_key(merged_df, self.key, self.order)
        staging_dir = self._written[segment_id] = create_staging_folder(
            df.sparkSession, self._segments.path
        )
        self._layout.write(df, staging_dir.path)
        staging_dir.keep_as(*self._folders([segment_id]))
        # Retain the segments this upsert just compacted, as in-flight readers may still need them.
        for stale_id in set(self._written) - self._live(segment_id - 1) - {segment_id}:
            self._written.pop(stale_id).remove()

    def _last(self) -> int:
        return max(map(int, self._segments.batches()), default=-1)

    def _live(self, last_id: int) -> set[int]:
        return live_segments(last_id, self.UPSERTS_PER_REWRITE)

    def _folders(self, segment_ids: Iterable[int]) -> list[str]:
        return [
            self._segments.folder(f"{segment_id:09d}")
            for segment_id in sorted(segment_ids)
        ]


def live_segments(
    last_id: int, merged_at: int = KeyedTable.UPSERTS_PER_REWRITE
) -> set[int]:
    """Return the segment IDs from 0 to ``last_id`` that compaction has not superseded.

    Compaction is tiered: with ``merged_at=16``, every 16th segment compacts the previous 15, every
    256th the previous 255, and so on. Segment 0, often by far the largest, is never compacted.
    Each row is therefore rewritten only a logarithmic number of times.
    """
    live_ids, span = set(), 1
    while last_id > 0:
        while last_id % (span * merged_at) == 0:
            span *= merged_at
        live_ids.add(last_id)
        last_id -= span
    return live_ids | {0} if last_id == 0 else live_ids


@dataclass(frozen=True)
class HashSortedLayout:
    """Parquet files sorted by the hashes of ``columns`` to enable min/max data skipping."""

    spark: SparkSession
    ddl: str
    columns: Sequence[str]

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema, filling missing columns with null."""
        return df.to(StructType.fromDDL(self.ddl))

    def write(self, df: DataFrame, folder: str) -> None:
        df, hashes = self.conformed(df), self._hashes()
        # The trailing row hash acts as a salt, so a hot key can be spread across files.
        partition_exprs = [
            *_serpentine_sort_order(list(hashes.values())),
            xxhash64(*df.columns),
        ]
        partitioned_df = df.repartitionByRange(
            sort_partition_count(df), *partition_exprs
        )
        # Hashes do not compress, so add them as columns only after the shuffle.
        sort_order = _serpentine_sort_order([col(name) for name in hashes])
        writer = (
            partitioned_df.withColumns(hashes).sortWithinPartitions(*sort_order).write
        )
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            folder, mode="append"
        )

    def read(self, folders: Sequence[str], near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or a superset of those matching ``near`` on ``columns`` (null-safe)."""
        if not folders:
            return create_local_df(self.spark, [], self.ddl)
        hashes = self._hashes()
        ddl = ", ".join([self.ddl, *(f"{name} bigint" for name in hashes)])
        df = self.spark.read.schema(ddl).parquet(*folders)
        if near is not None and is_large(df):
            lookup_keys_df = self.conformed(near.select(*self.columns)).withColumns(
                hashes
            )
            df = prefilter_table(df, lookup_keys_df.select(*hashes))
        return df.drop(*hashes)

    def _hashes(self) -> dict[str, Column]:
        return {f"{name}_hash": xxhash64(name) for name in self.columns}


def publish(df: DataFrame, path: str, split_by: str | None = None) -> VersionedTable:
    """Commit ``df`` as the next version of the table at ``path``."""
    data_df = df.drop(split_by) if split_by else df
    table = VersionedTable(df.sparkSession, path, data_df.schema.toDDL())
    table.replace(df, split_by)
    return table


def encode_folder_name(label: str) -> str:
    """URL-encode a label as a single path component without slashes, colons or glob characters."""
    return quote(label, safe="")


def create_staging_folder(
    spark: SparkSession, path: str
) -> filesystem.ManagedDirectory:
    """Return a new staging folder inside the table at ``path``, hidden from its readers."""
    return filesystem.ManagedDirectory(spark, f"{path}/_staging/{uuid.uuid4().hex}")


def _serpentine_sort_order(hashes: Sequence[Column]) -> list[Column]:
    """Build sort expressions that order each hash descending when the preceding hash is odd.

    If every run were ascending, a page straddling two runs would span the full value range and
    could never be skipped.
    """
    alternating_exprs = (
        when(outer % 2 == 0, inner).otherwise(bitwise_not(inner))
        for outer, inner in pairwise(hashes)
    )
    return [*hashes[:1], *alternating_exprs]


def _write_to_staging(
    df: DataFrame, path: str, split_by: str | None = None
) -> filesystem.ManagedDirectory:
    staging_dir = create_staging_folder(df.sparkSession, path)
    if split_by:
        _enable_concurrent_writers(df.sparkSession)
    df.write.parquet(staging_dir.path, mode="append", partitionBy=split_by)
    return staging_dir


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent file writers so partitioned writes skip the per-task in-memory sort.

    The setting is never reset, as another thread may have already planned a write without the sort.
    """
    if int(spark.conf.get(_OPEN_FILES_SETTING)) == 0:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
