"""Source and sink configuration, loaded from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from routewarden.jobs.validation import ValidationHistory
from routewarden.operators.numbering import IdScheme
from routewarden.schemas import TABLES
from routewarden.sources.base import Deliveries, StoredTables
from routewarden.sources.database import Database
from routewarden.sources.jdbc import JdbcDatabase
from routewarden.sources.parquet import ParquetFolder
from routewarden.sources.reports import ReportFolder
from routewarden.sources.text import TextFiles
from routewarden.streaming.text_deliveries import TextDeliveries


class ConfigError(Exception):
    """Raised when a setting required by a command is missing or invalid."""


@dataclass(frozen=True)
class Config:
    """The sources and sinks that the settings describe; ``routewarden.example.toml`` lists them."""

    spark: SparkSession
    settings: Mapping[str, Mapping[str, Any]]

    @classmethod
    def read(cls, spark: SparkSession, path: Path) -> "Config":
        try:
            return cls(spark, tomllib.loads(path.read_text(encoding="utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error

    @cached_property
    def database(self) -> Database:
        """The target database for loads and merges."""
        name = self._required("database", "name")
        return Database(
            self.spark, name, self._optional("database", "location"), self.route_ids
        )

    @property
    def route_ids(self) -> IdScheme:
        scheme = self._optional("database", "route_ids") or IdScheme.AUTO
        if scheme not in list(IdScheme):
            raise ConfigError(f"[database] route_ids is one of {', '.join(IdScheme)}")
        return IdScheme(scheme)

    @cached_property
    def relational(self) -> JdbcDatabase:
        """The relational database that tables are loaded or exported into."""
        return self._jdbc("relational")

    @cached_property
    def tables(self) -> StoredTables:
        """The tables to check. Defaults to `database` if no other source is configured."""
        if self._optional("tables", "jdbc_url"):
            return self._jdbc("tables")
        if folder := self._optional("tables", "parquet"):
            return ParquetFolder(self.spark, folder)
        return self.database

    @cached_property
    def deliveries(self) -> Deliveries:
        if folder := self._optional("deliveries", "parquet"):
            return ParquetFolder(self.spark, folder)
        raw_paths = {
            table.name: self._optional("deliveries", table.name) or []
            for table in TABLES
        }
        if not any(raw_paths.values()):
            raise ConfigError("[deliveries] names no files")
        paths = {
            name: [path] if isinstance(path, str) else path
            for name, path in raw_paths.items()
        }
        return TextFiles(self.spark, paths)

    @property
    def fallback(self) -> Deliveries | None:
        """The deliveries, if configured, that reports fall back to when tables are unreadable."""
        return self.deliveries if self.settings.get("deliveries") else None

    @cached_property
    def feeds(self) -> ParquetFolder:
        """The Parquet tables that streaming jobs read incrementally."""
        folder = self._required("feeds", "parquet")
        return ParquetFolder(
            self.spark, folder, self._optional("feeds", "files_per_batch")
        )

    @property
    def inbox(self) -> str:
        return self._required("feeds", "inbox")

    @property
    def line_feeds(self) -> ParquetFolder | TextDeliveries:
        """The streaming source of raw lines: inbox files if configured, otherwise `feeds`."""
        if self._optional("feeds", "inbox"):
            return TextDeliveries(self.spark, self.output("streams/text-deliveries"))
        return self.feeds

    @property
    def reports(self) -> ReportFolder:
        return ReportFolder(self.spark, self.output("reports"))

    @property
    def history(self) -> ValidationHistory:
        return ValidationHistory(self.spark, self.output("validation_history"))

    @property
    def time_zone(self) -> str:
        return self._optional("output", "time_zone") or "UTC"

    def output(self, name: str) -> str:
        return f"{self._required('output', 'folder')}/{name}"

    def _jdbc(self, section: str) -> JdbcDatabase:
        url = self._required(section, "jdbc_url")
        properties = self._optional(section, "jdbc_properties") or {}
        expanded = {
            key: os.path.expandvars(str(value)) for key, value in properties.items()
        }
        connections = self.settings[section].get(
            "connections", JdbcDatabase.connections
        )
        try:
            return JdbcDatabase(self.spark, url, expanded, connections)
        except ValueError as error:
            raise ConfigError(f"[{section}] {error}") from error

    def _optional(self, section: str, key: str) -> Any:
        return self.settings.get(section, {}).get(key)

    def _required(self, section: str, key: str) -> Any:
        value = self._optional(section, key)
        if value is None:
            raise ConfigError(f"[{section}] needs {key}")
        return value
