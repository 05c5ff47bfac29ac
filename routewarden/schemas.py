"""Schemas, primary keys and foreign keys for the flight tables."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    On load, text is truncated to ``width``, then stripped of trailing spaces if ``padded``.
    """

    name: str
    sql_type: str = "string"
    width: int | None = None
    padded: bool = False

    @property
    def is_text(self) -> bool:
        return self.sql_type == "string"


def fields_to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.sql_type}" for field in fields)


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    The key comes from the delivered files unless ``generated_key`` is set.
    """

    name: str
    entity: str
    fields: tuple[Field, ...]
    generated_key: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return fields_to_ddl(self.fields)

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        """The fields of one delivered line, in order."""
        return self.fields[1:] if self.generated_key else self.fields

    @property
    def delivered_columns(self) -> list[str]:
        return [field.name for field in self.delivered_fields]


@dataclass(frozen=True)
class ForeignKey:
    """One of a route's three foreign keys: a text code column named ``kind`` and its ID column."""

    kind: str
    short_name: str
    parent: Table

    @property
    def code_column(self) -> str:
        return self.kind

    @property
    def id_column(self) -> str:
        return f"{self.kind}_id"

    @property
    def missing_flag(self) -> str:
        """Name of the column that flags a route whose ID is null or unknown."""
        return f"missing_{self.short_name}"

    @property
    def anomaly_type(self) -> str:
        return f"missing_{self.kind}s"


AIRPORTS = Table(
    name="airports",
    entity="airport",
    fields=(
        Field("airport_id", "bigint"),
        Field("airport_name", width=150),
        Field("city", width=100),
        Field("country", width=100),
        Field("iata", width=3, padded=True),
        Field("icao", width=4, padded=True),
        Field("latitude", "decimal(10,6)"),
        Field("longitude", "decimal(10,6)"),
        Field("altitude", "int"),
        Field("timezone", "decimal(4,1)"),
        Field("dst", width=1, padded=True),
        Field("tz_database_time_zone", width=50),
        Field("airport_type", width=50),
        Field("data_source", width=100),
    ),
)

AIRLINES = Table(
    name="airlines",
    entity="airline",
    fields=(
        Field("airline_id", "bigint"),
        Field("airline_name", width=100),
        Field("airline_alias", width=100),
        Field("iata", width=10),
        Field("icao", width=10),
        Field("callsign", width=100),
        Field("country", width=100),
        Field("active", width=1, padded=True),
    ),
)

ROUTES = Table(
    name="routes",
    entity="route",
    fields=(
        Field("route_id", "bigint"),
        Field("airline", width=10),
        Field("airline_id", "bigint"),
        Field("source_airport", width=10),
        Field("source_airport_id", "bigint"),
        Field("destination_airport", width=10),
        Field("destination_airport_id", "bigint"),
        Field("codeshare", width=1, padded=True),
        Field("stops", "int"),
        Field("equipment", width=100),
    ),
    generated_key=True,
)

PARENTS = (AIRPORTS, AIRLINES)
TABLES = (*PARENTS, ROUTES)

AIRLINE = ForeignKey("airline", "airline", AIRLINES)
SOURCE = ForeignKey("source_airport", "source", AIRPORTS)
DESTINATION = ForeignKey("destination_airport", "destination", AIRPORTS)
FOREIGN_KEYS = (AIRLINE, SOURCE, DESTINATION)

# Natural key: routes with the same values in these columns are duplicates.
ROUTE_KEY = tuple(foreign_key.id_column for foreign_key in FOREIGN_KEYS)
AIRPORT_PAIR = (SOURCE.id_column, DESTINATION.id_column)

# The rows of the anomaly summary, in report order.
ANOMALY_TYPES = (
    "missing_source_airports",
    "missing_destination_airports",
    "missing_airlines",
    "duplicate_routes",
    "incomplete_routes",
    "outlier_airports",
)

ROUTE_KEY_DDL = ", ".join(f"{name} bigint" for name in ROUTE_KEY)
LINES_DDL = "line_id bigint, file_name string, line_no int, exported_at timestamp, raw_line string"
REVIEWS_DDL = (
    "review_id bigint, route_id bigint, reviewed_at timestamp, is_error boolean"
)
SUMMARY_DDL = "anomaly_type string, anomaly_count bigint"
HISTORY_DDL = f"{SUMMARY_DDL}, run_timestamp string, run_id string"
