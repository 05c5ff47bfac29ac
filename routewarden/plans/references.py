"""Shared helpers for checking the foreign keys from routes to airports and airlines."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, isnotnull, lit, struct

from routewarden.operators.keys import union_all
from routewarden.operators.lookup import Lookup, prefilter_table, join_lookups
from routewarden.schemas import FOREIGN_KEYS, PARENTS, ForeignKey, Table
from routewarden.sizes import is_broadcast_enabled
from routewarden.sources.base import Deliveries, StoredTables
from routewarden.sources.lines import get_delivered_ids
from routewarden.workspace import is_large, materialize

PARENT_KEY = ("parent_table", "ref_id")


class Parents(NamedTuple):
    """The two parent tables referenced by routes. Each has one row per ID."""

    airports: DataFrame
    airlines: DataFrame

    def of(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def stacked(self, *columns: Column | str) -> DataFrame:
        """Union both tables as ``parent_table``, ``ref_id`` and the given shared columns."""
        return union_all(
            self.of(table).select(
                lit(table.name).alias("parent_table"),
                col(table.key).alias("ref_id"),
                *columns
            )
            for table in PARENTS
        )

    def named_by(self, routes: DataFrame) -> "Parents":
        """Prefilter large parents by the IDs in ``routes`` so that small batches read less data.

        The result may still contain unreferenced IDs.
        """

        def prefilter_parent(table: Table) -> DataFrame:
            parent = self.of(table)
            if not is_large(parent.select(table.key)):
                return parent
            ids = array(*(fk.id_column for fk in FOREIGN_KEYS if fk.parent == table))
            return prefilter_table(parent, routes.select(explode(ids).alias(table.key)))

        return Parents(*map(prefilter_parent, PARENTS))


def read_stored_parents(tables: StoredTables) -> Parents:
    return Parents(*(tables.read(table) for table in PARENTS))


def read_delivered_parents(deliveries: Deliveries) -> Parents:
    """Read only the IDs from the delivered airport and airline files."""
    return Parents(
        *(get_delivered_ids(deliveries.lines(table), table) for table in PARENTS)
    )


def unpivot_route_references(routes: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each route into three rows, one per foreign key.

    Rows contain ``columns`` plus ``ref_kind``, ``parent_table``, ``ref_id`` and ``ref_code``.
    """
    references = [
        struct(
            lit(fk.kind).alias("ref_kind"),
            lit(fk.parent.name).alias("parent_table"),
            col(fk.id_column).alias("ref_id"),
            col(fk.code_column).alias("ref_code"),
        )
        for fk in FOREIGN_KEYS
    ]
    return routes.select(*columns, inline(array(*references)))


def select_parent_ids(parent: DataFrame, fk: ForeignKey, *columns: Column) -> DataFrame:
    """Select the parent's key, aliased to the foreign key column name, and any extra columns."""
    return parent.select(col(fk.parent.key).alias(fk.id_column), *columns)


def build_missing_id_filters(
    routes: DataFrame, parents: Mapping[ForeignKey, DataFrame]
) -> dict[ForeignKey, Lookup]:
    """Build a lookup per foreign key that keeps only routes whose ID is null or not in the parent.

    If a parent is too large to broadcast, its missing IDs are computed first, using only the ID
    columns. That set is usually small enough to broadcast, which still avoids shuffling full
    route rows.
    """
    filters = {
        fk: Lookup(select_parent_ids(parent, fk), [fk.id_column], "left_anti")
        for fk, parent in parents.items()
    }
    large_parent_fks = {
        fk.id_column: fk for fk in parents if is_large(filters[fk].table)
    }
    if not large_parent_fks or not is_broadcast_enabled(routes.sparkSession):
        return filters

    def unpivot_ids(ids: DataFrame) -> DataFrame:
        return ids.unpivot([], None, "link", "id")

    referenced_ids = unpivot_ids(routes.select(*large_parent_fks)).distinct()
    parent_ids = union_all(
        unpivot_ids(filters[fk].table) for fk in large_parent_fks.values()
    )
    missing_ids = materialize(
        referenced_ids.join(parent_ids, ["link", "id"], "left_anti")
    )
    for id_column, fk in large_parent_fks.items():
        ids = missing_ids.filter(col("link") == id_column).select(
            col("id").alias(id_column)
        )
        filters[fk] = Lookup(ids, [id_column], "left_semi", nulls_match=True)
    return filters


def with_missing_flags(
    df: DataFrame,
    parents: Parents,
    spread_by: Sequence[str],
    links: Sequence[ForeignKey] = FOREIGN_KEYS,
    sample: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Add each foreign key's ``missing_flag``: true if the ID is null or not in the parent."""
    filters = build_missing_id_filters(df, {fk: parents.of(fk.parent) for fk in links})
    lookups, flag_defaults = [], {}
    for fk, id_filter in filters.items():
        match_means_missing = id_filter.how == "left_semi"
        flagged_ids = id_filter.table.withColumn(
            fk.missing_flag, lit(match_means_missing)
        )
        lookups.append(replace(id_filter, table=flagged_ids, how="left"))
        flag_defaults[fk.missing_flag] = not match_means_missing
    return join_lookups(df, *lookups, spread_by=spread_by, sample=sample).fillna(
        flag_defaults
    )


def is_unknown(fk: ForeignKey) -> Column:
    """Test for a foreign key violation (a non-null, unknown ID). Requires `with_missing_flags`."""
    return col(fk.missing_flag) & isnotnull(fk.id_column)
