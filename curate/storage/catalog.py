"""Expose the lake's layers as SQL views with stable names.

Each view reads an external table over the layer's files, filters to the current version's folders and decodes unsafe
partition values. It is refreshed whenever this application changes the layer. After a load by another application,
register the views again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql.types import StringType, StructType

from curate.schema import BATCH, KEY, VERSION_ORDER, build_schema
from curate.storage.lake import Lake
from curate.storage.layout import Layout
from curate.storage.location import Location
from curate.storage.quarantine import Quarantine
from curate.storage.versioned import WRITE_PREFIX, BatchTable, PublishedFolder
from curate.storage.watchers import register_watcher


@dataclass(frozen=True)
class LayerNames:
    """Session catalog names for the raw, curated and quarantine tables."""

    raw: str = "raw.customer_deltas"
    curated: str = "curated.customer"
    quarantine: str = "quarantine.customer_rejects"


def register_layers(lake: Lake, names: LayerNames = LayerNames()) -> None:
    """Create or replace the three views, creating their databases if needed. The staging area is the raw layer."""
    for name, layer in (
        (names.raw, lake.staging),
        (names.curated, lake.curated),
        (names.quarantine, lake.quarantine),
    ):
        if database := name.rpartition(".")[0]:
            layer.root.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)}"
            )
        _create_view(name, layer)
        register_watcher(name, layer.root, partial(_create_view, name, layer))


def _create_view(name: str, layer: PublishedFolder | Quarantine) -> None:
    if isinstance(layer, Quarantine):
        query = _build_folder_query(
            name,
            layer.layout,
            layer.schema,
            [(layer.root, "true")] if layer.root.exists() else [],
        )
    else:
        query = _build_current_rows_query(name, layer)
    layer.root.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {query}"
    )


def _build_current_rows_query(name: str, table: PublishedFolder) -> str:
    version = table.current()
    folders = [*version.folders, *version.increments]
    sources = [
        (table.locate(folder), "true")
        for folder in folders
        if not folder.startswith(WRITE_PREFIX)
    ]
    if folder_ids := [
        repr(folder.removeprefix(WRITE_PREFIX))
        for folder in folders
        if folder.startswith(WRITE_PREFIX)
    ]:
        folder_id_expr = (
            f"concat(write, '/{BATCH}=', {BATCH})"
            if isinstance(table, BatchTable)
            else "write"
        )
        sources.append((table.data, f"{folder_id_expr} IN ({', '.join(folder_ids)})"))
    query = _build_folder_query(name, table.layout, version.schema, sources)
    if not version.increments:
        return query
    rank_expr = f"rank() OVER (PARTITION BY {KEY} ORDER BY {' DESC, '.join(VERSION_ORDER)} DESC)"
    return f"SELECT DISTINCT * EXCEPT (_rank) FROM (SELECT *, {rank_expr} AS _rank FROM ({query})) WHERE _rank = 1"


def _build_folder_query(
    name: str,
    layout: Layout,
    schema: StructType,
    sources: Sequence[tuple[Location, str]],
) -> str:
    """Register an external table per folder and return a query that unions the rows matching each one's condition."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    selects = [f"SELECT {', '.join(null_exprs)} WHERE false"]
    columns = [
        (
            f"coalesce(odd_{col}, {col})"
            if col in layout.plain_values
            else _quote_identifier(col)
        )
        for col in schema.names
    ]
    stored_schema = build_schema(
        layout.stored_schema(schema), write=StringType()
    ).toNullable()
    for index, (folder, condition) in enumerate(sources):
        table_name = _quote_qualified_name(f"{name}_curate_files_{index}")
        # Dropping an external table removes its catalog entry but keeps its files.
        folder.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({stored_schema.toDDL()}) USING parquet LOCATION :at",
            {"at": folder.uri()},
        )
        selects.append(
            f"SELECT {', '.join(columns)} FROM {table_name} WHERE {condition}"
        )
    return " UNION ALL ".join(selects)


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
