"""Register tables, views and table functions for use from Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from skyledger.functions.text import quote
from skyledger.schema.spec import Definition, TableSpec
from skyledger.sources.files import Location

if TYPE_CHECKING:
    from skyledger.sources.environment import Environment, Manifest, StoredTable
    from skyledger.sources.exports import Exports


def register_in_session(
    source: Exports | Environment, *definitions: Definition
) -> None:
    """Register views, functions and their source tables as unqualified temporary objects."""
    tables = {table: table for definition in definitions for table in definition.tables}
    for table in tables:
        source.read(table).createOrReplaceTempView(table)
    for definition in definitions:
        _create_view_or_function(
            source.spark, definition, definition.name, tables, "TEMPORARY"
        )


def register_environment_in_session(env: Environment) -> None:
    """Register everything in the environment's current version as unqualified temporary objects."""
    for table in env.manifest.tables:
        env.read(table).createOrReplaceTempView(table)
    register_in_session(env, *env.manifest.definitions.values())


def catalog_name(env: Environment, obj: TableSpec | Definition) -> str:
    """Return the object's qualified name in the catalog.

    Environments share a catalog, so namespace `sales` in `prod` maps to database `prod_sales`.
    """
    return f"{_database_name(env, obj.namespace)}.{obj.name}"


def register_in_catalog(env: Environment) -> None:
    """Register the environment's tables, views and functions in the catalog without copying data.

    Later versions committed by jobs that use this catalog are exposed under the same names. If two
    environments have the same name, only the first can be registered.
    """
    _register(env, env.manifest.tables.values(), env.manifest.definitions.values())


def sync_catalog(env: Environment, previous: Manifest) -> None:
    """Apply changes since the previous version to the catalog, if the environment is registered."""
    current = env.manifest
    if not any(
        _owns_database(env, name)
        for name in {obj.namespace for obj in _catalog_objects(previous)}
    ):
        return
    tables = [
        new for name, new in current.tables.items() if new != previous.tables.get(name)
    ]
    definitions = [
        new
        for new in current.definitions.values()
        if new not in previous.definitions.values()
    ]
    _register(env, tables, definitions)
    for obj in _catalog_objects(previous):
        if obj.name not in current.tables and obj.name not in current.definitions:
            _drop(env, obj)


def _catalog_objects(manifest: Manifest) -> list[TableSpec | Definition]:
    return [
        *(stored.spec for stored in manifest.tables.values()),
        *manifest.definitions.values(),
    ]


def _owns_database(env: Environment, namespace: str) -> bool:
    catalog = env.spark.catalog
    database = _database_name(env, namespace)
    if not catalog.databaseExists(database):
        return False
    return catalog.getDatabase(database).description == env.root


def _register(
    env: Environment, tables: Iterable[StoredTable], definitions: Iterable[Definition]
) -> None:
    for namespace in {obj.namespace for obj in _catalog_objects(env.manifest)}:
        database = _database_name(env, namespace)
        env.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {_quote_literal(env.root)} "
            f"LOCATION {_quote_literal(f'{env.root}/{namespace}')}"
        )
        if not _owns_database(env, namespace):
            raise ValueError(f"the database {database} doesn't belong to {env.root}")
    for stored in tables:
        _register_table(env, stored)
    names = {
        name: catalog_name(env, stored.spec)
        for name, stored in env.manifest.tables.items()
    }
    for definition in definitions:
        _create_view_or_function(
            env.spark, definition, catalog_name(env, definition), names
        )


def _register_table(env: Environment, stored: StoredTable) -> None:
    """Register a new single-location table as external, or any other as a view on external tables.

    Backing table names include the version because each session caches file listings by table name.
    """
    spark = env.spark
    spec = stored.spec
    name = catalog_name(env, stored.spec)
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and is not an external table")
    locations = _locations(env, spec, stored.folders)
    if not (table_type or stored.patches or locations[1:]):
        _create_external_table(spark, name, spec.ddl, locations[0])
        return

    prefix = f"{name}__v{env.manifest.version}_"
    columns = ", ".join(map(quote, spec.names))
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {_create_external_table(spark, f'{prefix}{index}', spec.ddl, location)}"
        for index, location in enumerate(locations)
    )
    if stored.patches:
        (location,) = _locations(env, spec, stored.patches)
        patches = _create_external_table(
            spark, f"{prefix}patches", stored.patch_ddl, location
        )
        keys = ", ".join(map(quote, spec.keys))
        latest = f"SELECT max_by(struct({columns}, _deleted), _patch) AS latest FROM {patches}"
        query = f"""
            SELECT {columns} FROM ({query}) LEFT ANTI JOIN {patches} USING ({keys})
            UNION ALL
            SELECT {columns} FROM (SELECT latest.* FROM ({latest} GROUP BY {keys}))
            WHERE NOT _deleted
        """
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    _drop_parts(env, spec, keeping=prefix)


def _create_external_table(
    spark: SparkSession, name: str, ddl: str, location: str
) -> str:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION {_quote_literal(location)}"
    )
    return name


def _locations(env: Environment, spec: TableSpec, folders: list[str]) -> list[str]:
    """Return the table's locations, combining the folders under its base path into one glob.

    The glob is needed because a catalog table can have only one location.
    """
    base_path = f"{env.table_folder(spec)}/"
    if not folders:
        Location(env.spark, f"{base_path}empty").make_folder()
        return [f"{base_path}empty"]
    subfolders = [
        folder.removeprefix(base_path)
        for folder in folders
        if folder.startswith(base_path)
    ]
    if len(subfolders) < 2:
        return folders
    attached = [folder for folder in folders if not folder.startswith(base_path)]
    return [*attached, f"{base_path}{{{','.join(subfolders)}}}"]


def _drop(env: Environment, obj: TableSpec | Definition) -> None:
    if isinstance(obj, Definition) and not obj.is_view:
        env.spark.sql(f"DROP FUNCTION IF EXISTS {catalog_name(env, obj)}")
    else:
        _drop_relation(env.spark, catalog_name(env, obj))
        _drop_parts(env, obj)


def _drop_parts(
    env: Environment, obj: TableSpec | Definition, keeping: str = "?"
) -> None:
    database = _database_name(env, obj.namespace)
    for part in env.spark.sql(
        f"SHOW TABLES IN {database} LIKE '{obj.name}__v*'"
    ).collect():
        if not (name := f"{database}.{part.tableName}").startswith(keeping):
            _drop_relation(env.spark, name)


def _drop_relation(spark: SparkSession, name: str) -> None:
    """Drop the relation only if it is a view or external table, so no data files are deleted."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if keyword := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(table_type):
        spark.sql(f"DROP {keyword} {name}")


def _create_view_or_function(
    spark: SparkSession,
    definition: Definition,
    name: str,
    tables: Mapping[str, str],
    scope: str = "",
) -> None:
    query = definition.query.format_map(tables)
    if definition.is_view:
        spark.sql(f"CREATE OR REPLACE {scope} VIEW {name} AS {query}")
    else:
        signature = f"{name}({definition.parameters})"
        spark.sql(
            f"CREATE OR REPLACE {scope} FUNCTION {signature} RETURNS TABLE RETURN {query}"
        )


def _database_name(env: Environment, namespace: str) -> str:
    return re.sub(r"\W", "_", f"{env.name}_{namespace}", flags=re.ASCII).lower()


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
