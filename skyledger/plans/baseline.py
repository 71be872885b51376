"""Bootstrap an environment from a folder of exports and inventory its tables and views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import union_all
from skyledger.plans.steps import CreateTable, CreateOrReplaceDefinition
from skyledger.schema.spec import Definition, TableSpec
from skyledger.schema.tables import BASELINE, STORED_TABLES
from skyledger.schema.views import BASELINE_DEFINITIONS
from skyledger.sources.environment import Environment, Snapshot
from skyledger.sources.exports import Exports


def load_exports(
    env: Environment,
    exports: Exports,
    specs: Iterable[TableSpec] = tuple(BASELINE.values()),
    definitions: Sequence[Definition] = BASELINE_DEFINITIONS,
) -> None:
    """Create the environment's missing tables and definitions, loading exported rows unchanged.

    Every export's types are validated before anything is written. Each namespace is published once
    complete, so an interrupted load resumes from the next namespace.
    """
    missing_specs = [spec for spec in specs if not env.has(spec.name)]
    table_names = [spec.name for spec in missing_specs if spec.name in STORED_TABLES]
    export_dfs = dict(zip(table_names, exports.read_all(*table_names)))
    for namespace in sorted({spec.namespace for spec in missing_specs}):
        with env.change(f"load {namespace} from {exports.folder}") as draft:
            for spec in (spec for spec in missing_specs if spec.namespace == namespace):
                CreateTable(spec).apply(draft)
                if spec.name in export_dfs:
                    draft.append(spec, export_dfs[spec.name])
    with env.change("define views and functions") as draft:
        for definition in definitions:
            if definition.name not in draft.manifest.definitions:
                CreateOrReplaceDefinition(definition).apply(draft)


def row_count(relation: TableSpec | Definition) -> Column:
    """Return the row count expression for a table or view.

    Views are counted by their key. If that column were pruned, a hot customer's rows would be
    identical and compress so well that Spark wouldn't detect the skew in the view's join.
    """
    return F.count(relation.key if isinstance(relation, Definition) else "*")


def build_inventory(snapshot: Snapshot) -> DataFrame:
    """Return one row per table and view with its namespace, kind, column count and row count."""
    relations = [(table.spec, "table") for table in snapshot.manifest.tables.values()]
    relations += [
        (view, "view")
        for view in snapshot.manifest.definitions.values()
        if view.is_view
    ]

    def summarize(relation: TableSpec | Definition, kind: str) -> DataFrame:
        df = snapshot.read(relation.name)
        return df.agg(
            F.lit(relation.namespace).alias("namespace_name"),
            F.lit(relation.name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            F.lit(len(df.columns)).alias("column_count"),
            row_count(relation).alias("row_count"),
        )

    return union_all(summarize(relation, kind) for relation, kind in relations)
