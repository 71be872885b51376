"""Versioned storage for an environment: the tables of one database, such as test or production.

Jobs update several tables at once, which plain Parquet cannot do atomically. Spark therefore only
writes new folders under the environment's root, and a small versioned manifest lists the folders
of each table. Writing the next manifest commits all of a job's changes; a job that stops before
then has no visible effect.

Concurrency is optimistic: if two jobs start from the same version, the second commit fails. Across
applications this is guaranteed only on HDFS. On other stores, run one writer application at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import latest_per_key, apply_row_changes
from skyledger.schema.spec import Definition, TableSpec
from skyledger.session import configure, run_in_parallel
from skyledger.sources.catalog import sync_catalog
from skyledger.sources.files import Location
from skyledger.sources.values import literal_rows

# Beyond this many upserts, the patches are compacted into one folder to keep reads cheap.
MAX_PATCHES = 8


class ConcurrentWrite(RuntimeError):
    """Another job committed to the environment while this one was running."""


@dataclass
class StoredTable:
    """A table's storage: base data in `folders` and later upserts in `patches`, oldest first."""

    spec: TableSpec
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)

    @property
    def patch_ddl(self) -> str:
        return f"{self.spec.ddl}, _deleted boolean, _patch int"


@dataclass
class Manifest:
    """One version of an environment. `marks` holds small metadata values committed with the data."""

    version: int = 0
    description: str = ""
    tables: dict[str, StoredTable] = field(default_factory=dict)
    definitions: dict[str, Definition] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        fields = json.loads(text)
        for name, table in fields["tables"].items():
            spec = TableSpec.from_dict(table["spec"])
            fields["tables"][name] = StoredTable(
                spec, table["folders"], table["patches"]
            )
        for name, definition in fields["definitions"].items():
            fields["definitions"][name] = Definition(**definition)
        return cls(**fields)


class Snapshot:
    """Read access to one version of an environment."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def has(self, table: str) -> bool:
        return table in self.manifest.tables

    def has_files(self, table: str) -> bool:
        """Return whether the table exists and has been written to."""
        return self.has(table) and bool(
            self._stored(table).folders or self._stored(table).patches
        )

    def spec(self, table: str) -> TableSpec:
        return self._stored(table).spec

    def table_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view, merging any patches on read."""
        if view := self.manifest.definitions.get(name):
            return self.evaluate(view)
        stored = self._stored(name)
        if not stored.patches:
            return self._appended(stored)
        return apply_row_changes(
            self._appended(stored), self._patched(stored), stored.spec.keys, "_deleted"
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def evaluate(self, view: Definition) -> DataFrame:
        """Evaluate any view definition against this version's tables."""
        return self.spark.sql(
            view.query, **{table: self.read(table) for table in view.tables}
        )

    def bookmark(self, table: str) -> str | None:
        """Return the table's last appended folder, as a bookmark for `appended_since`."""
        return next(reversed(self._stored(table).folders), None)

    def appended_since(self, table: str, bookmark: str | None) -> DataFrame | None:
        """Return the rows appended after a bookmark, or None unless changes were append-only."""
        stored = self._stored(table)
        if stored.patches or bookmark not in stored.folders:
            return None
        new_folders = stored.folders[stored.folders.index(bookmark) + 1 :]
        return self._appended(StoredTable(stored.spec, new_folders))

    def parts(self, table: str) -> dict[str, list[str]]:
        """Return the table's current data and patch folders, for `keys_written_since`."""
        stored = self._stored(table)
        return {"folders": list(stored.folders), "patches": list(stored.patches)}

    def keys_written_since(
        self, table: str, parts: dict[str, list[str]]
    ) -> DataFrame | None:
        """Return a superset of the keys inserted, updated or deleted since `parts` was captured.

        Return None if the table may have been rewritten.
        """
        stored = self._stored(table)
        seen = {*parts["folders"], *parts["patches"]}
        if not parts["folders"] or not set(parts["folders"]) <= set(stored.folders):
            return None
        new_folders = [
            folder for folder in stored.folders + stored.patches if folder not in seen
        ]
        return self._scan(stored.spec.ddl, new_folders).select(stored.spec.keys)

    def largest_key(self, table: str) -> int:
        """Return the maximum key in the table's files, including deleted rows, or 0 if none."""
        stored = self._stored(table)
        key = stored.spec.key
        keys = self._scan(f"{key} bigint", stored.folders + stored.patches)
        if len(stored.folders) > 1:
            # The newest folder usually holds the maximum, so predicate pushdown can skip the rest.
            (recent_max,) = (
                self._scan(f"{key} bigint", stored.folders[-1:]).agg(F.max(key)).first()
            )
            keys = keys if recent_max is None else keys.where(F.col(key) >= recent_max)
        return keys.agg(F.zeroifnull(F.max(key))).first()[0]

    def _stored(self, table: str) -> StoredTable:
        if not self.has(table):
            raise KeyError(f"{self.root} has no table {table}")
        return self.manifest.tables[table]

    def _scan(self, ddl: str, folders: list[str], **options: str) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], ddl)
        return self.spark.read.schema(ddl).options(**options).parquet(*folders)

    def _appended(self, stored: StoredTable) -> DataFrame:
        spec = stored.spec
        if not spec.partitioned_by:
            return self._scan(spec.ddl, stored.folders)
        df = self._scan(spec.ddl, stored.folders, basePath=self.table_folder(spec))
        return df.select(spec.names)

    def _patched(self, stored: StoredTable) -> DataFrame:
        changes = self._scan(stored.patch_ddl, stored.patches)
        if len(stored.patches) == 1:
            return changes
        return latest_per_key(changes, stored.spec.keys, "_patch")


class Draft(Snapshot):
    """The next version of an environment, invisible to other readers until it is committed.

    Writes are deferred until the draft is read or committed, and then run in parallel.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, deepcopy(base.manifest))
        self._pending: list[Callable[[], None]] = []

    def create(self, spec: TableSpec) -> None:
        """Create an empty table if it does not exist."""
        self.manifest.tables.setdefault(spec.name, StoredTable(spec))

    def attach(self, spec: TableSpec, path: str) -> None:
        """Create a table from existing files, which are never copied or modified."""
        self.manifest.tables[spec.name] = StoredTable(
            spec, [Location(self.spark, path).uri]
        )

    def alter(self, spec: TableSpec) -> None:
        """Change a table's schema without rewriting it. New columns are null for existing rows."""
        self._stored(spec.name).spec = spec

    def define(self, definition: Definition) -> None:
        """Create or replace a view or table function."""
        self.manifest.definitions[definition.name] = definition

    def drop(self, name: str) -> None:
        """Drop a table, view or function from this version. Earlier versions are unaffected."""
        self.manifest.tables.pop(name, None)
        self.manifest.definitions.pop(name, None)

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self.manifest.tables[spec.name] = StoredTable(spec)
        self.append(spec, rows)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Their keys must never have existed in it."""
        self.create(spec)
        folder = self._write(spec, _cast_to_spec(rows, spec), spec.partitioned_by)
        self._stored(spec.name).folders.append(folder)

    def upsert(
        self, spec: TableSpec, rows: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key by writing a patch. Rows matching `deleted` become tombstones."""
        self.create(spec)
        stored = self._stored(spec.name)
        if len(stored.patches) >= MAX_PATCHES:
            compacted = self._patched(stored).withColumn("_patch", F.lit(0))
            stored.patches = [self._write(spec, compacted)]
        meta_cols = F.lit(deleted).alias("_deleted"), F.lit(len(stored.patches)).alias(
            "_patch"
        )
        stored.patches.append(self._write(spec, _cast_to_spec(rows, spec, *meta_cols)))

    def delete(self, spec: TableSpec, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        null_columns = {column.name: F.lit(None) for column in spec.value_columns}
        self.upsert(spec, keys.withColumns(null_columns), deleted=True)

    def split(
        self, rows: DataFrame, keep: Column, kept: TableSpec, others: TableSpec
    ) -> None:
        """Overwrite `kept` with rows matching `keep` and append the rest to `others`, in one pass.

        `rows` must have the columns of both tables in their declared types.
        """
        flagged = rows.withColumn("kept", F.coalesce(keep, F.lit(False)))
        folder = self._write(
            kept, flagged, "kept", expected=("kept=true", "kept=false")
        )
        self.manifest.tables[kept.name] = StoredTable(kept, [f"{folder}/kept=true"])
        self.create(others)
        self._stored(others.name).folders.append(f"{folder}/kept=false")

    def snapshot(self) -> Snapshot:
        """Return a thread-safe snapshot of the draft, isolated from later changes."""
        self.flush()
        return Snapshot(self.spark, self.root, deepcopy(self.manifest))

    def flush(self) -> None:
        """Run all pending writes in parallel."""
        run_in_parallel(self.spark, *self._pending)
        self._pending = []

    def _scan(self, ddl: str, folders: list[str], **options: str) -> DataFrame:
        self.flush()
        return super()._scan(ddl, folders, **options)

    def _write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        partitioned_by: str | None = None,
        expected: tuple[str, ...] = (),
    ) -> str:
        """Queue a write to a new folder. The `expected` subfolders are created even if empty."""
        folder = f"{self.table_folder(spec)}/write=v{self.manifest.version + 1}-{uuid.uuid4().hex}"

        def write() -> None:
            rows.write.parquet(folder, partitionBy=partitioned_by)
            for subfolder in expected:
                Location(self.spark, f"{folder}/{subfolder}").make_folder()

        self._pending.append(write)
        return folder


class Environment(Snapshot):
    """The environment under `root`, at the latest or a given version. A new one starts empty."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        super().__init__(configure(spark), Location(spark, str(root)).uri, Manifest())
        if version is None:
            self.refresh()
        else:
            self._load(self._manifest_path(version))

    @property
    def name(self) -> str:
        return self.root.rpartition("/")[2]

    def refresh(self) -> None:
        """Load the latest committed version."""
        if latest := Location(self.spark, f"{self.root}/versions/*.json").last_match():
            self._load(latest)

    @contextmanager
    def change(self, description: str) -> Iterator[Draft]:
        """Yield a draft of the next version and commit its changes, if any, on success."""
        base, draft = self.manifest, Draft(self)
        yield draft
        if draft.manifest == base:
            return
        draft.flush()
        manifest = draft.manifest
        manifest.version, manifest.description = base.version + 1, description
        try:
            Location(self.spark, self._manifest_path(manifest.version)).publish_text(
                json.dumps(asdict(manifest), indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"{self.root} already has version {manifest.version}"
            ) from exc
        self.manifest = manifest
        sync_catalog(self, base)

    def _load(self, path: str) -> None:
        self.manifest = Manifest.from_json(Location(self.spark, path).read_text())

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"


def _cast_to_spec(rows: DataFrame, spec: TableSpec, *extra_cols: Column) -> DataFrame:
    typed_cols = (F.col(column.name).cast(column.spark_type) for column in spec.columns)
    return rows.select(*typed_cols, *extra_cols)
