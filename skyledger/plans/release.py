"""Deploy and roll back migrations, publishing each atomically with its release history entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import latest_per_key
from skyledger.plans.baseline import row_count
from skyledger.plans.file_drift import find_file_drift
from skyledger.plans.migrations import BASELINE_VERSION, RELEASE, Migration
from skyledger.plans.steps import RowsInTheWay, Schema
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import BASELINE, BUSINESS_NAMESPACES
from skyledger.schema.views import BASELINE_DEFINITIONS
from skyledger.session import map_in_parallel
from skyledger.sources.environment import Draft, Environment, Snapshot
from skyledger.sources.values import literal_rows

APPLIED = "applied"
FAILED = "failed"
PENDING = "pending"
UNDONE = "undone"

# Append-only. `entry_no` is the environment version that the entry was published in.
RELEASE_HISTORY = TableSpec(
    "release_history",
    "operations",
    (
        ColumnSpec("entry_no", "bigint", required=True),
        ColumnSpec("version_no", "string", required=True),
        ColumnSpec("state", "string", required=True),
        ColumnSpec("row_count", "bigint"),
        ColumnSpec("bad_rows", "bigint", required=True),
    ),
)

_BASELINE_SCHEMA: Schema = BASELINE | {
    definition.name: definition for definition in BASELINE_DEFINITIONS
}
_BASELINE_MARKER = "objects at baseline"


class SchemaDrift(RuntimeError):
    """The environment was changed outside a release."""


class NotProven(RuntimeError):
    """A migration hasn't been applied in the prerequisite environment."""


def deploy(
    env: Environment,
    migrations: Sequence[Migration] = RELEASE,
    after: Environment | None = None,
) -> bool:
    """Apply pending migrations in version order and return whether all succeeded.

    A migration that hits a constraint violation is recorded as failed and stops the release; the
    next run retries it. If `after` is given, such as the test environment when deploying to
    production, every pending migration must already be applied there.
    """
    applied = applied_versions(env)
    pending = [m for m in _sort_by_version(migrations) if m.version not in applied]
    if after is not None:
        verified = applied_versions(after)
        if unverified := [m.version for m in pending if m.version not in verified]:
            raise NotProven(f"not applied in {after.name}: {', '.join(unverified)}")
    by_version = {m.version: m for m in (*RELEASE, *migrations)}
    if drift := find_drift(
        env, [by_version[version] for version in applied if version in by_version]
    ):
        raise SchemaDrift(f"{env.name} has drifted: {'; '.join(drift)}")

    if not env.has(RELEASE_HISTORY.name):
        with env.change("record the baseline") as draft:
            draft.manifest.marks[_BASELINE_MARKER] = sorted(_declared_objects(env))
            _record_history(draft, BASELINE_VERSION, "baseline")
    return all(_try_apply_migration(env, migration) for migration in pending)


def undo(
    env: Environment, down_to: str, migrations: Sequence[Migration] = RELEASE
) -> None:
    """Roll back applied migrations in reverse version order, down to and including `down_to`."""
    applied = applied_versions(env)
    for migration in reversed(_sort_by_version(migrations)):
        if migration.version in applied and migration.version >= down_to:
            with env.change(
                f"undo {migration.version}: {migration.description}"
            ) as draft:
                migration.step.undo(draft)
                _record_history(draft, migration, UNDONE)


def release_status(
    snapshot: Snapshot, migrations: Sequence[Migration] = RELEASE
) -> DataFrame:
    """Return each migration's description, latest state and recorded row counts."""
    migration_rows = [
        (m.version, m.description) for m in (BASELINE_VERSION, *migrations)
    ]
    migrations_df = literal_rows(
        snapshot.spark, migration_rows, "version_no string, description string"
    )
    status_df = migrations_df.join(
        _latest_entries(snapshot).drop("entry_no"), "version_no", "left"
    )
    return status_df.fillna({"state": PENDING, "bad_rows": 0})


def applied_versions(snapshot: Snapshot) -> set[str]:
    applied_df = _latest_entries(snapshot).where(F.col("state") == APPLIED)
    return {entry.version_no for entry in applied_df.collect()}


def find_drift(
    snapshot: Snapshot, applied_migrations: Sequence[Migration]
) -> list[str]:
    """Report schema drift relative to the baseline plus the applied migrations."""
    expected = _BASELINE_SCHEMA
    for migration in _sort_by_version(applied_migrations):
        expected = migration.step.declare(expected)
    actual = _declared_objects(snapshot)
    # An environment may start with a subset of the baseline objects, but must retain that subset.
    baseline_names = snapshot.manifest.marks.get(_BASELINE_MARKER, ())
    required_names = {*baseline_names, *(expected.keys() - _BASELINE_SCHEMA.keys())}

    findings = [f"{name} is gone" for name in sorted(required_names - actual.keys())]
    for name, declaration in sorted(actual.items()):
        if name not in expected:
            findings.append(f"{name} comes from no migration")
        elif declaration != expected[name]:
            findings.append(f"{name} was redeclared")
    tables = [name for name in sorted(actual) if snapshot.has(name)]
    for file_findings in map_in_parallel(
        snapshot.spark, lambda table: find_file_drift(snapshot, table), tables
    ):
        findings += file_findings
    return findings


def _try_apply_migration(env: Environment, migration: Migration) -> bool:
    title = f"{migration.version}: {migration.description}"
    try:
        with env.change(f"apply {title}") as draft:
            migration.step.apply(draft)
            _record_history(draft, migration, APPLIED)
    except RowsInTheWay as error:
        with env.change(f"fail {title}") as draft:
            _record_history(draft, migration, FAILED, error.count)
        return False
    return True


def _record_history(
    draft: Draft, migration: Migration, state: str, violation_count: int = 0
) -> None:
    target = _declared_objects(draft).get(migration.step.subject)
    target_row_count = (
        draft.read(target.name).agg(row_count(target)).first()[0] if target else None
    )
    entry = (
        draft.manifest.version + 1,
        migration.version,
        state,
        target_row_count,
        violation_count,
    )
    draft.append(
        RELEASE_HISTORY, literal_rows(draft.spark, [entry], RELEASE_HISTORY.ddl)
    )


def _latest_entries(snapshot: Snapshot) -> DataFrame:
    if not snapshot.has(RELEASE_HISTORY.name):
        return literal_rows(snapshot.spark, [], RELEASE_HISTORY.ddl)
    return latest_per_key(
        snapshot.read(RELEASE_HISTORY.name), ["version_no"], "entry_no"
    )


def _declared_objects(snapshot: Snapshot) -> Schema:
    specs = (table.spec for table in snapshot.manifest.tables.values())
    tables = {
        spec.name: spec for spec in specs if spec.namespace in BUSINESS_NAMESPACES
    }
    return tables | snapshot.manifest.definitions


def _sort_by_version(migrations: Sequence[Migration]) -> list[Migration]:
    if len({migration.version for migration in migrations}) < len(migrations):
        raise ValueError("two migrations have the same version")
    return sorted(migrations, key=lambda migration: migration.version)
