"""Validate a release against real data in a scratch environment before deploying it elsewhere."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import checksums_match, union_all
from skyledger.plans.baseline import load_exports, build_inventory
from skyledger.plans.migrations import Migration
from skyledger.schema.spec import Definition, TableSpec
from skyledger.schema.tables import STORED_TABLES
from skyledger.session import map_in_parallel
from skyledger.sources.environment import Environment, Manifest
from skyledger.sources.exports import Exports

log = logging.getLogger(__name__)

_SCRATCH_MARKER = "scratch"


@dataclass(frozen=True)
class RehearsalResult:
    """The table and view inventory at each `stage`, plus any rollback problems."""

    stages: DataFrame
    undo_problems: list[str]


def clean(env: Environment) -> None:
    """Reset a scratch environment, which must be new or marked as scratch by an earlier call.

    This publishes an empty version without deleting any files.
    """
    if env.manifest.version and not env.manifest.marks.get(_SCRATCH_MARKER):
        raise PermissionError(f"{env.root} is not a scratch environment")
    with env.change("clean") as draft:
        draft.manifest = Manifest(draft.manifest.version, marks={_SCRATCH_MARKER: True})


def rehearse(
    env: Environment,
    exports: Exports,
    specs: Sequence[TableSpec],
    definitions: Sequence[Definition],
    migrations: Sequence[Migration],
) -> RehearsalResult:
    """Reset, load, migrate and roll back the environment, then compare it with the exports.

    A failed migration stops the job. Rollback problems are only reported, because a release can
    proceed without a working rollback.
    """
    sorted_migrations = sorted(migrations, key=lambda migration: migration.version)
    clean(env)
    load_exports(env, exports, specs, definitions)
    stages = {"loaded": build_inventory(env)}

    for migration in sorted_migrations:
        with env.change(f"apply {migration.version}") as draft:
            migration.step.apply(draft)
    stages["migrated"] = build_inventory(env)

    problems = _undo_all(env, sorted_migrations) + _find_unrestored_objects(
        env, exports, specs, definitions
    )
    stages["undone"] = build_inventory(env)
    for problem in problems:
        log.warning("rehearsal in %s: %s", env.name, problem)
    inventory_dfs = (
        df.withColumn("stage", F.lit(stage)) for stage, df in stages.items()
    )
    return RehearsalResult(union_all(inventory_dfs), problems)


def _undo_all(env: Environment, sorted_migrations: Sequence[Migration]) -> list[str]:
    for migration in reversed(sorted_migrations):
        try:
            with env.change(f"undo {migration.version}") as draft:
                migration.step.undo(draft)
        except Exception as error:
            return [f"undoing {migration.version} failed: {error}"]
    return []


def _find_unrestored_objects(
    env: Environment,
    exports: Exports,
    specs: Sequence[TableSpec],
    definitions: Sequence[Definition],
) -> list[str]:
    def is_restored(spec: TableSpec) -> bool:
        if not env.has(spec.name) or env.spec(spec.name) != spec:
            return False
        if spec.name not in STORED_TABLES:
            return env.read(spec.name).isEmpty()
        return checksums_match(env.read(spec.name), exports.read(spec.name))

    restored_flags = map_in_parallel(env.spark, is_restored, specs)
    unrestored_names = {
        spec.name for spec, restored in zip(specs, restored_flags) if not restored
    }
    unrestored_names |= env.manifest.tables.keys() - {spec.name for spec in specs}
    unrestored_names |= {
        d.name for d in set(definitions) ^ set(env.manifest.definitions.values())
    }
    return [
        f"{name} is not as it was before the release"
        for name in sorted(unrestored_names)
    ]
