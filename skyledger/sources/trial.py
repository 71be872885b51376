"""Temporary environments for running a job on exports without a target database."""

from __future__ import annotations

from collections.abc import Mapping

from skyledger.schema.spec import TableSpec
from skyledger.schema.tables import DECLARED
from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports
from skyledger.sources.scratch import new_scratch_path


def create_trial_environment(
    exports: Exports, *tables: str, schema: Mapping[str, TableSpec] = DECLARED
) -> Environment:
    """Create a uniquely named environment in shared scratch storage from the given exports.

    The exports are validated against their declared schemas, but are neither copied nor modified.
    """
    env = Environment(exports.spark, new_scratch_path(exports.spark, "trial"))
    exports.read_all(*tables)
    with env.change(f"attach {exports.folder}") as draft:
        for table in tables:
            draft.attach(schema[table], exports.path(table))
    return env
