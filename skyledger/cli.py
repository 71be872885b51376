"""The command line: `python -m skyledger <command>`, or `spark-submit skyledger/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import queries as audit_queries
from skyledger.models import queries as model_queries
from skyledger.network import queries as network_queries
from skyledger.plans import drifted, migrations, preflight, release, repairs
from skyledger.plans import queries as plan_queries
from skyledger.plans.baseline import load_exports, build_inventory
from skyledger.plans.rehearsal import rehearse
from skyledger.plans.steps import RowsInTheWay
from skyledger.reports import listings
from skyledger.reports import queries as report_queries
from skyledger.schema.tables import (
    BASELINE,
    DECLARED,
    INSERT_STATEMENTS,
    PROCEDURE_CALLS,
)
from skyledger.schema.views import BASELINE_DEFINITIONS
from skyledger.session import configure
from skyledger.sources.catalog import (
    register_environment_in_session,
    register_in_catalog,
)
from skyledger.sources.environment import ConcurrentWrite, Environment
from skyledger.sources.exports import Exports, SchemaMismatch, read_with_schema
from skyledger.sources.jdbc import Database
from skyledger.sources.scratch import scratch_scope
from skyledger.streaming import follow
from skyledger.streaming import queries as stream_queries
from skyledger.streaming.jobs import STREAM_JOBS
from skyledger.writes import queries as write_queries
from skyledger.writes import stored_view
from skyledger.writes.calls import apply_calls
from skyledger.writes.inserts import run_inserts
from skyledger.writes.interleave import apply_both_logs
from skyledger.writes.journal import CALL_JOURNAL, STATEMENT_JOURNAL
from skyledger.writes.procedures import PROCEDURES
from skyledger.writes.seeds import seed_lookups

QUERY_MODULES = (
    report_queries,
    listings,
    write_queries,
    audit_queries,
    plan_queries,
    network_queries,
    stream_queries,
    model_queries,
)

REPAIRS = {
    "quarantine": lambda draft: repairs.quarantine_invalid_rows(
        draft, DECLARED.values()
    ),
    "duplicate-accounts": repairs.merge_duplicate_accounts,
    "join-dates": repairs.fill_join_dates,
    "maintenance-statuses": repairs.respell_maintenance_statuses,
}

# Refusals that an operator can act on, and that therefore need no stack trace.
HANDLED_ERRORS = (
    ConcurrentWrite,
    PermissionError,
    RowsInTheWay,
    SchemaMismatch,
    release.NotProven,
    release.SchemaDrift,
)

MAX_DISPLAY_ROWS = 40

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder, and show its result or write it as Parquet."""
    result = get_query_registry()[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on an environment's tables, views and table functions."""
    register_environment_in_session(Environment(spark, args.environment, args.version))
    _show(spark.sql(args.statement))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a new environment from exports, or finish a load that stopped, and publish it."""
    env = Environment(spark, args.environment)
    load_exports(env, Exports(spark, args.exports))
    _publish(spark, args)
    _show(build_inventory(env))


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the loyalty programs and standing discount codes."""
    with Environment(spark, args.environment).change("seed lookup tables") as draft:
        seed_lookups(draft)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the new writes of a call log, an insert log, or both interleaved by time."""
    env = Environment(spark, args.environment)
    calls = read_with_schema(spark, args.calls, PROCEDURE_CALLS) if args.calls else None
    inserts = (
        read_with_schema(spark, args.inserts, INSERT_STATEMENTS)
        if args.inserts
        else None
    )
    with env.change("replay writes") as draft:
        if args.calls and args.inserts:
            apply_both_logs(draft, inserts, calls)
        elif args.calls:
            apply_calls(
                draft, calls, [p for p in PROCEDURES if p.name in args.procedure]
            )
        else:
            run_inserts(draft, inserts, args.table)
    if args.calls:
        _show_counts(env.read(CALL_JOURNAL.name), "procedure_name", "outcome", "reason")
    if args.inserts:
        _show_counts(env.read(STATEMENT_JOURNAL.name), "table_name", "reason")


def _refresh_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply status calls to the orders and to a stored copy of the customer orders view."""
    calls = read_with_schema(spark, args.calls, PROCEDURE_CALLS)
    with Environment(spark, args.environment).change(
        "refresh the stored view"
    ) as draft:
        if not draft.has(stored_view.CUSTOMER_ORDERS_COPY.name):
            stored_view.store_customer_orders(draft)
        changed = stored_view.refresh_customer_orders(draft, calls)
    _show(changed)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the files that arrive in a folder, from where the job last stopped."""
    env = Environment(spark, args.environment)
    job = STREAM_JOBS[args.job]
    if args.interval:
        follow.start(
            job, env, args.source, args.files_per_batch, args.interval
        ).awaitTermination()
    else:
        _show(follow.process_new_files(job, env, args.source, args.files_per_batch))


def _rehearse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, migrate and undo in a scratch environment."""
    env = Environment(spark, args.environment)
    exports = Exports(spark, args.exports)
    steps = migrations.up_to(args.up_to)
    _show(
        rehearse(
            env, exports, list(BASELINE.values()), BASELINE_DEFINITIONS, steps
        ).stages
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the pre-release report on an environment and a candidate copy of one of its tables."""
    env = Environment(spark, args.environment)
    candidate = spark.read.parquet(args.copy).drop(drifted.ROW_NO.name)
    _show(
        preflight.write_check_report(env, args.table, candidate, args.reports, args.run)
    )


def _deploy(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply the pending migrations. Exits with 1 if stored rows stop one."""
    env = Environment(spark, args.environment)
    after = Environment(spark, args.after) if args.after else None
    succeeded = release.deploy(env, migrations.up_to(args.up_to), after)
    _show(release.release_status(env).orderBy("version_no"))
    return 0 if succeeded else 1


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the applied migrations down to and including a version."""
    release.undo(Environment(spark, args.environment), args.down_to)
    _status(spark, args)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the state of every migration, and any changes that were made outside a release."""
    env = Environment(spark, args.environment)
    _show(release.release_status(env).orderBy("version_no"))
    done = release.applied_versions(env)
    for finding in release.find_drift(
        env, [m for m in migrations.RELEASE if m.version in done]
    ):
        print(f"drift: {finding}")


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a data repair."""
    with Environment(spark, args.environment).change(f"repair {args.repair}") as draft:
        REPAIRS[args.repair](draft)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a hand-altered copy of a table in the declared types, as `<table>_migrated`."""
    with Environment(spark, args.environment).change(f"migrate {args.copy}") as draft:
        drifted.migrate_copy(draft, spark.read.parquet(args.copy), DECLARED[args.table])


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the newest valid rows of a hand-altered copy into a table."""
    with Environment(spark, args.environment).change(f"merge {args.copy}") as draft:
        drifted.merge_copy(draft, spark.read.parquet(args.copy), args.table)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact an environment's tables and register everything in the Spark catalog."""
    env = Environment(spark, args.environment)
    with env.change("compact") as draft:
        repairs.compact(draft, env.manifest.tables)
    register_in_catalog(env)


def _copy_out(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table into a new table of a relational database."""
    env = Environment(spark, args.environment)
    database = Database(args.url, args.connections)
    database.write(env.read(args.table), env.spec(args.table), args.database_table)


def _copy_in(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table by the rows of a table in a relational database."""
    env = Environment(spark, args.environment)
    spec = env.spec(args.table) if env.has(args.table) else BASELINE[args.table]
    rows = Database(args.url, args.connections).read(spark, spec, args.database_table)
    with env.change(f"copy in {args.database_table}") as draft:
        draft.replace(spec, rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_counts(rows: DataFrame, *by: str) -> None:
    _show(rows.groupBy(*by).count().orderBy(*by))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run booking-database jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for argument in positional:
            own.add_argument(argument)
        return own

    query = add(_query)
    query.add_argument("name", choices=get_query_registry(), metavar="name")
    query.add_argument("folder")
    query.add_argument("--output", help="a new folder for the whole result")
    sql = add(_sql, "environment", "statement")
    sql.add_argument("--version", type=int, help="read this earlier version")

    add(_load, "environment", "exports")
    add(_seed, "environment")
    replay = add(_replay, "environment")
    replay.add_argument("--calls", help="the log of procedure calls")
    replay.add_argument("--inserts", help="the log of insert statements")
    replay.add_argument(
        "--procedure", nargs="+", default=[], choices=[p.name for p in PROCEDURES]
    )
    replay.add_argument(
        "--table", nargs="+", default=[], help="run only these tables' inserts"
    )
    add(_refresh_view, "environment", "calls")
    stream = add(_stream, "environment")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("source")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running, with a batch every so often: '1 minute'"
    )

    add(_rehearse, "environment", "exports").add_argument("--up-to", metavar="VERSION")
    add(_check, "environment", "table", "copy", "reports", "run")
    deploy = add(_deploy, "environment")
    deploy.add_argument("--up-to", metavar="VERSION")
    deploy.add_argument(
        "--after", metavar="ENVIRONMENT", help="where it must be applied already"
    )
    add(_undo, "environment", "down_to")
    add(_status, "environment")

    add(_repair, "environment").add_argument("repair", choices=REPAIRS)
    add(_migrate, "environment", "table", "copy")
    add(_merge, "environment", "table", "copy")
    add(_publish, "environment")
    for command in (_copy_out, _copy_in):
        copy = add(command, "environment", "table", "url", "database_table")
        copy.add_argument("--connections", type=int, default=Database.connections)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command is None:
        for name, function in get_query_registry().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    if args.command is _replay:
        if not (args.calls or args.inserts):
            parser.error("replay needs --calls, --inserts or both")
        if (args.procedure and args.inserts) or (args.table and args.calls):
            parser.error(
                "--procedure goes with --calls alone, and --table with --inserts alone"
            )

    builder = SparkSession.builder.config("spark.ui.enabled", "false")
    spark = configure(
        SparkSession.getActiveSession() or builder.appName("skyledger").getOrCreate()
    )
    try:
        with scratch_scope(spark):
            return args.command(spark, args) or 0
    except HANDLED_ERRORS as refusal:
        print(f"skyledger: {refusal}", file=sys.stderr)
        return 1
