"""Keep and report on the index usage and file sizes of a fleet of database servers."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.history import change_log, loads, publishing, script_export
from fleetgauge.history.nightly import run_collection
from fleetgauge.history.tables import compact
from fleetgauge.history.takeover import import_legacy_files, import_legacy_indexes
from fleetgauge.plans import named_queries
from fleetgauge.plans.stored import STORE_QUERIES, query_store
from fleetgauge.session import build_session
from fleetgauge.sources import drift
from fleetgauge.sources.exports import ExportError, Exports, raise_on_faults
from fleetgauge.sources.ingest import (
    ingest_csv,
    ingest_json,
    ingest_parquet,
    init_landing_buckets,
)
from fleetgauge.sources.schemas import CAPTURED_TABLES, EXPORT_SCHEMAS
from fleetgauge.sources.store import Store, StoreError
from fleetgauge.streaming import feeds, files, histories, indexes, servers, usage

INGESTERS = {
    "csv": ingest_csv,
    "csv-crlf": partial(ingest_csv, crlf=True),
    "json": ingest_json,
    "parquet": ingest_parquet,
}

STREAM_JOBS = {
    "histories": lambda job: histories.both_histories_writer(
        job.feed("server_info"), job.store, job.exports, job.exclude
    ),
    "index-history": lambda job: histories.index_history_writer(
        job.feed("server_info"), job.store, job.exports, job.exclude
    ),
    "file-history": lambda job: histories.file_history_writer(
        job.feed("server_info"), job.store, job.exports
    ),
    "index-events": lambda job: indexes.index_events_writer(
        job.feed("server_info"), job.store, job.exports
    ),
    "lifetime-usage": lambda job: usage.lifetime_usage_writer(
        job.feed("index_usage"), job.store, job.exports
    ),
    "file-space": lambda job: files.current_space_writer(
        job.feed("database_files"), job.store
    ),
    "file-growth": lambda job: files.growth_events_writer(
        job.feed("database_files"), job.store
    ),
    "low-space": lambda job: files.low_space_alerts_writer(
        job.feed("database_files"),
        job.feed("master_files"),
        job.store,
        exports=job.exports,
    ),
    "restarts": lambda job: servers.restart_events_writer(
        job.feed("server_info"), job.store
    ),
    "collection-health": lambda job: servers.collection_health_writer(
        job.feed("server_info"), job.store
    ),
}

# A date that suits one fleet misleads on any other, so the command line takes no default for these parameters.
TIMESTAMP_PARAMETERS = {"point_in_time", "cutoff", "run_times"}


class Job(argparse.Namespace):
    """A command's arguments, and the session, exports and store that they name."""

    @cached_property
    def spark(self) -> SparkSession:
        """The session, started on first use."""
        return build_session(settings=dict(self.settings))

    @cached_property
    def exports(self) -> Exports:
        """The exports in ``export_folder``."""
        return Exports(self.spark, self.export_folder)

    @cached_property
    def store(self) -> Store:
        """The store in ``store_folder``."""
        return Store(self.spark, self.store_folder)

    def feed(self, table: str) -> DataFrame:
        """An export table as a stream."""
        return feeds.read_export_stream(self.spark, table, self.exports.path(table))

    def check_parameters(self, query: Callable[..., DataFrame]) -> None:
        """End the command if ``parameters`` holds a name that the query does not take, or lacks one of its dates."""
        known = [
            name
            for name, one in inspect.signature(query).parameters.items()
            if one.default is not one.empty
        ]
        if unknown := ", ".join(sorted(self.parameters.keys() - set(known))):
            raise SystemExit(
                f"fleetgauge: {self.name} has no parameter {unknown}; it has {', '.join(known) or 'none'}"
            )
        if missing := ", ".join(
            sorted(TIMESTAMP_PARAMETERS.intersection(known) - self.parameters.keys())
        ):
            raise SystemExit(f"fleetgauge: {self.name} needs the parameter {missing}")

    def deliver(self, result: DataFrame) -> None:
        """Write a result to the new folder ``output``, or else print its first rows."""
        if self.output:
            result.write.parquet(self.output)
        else:
            result.show(truncate=60)


def _ingest(job: Job) -> None:
    """Land CSV, JSON lines or Parquet files as an export table."""
    if job.buckets is not None:
        init_landing_buckets(job.exports, job.buckets)
    INGESTERS[job.format](job.exports, job.table, job.source)


def _check_exports(job: Job) -> None:
    """Look for lost columns and required values on every day of the exports, without loading anything."""
    raise_on_faults(
        drift.faults(job.exports.for_load(CAPTURED_TABLES), CAPTURED_TABLES),
        job.export_folder,
    )
    print("the exports are sound")


def _nightly(job: Job) -> None:
    """Load all new captures into both histories."""
    run_time = job.run_time or datetime.now()
    run_collection(
        job.spark, job.export_folder, job.store_folder, run_time, job.exclude
    ).show()


def _load_indexes(job: Job) -> None:
    """Load the index history: of the fleet, of one database name or of the load requests."""
    if job.database:
        loads.load_database_indexes(
            job.store, job.exports, job.database, job.types, job.server
        )
    elif job.requests:
        loads.load_requested_indexes(
            job.store, job.exports, job.exports.raw("load_requests")
        )
    else:
        for version in loads.backfill_indexes(
            job.store, job.exports, job.steps, job.exclude
        ):
            print(f"committed version {version}")


def _load_files(job: Job) -> None:
    """Load the file history: of the fleet, of one database name or of the load requests."""
    if job.database:
        loads.load_database_files(job.store, job.exports, job.database, job.server)
    elif job.requests:
        loads.load_requested_files(
            job.store, job.exports, job.exports.raw("load_requests")
        )
    else:
        loads.load_all_files(job.store, job.exports)


def _log_changes(job: Job) -> None:
    """Bring the log of index changes up to date. From the first call on, nightly and streamed loads keep it too."""
    change_log.log_changes(job.store, job.exports)


def _import_indexes(job: Job) -> None:
    """Take over servers' own index history tables, given as Parquet with a server_id column."""
    import_legacy_indexes(job.store, job.exports, job.spark.read.parquet(job.source))


def _import_files(job: Job) -> None:
    """Take over servers' own file history tables, given as Parquet with a server_id column."""
    import_legacy_files(job.store, job.spark.read.parquet(job.source))


def _stream(job: Job) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    feeds.start(
        STREAM_JOBS[job.name](job), job.checkpoint, job.every
    ).awaitTermination()


def _report(job: Job) -> None:
    """Read a standing report, an analysis of a history or any stored table from a store."""
    if job.name in STORE_QUERIES:
        job.check_parameters(STORE_QUERIES[job.name][0])
    job.deliver(
        query_store(job.store.snapshot(job.version), job.name, **job.parameters)
    )


def _publish(job: Job) -> None:
    """Publish the standing reports as views of a catalog database, which every later load keeps current."""
    print(
        *publishing.publish_in_catalog(
            job.store, job.catalog_database, job.report_folder
        ),
        sep="\n",
    )


def _unpublish(job: Job) -> None:
    """Drop the published views from a catalog database, so that loads no longer refresh them."""
    publishing.unpublish(job.store, job.catalog_database)


def _export_scripts(job: Job) -> None:
    """Write every database's create and drop script to a new folder."""
    script_export.export_scripts(
        publishing.build_standard_report(job.store.snapshot(), "index_scripts"),
        job.script_folder,
    )


def _print_script(job: Job) -> None:
    """Print one database's script from a folder of exported scripts."""
    script = script_export.fetch_script(
        job.spark, job.script_folder, job.server, job.database, job.kind
    )
    for row in script.toLocalIterator():
        print(row.statement_text)


def _compact(job: Job) -> None:
    """Merge the small files that frequent loads leave in a store."""
    compact(job.store, job.buckets)


def _unused_folders(job: Job) -> None:
    """List the folders of a store and of its published reports that their newest versions no longer need."""
    for folder in job.store.unused_folders(job.keep_versions):
        print(folder)
    for folder in publishing.find_unused_report_folders(job.store, job.keep_versions):
        print(folder)


def _queries(_job: Job) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _query(job: Job) -> None:
    """Run a named query over a folder of exports."""
    query = named_queries()[job.name]
    job.check_parameters(query)
    job.deliver(query(job.spark, job.export_folder, **job.parameters))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    parser.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Job], None], *arguments: str, **details: dict
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name in arguments:
            added.add_argument(name, **details.get(name, {}))
        return added

    folders = ["export_folder", "store_folder"]
    formats = {"choices": INGESTERS}
    tables = {"choices": EXPORT_SCHEMAS}
    ingest = command(
        _ingest,
        "format",
        "table",
        "source",
        "export_folder",
        format=formats,
        table=tables,
    )
    ingest.add_argument(
        "--buckets",
        type=int,
        help="for a new export folder: keep its catalogs in this many buckets",
    )
    command(_check_exports, "export_folder")

    nightly, load_indexes, load_files = (
        command(run, *folders) for run in (_nightly, _load_indexes, _load_files)
    )
    nightly.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="on the servers' clock; by default now",
    )
    load_indexes.add_argument(
        "--types", default="ALL", help="with --database: a selector such as ALL,-HEAP"
    )
    load_indexes.add_argument(
        "--steps", type=int, default=1, help="commit a fleet load in this many steps"
    )
    for load in (load_indexes, load_files):
        choice = load.add_mutually_exclusive_group()
        choice.add_argument("--database", help="load only the databases of this name")
        choice.add_argument(
            "--requests",
            action="store_true",
            help="load what the table load_requests names",
        )
        load.add_argument(
            "--server", type=int, help="with --database: load only on this server"
        )
    command(_log_changes, *folders)
    command(_import_indexes, "source", *folders)
    command(_import_files, "source", "store_folder")

    stream = command(
        _stream, "name", *folders, "checkpoint", name={"choices": STREAM_JOBS}
    )
    stream.add_argument("--every", help="an interval such as '5 minutes'")
    for load in (nightly, load_indexes, stream):
        load.add_argument(
            "--exclude",
            action="append",
            default=[],
            help="a database to leave out of the index history",
        )

    report = command(
        _report,
        "name",
        "store_folder",
        name={"help": f"a table, or one of {', '.join(STORE_QUERIES)}"},
    )
    report.add_argument(
        "--version", type=int, help="read the store as it was at this version"
    )
    command(_publish, "store_folder", "catalog_database", "report_folder")
    command(_unpublish, "store_folder", "catalog_database")
    command(_export_scripts, "store_folder", "script_folder")
    kinds = {"choices": script_export.SCRIPT_KINDS}
    command(
        _print_script,
        "script_folder",
        "server",
        "database",
        "kind",
        server={"type": int},
        kind=kinds,
    )
    command(_compact, "store_folder").add_argument(
        "--buckets", type=int, help="deal the servers to this many buckets"
    )
    command(_unused_folders, "store_folder").add_argument(
        "--keep-versions", type=int, default=7
    )

    command(_queries)
    query = command(
        _query,
        "name",
        "export_folder",
        name={"choices": named_queries(), "metavar": "name"},
    )
    for reader in (report, query):
        reader.add_argument(
            "--parameters",
            type=json.loads,
            default={},
            help='as JSON, such as {"horizon_days": 60}',
        )
        reader.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Unusable exports and conflicts in a store end it with a message instead of a traceback."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = _build_parser().parse_args(arguments, Job())
    try:
        job.run(job)
    except (ExportError, StoreError) as error:
        raise SystemExit(f"fleetgauge: {error}") from error
