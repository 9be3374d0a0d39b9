"""Command-line interface with one subcommand per job."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from textmill import rules, schemas
from textmill.models import Models
from textmill.models.stand_ins import ALLOW_STUBS_SETTING, STUB_MODELS
from textmill.operators.intake import uploads_from_files
from textmill.operators.listing import dashboard, get_latest_page
from textmill.operators.lookups import resolve_lookups, get_documents_by_id
from textmill.plans.backfill import (
    ALL_MEDIA_SCOPE,
    RECORDINGS_SCOPE,
    backfill,
    backfill_waves,
)
from textmill.plans.ingest import ingest, submit
from textmill.plans.outcomes import track_runs
from textmill.plans.removal import purge, sweep_orphans
from textmill.plans.repair import resume_stranded
from textmill.queries import get_available_queries
from textmill.session import get_session, using_settings
from textmill.sources.folder import list_files, to_task_location
from textmill.sources.media_column import read_media
from textmill.sources.scratch import temporary_workspace
from textmill.sources.store import DocumentStore, is_store, open_store
from textmill.sources.table import affected_rows
from textmill.streaming.arrivals import watch_inbox

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write or display its result, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("textmill").setLevel(logging.INFO)
    spark = get_session(dict(options.conf))
    result_df = options.command(spark, options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=60)


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create the media folder, table and namespace if they do not exist."""
    print(f"files go to {_open_store(spark, options, create=True).folder}")


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a table of uploads or the files in a folder."""
    store = _open_or_create_store(spark, options)
    models = _build_models(spark, options)
    with temporary_workspace(spark) as workspace:
        if options.inbox:
            inbox = to_task_location(spark, options.inbox)
            uploads_df = uploads_from_files(list_files(spark, inbox, workspace))
        else:
            uploads_df = read_media(spark, options.uploads, schemas.UPLOADS)
        if options.service:
            return submit(uploads_df, store, options.service, models).log
        return ingest(uploads_df, store, models).log


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files from an inbox folder, once or at an interval."""
    store = _open_or_create_store(spark, options)
    models = _build_models(spark, options)
    inbox = to_task_location(spark, options.inbox)
    checkpoint = options.checkpoint or store.checkpoint("inbox")
    watch_inbox(inbox, store, models, checkpoint, options.interval).awaitTermination()


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Backfill missing text for stored files."""
    store = _open_or_create_store(spark, options)
    models = _build_models(spark, options)
    scope = ALL_MEDIA_SCOPE if options.all_media else RECORDINGS_SCOPE
    if options.campaign:
        return backfill_waves(
            store, models, options.campaign, waves=options.waves, scope=scope
        )
    backfill(store, models, scope=scope)
    return None


def _resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Resume uploads stuck in processing after an interrupted job."""
    return resume_stranded(
        _open_store(spark, options), _build_models(spark, options)
    ).finished


def _track(spark: SparkSession, options: Namespace) -> DataFrame:
    """Record the outcomes of remote parse runs."""
    runs_df = spark.read.schema(schemas.PARSE_RUNS).parquet(options.runs)
    events_df = spark.read.schema(schemas.RUN_EVENTS).parquet(options.events)
    store = _open_store(spark, options)
    return track_runs(
        store, runs_df, events_df, deadline=options.deadline, report=affected_rows
    ).rows


def _purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete the given documents' files with the supplied remover, then delete their rows."""
    store = _open_store(spark, options)
    ids_df = _ids(spark, options)
    return purge(store, ids_df, options.remover, require_uuid=not options.any_id).paths


def _sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete old orphaned files with the supplied remover."""
    return sweep_orphans(_open_store(spark, options), options.remover)


def _list(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the newest documents."""
    return get_latest_page(_open_store(spark, options).documents.read(), options.limit)


def _get(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up documents by ID."""
    documents_df = _open_store(spark, options).documents.read()
    if options.ids:
        return get_documents_by_id(
            documents_df, options.ids, require_uuid=not options.any_id
        )
    return resolve_lookups(
        documents_df, _ids(spark, options), require_uuid=not options.any_id
    )


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the documents by kind and status."""
    return dashboard(_open_store(spark, options).documents.read())


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on an export."""
    with using_settings(spark, {ALLOW_STUBS_SETTING: str(options.stand_ins).lower()}):
        return get_available_queries()[options.name](spark, options.data_dir)


def _open_store(
    spark: SparkSession, options: Namespace, create: bool = False
) -> DocumentStore:
    store_kwargs = {"mount": options.mount, "namespace": options.namespace}
    return open_store(
        spark, options.root, options.folder, create=create, **store_kwargs
    )


def _open_or_create_store(spark: SparkSession, options: Namespace) -> DocumentStore:
    # Recreating an existing store's media folder would mask a missing mount.
    return _open_store(spark, options, create=not is_store(spark, options.root))


def _build_models(spark: SparkSession, options: Namespace) -> Models:
    return (STUB_MODELS if options.stand_ins else Models()).with_settings(spark)


def _ids(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.ids_from:
        return spark.read.parquet(options.ids_from).select("document_id")
    return spark.createDataFrame(
        [(value,) for value in options.ids], "document_id string"
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    common, store, models, ids, remover = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--conf", action="append", type=_parse_setting, default=[], metavar="NAME=VALUE"
    )
    common.add_argument(
        "--output", help="write all result rows to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=rules.PAGE_SIZE, help="rows to print otherwise"
    )
    store.add_argument("root", help="the folder that holds the store's tables")
    store.add_argument(
        "--folder", help="the folder of media files; at first ROOT/files"
    )
    store.add_argument("--mount", help="the name that table rows use for that folder")
    store.add_argument("--namespace", help="publish the table as NAMESPACE.documents")
    models.add_argument(
        "--stand-ins", action="store_true", help="store file bytes as their text"
    )
    ids_group = ids.add_mutually_exclusive_group(required=True)
    ids_group.add_argument("--ids", nargs="+", metavar="ID")
    ids_group.add_argument(
        "--ids-from", help="a Parquet table with a document_id column"
    )
    ids.add_argument(
        "--any-id", action="store_true", help="accept ids that are not UUIDs"
    )
    remover.add_argument(
        "--remover", required=True, type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )

    parser = ArgumentParser(prog="textmill", description="Turn media files into text.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[common, *parents]
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("init", _init, store)
    ingest_parser = add_command("ingest", _ingest, store, models)
    ingest_parser.add_argument(
        "--service",
        type=pkgutil.resolve_name,
        help="submit documents through this MODULE:FUNCTION",
    )
    source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--uploads", help="a Parquet table of uploads")
    source_group.add_argument("--inbox", help="a folder of files to copy in")
    watch_parser = add_command("watch", _watch, store, models)
    watch_parser.add_argument("--inbox", required=True)
    watch_parser.add_argument("--interval", type=_parse_seconds, metavar="SECONDS")
    watch_parser.add_argument(
        "--checkpoint", help="needed if the store has more than one inbox"
    )
    backfill_parser = add_command("backfill", _backfill, store, models)
    backfill_parser.add_argument(
        "--all-media", action="store_true", help="every type, repairing rows"
    )
    backfill_parser.add_argument(
        "--campaign", help="work in saved waves, and resume by this name"
    )
    backfill_parser.add_argument("--waves", type=int, default=4)
    add_command("resume", _resume, store, models)
    track_parser = add_command("track", _track, store)
    track_parser.add_argument(
        "--runs", required=True, help="a Parquet table of parse runs"
    )
    track_parser.add_argument(
        "--events", required=True, help="a Parquet table of their events"
    )
    track_parser.add_argument(
        "--deadline",
        type=_parse_seconds,
        default=rules.PARSE_TIMEOUT,
        metavar="SECONDS",
    )
    add_command("purge", _purge, store, ids, remover)
    add_command("sweep", _sweep, store, remover)
    add_command("list", _list, store).add_argument(
        "--limit", type=int, default=rules.PAGE_SIZE
    )
    add_command("get", _get, store, ids)
    add_command("dashboard", _dashboard, store)
    query_parser = add_command("query", _query, models)
    query_parser.add_argument(
        "name", choices=sorted(get_available_queries()), metavar="NAME"
    )
    query_parser.add_argument("data_dir")
    return parser
