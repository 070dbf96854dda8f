"""Command-line interface: ``python -m mailweave run | serve | locate | compact | query | list``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from mailweave.jobs.deployment import Deployment
from mailweave.jobs.serving import RunFailed, RunRequest, ServingOptions
from mailweave.queries import Query, all_queries
from mailweave.session import build_session
from mailweave.sinks.progress_log import ProgressLog
from mailweave.sinks.publication import Publication
from mailweave.sinks.text_export import TEXT_FORMATS
from mailweave.sources.tables import CONTENT_TABLES, Tables

# Validated by the job rather than the parser, so that invalid values are audited.
RUN_PARAMETERS = {
    "locale_name": "language and country, with an optional site tag: en_nz, fr_ca_xkd",
    "job_type": "prod or test",
    "env_type": "prod or test: the environment whose content is used",
    "cpgn_type": "loyalty or marketing",
    "run_date": "the launch date of a test job, as yyyy-MM-dd",
    "test_type": "MANUAL, AUTOTEST or BACKUP, for a test job",
    "email_address": "who receives a MANUAL or AUTOTEST send",
}


class NotExported(Exception):
    """Raised when a folder has no text export in the requested format."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command in its own Spark session and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        print(options.command(build_session(), options))
    except (RunFailed, NotExported) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def execute(spark: SparkSession, argv: Sequence[str]) -> str:
    """Run a CLI command in an existing Spark session and return its output message."""
    options = _build_parser().parse_args(argv)
    return options.command(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> str:
    request = RunRequest(
        **{f.name: getattr(options, f.name) for f in fields(RunRequest)}
    )
    tables = Tables(spark, options.data_dir, options.content_tables)
    publication = Publication(spark, options.output_dir)
    serving = replace(
        _build_serving_options(spark, options),
        definitions_root=options.definitions_root,
    )
    run = options.databases.serve_run(tables, publication, request, serving)
    return f"run {run.run_id} stored {run.entry_count} entries for {run.folder}"


def _serve(spark: SparkSession, options: argparse.Namespace) -> str:
    publication = Publication(spark, options.output_dir)
    tables = Tables(spark, options.data_dir, options.content_tables)
    serving = replace(_build_serving_options(spark, options), retry=options.retry)
    options.databases.serve_pending(tables, publication, options.waves, serving)
    outcome_counts = (
        publication.last_outcomes().groupBy("outcome").count().orderBy("outcome")
    )
    return "\n".join(
        f"{outcome}: {run_count}" for outcome, run_count in outcome_counts.collect()
    )


def _locate(spark: SparkSession, options: argparse.Namespace) -> str:
    publication = Publication(spark, options.output_dir)
    if extents := TEXT_FORMATS[options.text].locate(publication, options.folder):
        return "\n".join("\t".join(map(str, extent)) for extent in extents)
    raise NotExported(f"{options.output_dir} holds no text for {options.folder}")


def _compact(spark: SparkSession, options: argparse.Namespace) -> str:
    source = Publication(spark, options.source_dir)
    target = Publication(spark, options.output_dir)
    source.compact_into(target, [export.copy for export in TEXT_FORMATS.values()])
    return f"{options.output_dir} now holds the current output and logs of {options.source_dir}"


def _query(spark: SparkSession, options: argparse.Namespace) -> str:
    accepts_output_dir = "output_dir" in inspect.signature(options.query).parameters
    query_kwargs = {"output_dir": options.output_dir} if accepts_output_dir else {}
    result = options.query(spark, options.data_dir, **query_kwargs)
    result.write.parquet(options.result_dir)
    return f"wrote the result of {options.query.__name__} to {options.result_dir}"


def _build_serving_options(
    spark: SparkSession, options: argparse.Namespace
) -> ServingOptions:
    return ServingOptions(
        exports=[TEXT_FORMATS[name] for name in options.text],
        order_columns=dict(options.order_by),
        progress=(
            ProgressLog(spark, f"{options.output_dir}/progress")
            if options.progress
            else None
        ),
    )


def _named_query(name: str) -> Query:
    if query := all_queries().get(name):
        return query
    raise argparse.ArgumentTypeError(
        f"no query is called {name!r}; see 'mailweave list'"
    )


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _deployment(path: str) -> Deployment:
    return Deployment.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data_dir", required=True, help="the folder of the input tables"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output_dir", required=True, help="where lookups and audit rows go"
    )
    serving = argparse.ArgumentParser(add_help=False, parents=[data, output])
    serving.add_argument(
        "--content_tables", nargs="+", default=CONTENT_TABLES, metavar="NAME"
    )
    serving.add_argument(
        "--text",
        nargs="+",
        choices=TEXT_FORMATS,
        default=[],
        help="also export the lookups",
    )
    serving.add_argument(
        "--databases",
        type=_deployment,
        default=Deployment({}, {}),
        metavar="FILE",
        help="JSON with the content stores and the audit database of each environment",
    )
    serving.add_argument(
        "--order_by",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="let this column decide which of the table's rows wins, instead of row_id",
    )
    serving.add_argument(
        "--progress", action="store_true", help="log each step when it ends"
    )

    parser = argparse.ArgumentParser(
        prog="mailweave", description="Content lookups for e-mails."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run = subparsers.add_parser("run", parents=[serving], help="serve one run")
    run.set_defaults(command=_run)
    run.add_argument("--run_id", type=int, required=True)
    run.add_argument(
        "--submitted_at",
        type=_utc_time,
        default=datetime.now(UTC).isoformat(),
        help="an ISO time, in UTC unless it has an offset; now by default",
    )
    for name, help_text in RUN_PARAMETERS.items():
        run.add_argument(f"--{name}", help=help_text)
    run.add_argument("--campaign_id", type=int, help="the campaign of a MANUAL send")
    run.add_argument(
        "--definitions_root",
        help="read flag and definitions from the run's folder under this one",
    )

    serve = subparsers.add_parser(
        "serve", parents=[serving], help="serve all open requests"
    )
    serve.set_defaults(command=_serve)
    serve.add_argument(
        "--waves", type=int, default=1, help="how many times to commit on the way"
    )
    serve.add_argument(
        "--retry",
        nargs="+",
        default=[],
        metavar="OUTCOME",
        help="serve such failed runs again",
    )

    locate = subparsers.add_parser(
        "locate", parents=[output], help="tell where a folder's text is"
    )
    locate.set_defaults(command=_locate)
    locate.add_argument("folder")
    locate.add_argument("--text", choices=TEXT_FORMATS, required=True)

    compact = subparsers.add_parser(
        "compact", parents=[output], help="copy the current output only"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("--source_dir", required=True, help="the output to copy from")

    query = subparsers.add_parser(
        "query", parents=[data], help="run a report, export or stream"
    )
    query.set_defaults(command=_query)
    query.add_argument("query", type=_named_query, metavar="NAME")
    query.add_argument(
        "--result_dir", required=True, help="a new folder for the Parquet result"
    )
    query.add_argument(
        "--output_dir", help="where a query that stores something keeps it"
    )

    subparsers.add_parser("list", help="name and describe all queries").set_defaults(
        command=None
    )
    return parser
