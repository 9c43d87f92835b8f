"""Clean raw sales, hospital and job-posting exports with Spark, and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import (
    ColumnMismatchError,
    ConcurrentChangeError,
    InputChangedError,
    UnreadableValueError,
)
from tallyhouse.hospital import queries as hospital_queries
from tallyhouse.jobs import queries as jobs_queries
from tallyhouse.plans import hospital, jobs, profile, restatement, sales, sales_loads
from tallyhouse.plans.refresh import refresh_domains, register_views
from tallyhouse.sales import queries as sales_queries
from tallyhouse.sales.cleaning import OUT_OF_SCOPE_YEAR
from tallyhouse.session import build_session
from tallyhouse.sources.folders import child_path
from tallyhouse.sources.keyed_tables import read_table
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.schemas import (
    ENCOUNTERS,
    JOB_POSTINGS,
    PROCEDURES,
    SALES_EXTRACTS,
)
from tallyhouse.sources.warehouse import DOMAINS
from tallyhouse.streaming.arrivals import read_file_stream
from tallyhouse.streaming.claim_check import maintain_claim_checks
from tallyhouse.streaming.daily_revenue import maintain_daily_revenue
from tallyhouse.streaming.readmission_alerts import STATIC_INPUTS, maintain_alerts
from tallyhouse.streaming.skill_demand import maintain_skill_demand

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

PLANS = {
    "sales-clean": sales.store_clean,
    "sales-reports": sales.run_reports,
    "sales-standardized": sales.run_standardized_report,
    "sales-merge": sales.store_merged,
    "sales-load": sales_loads.load_incrementally,
    "sales-purge-year": sales.purge_year,
    "sales-duplicates": sales.audit_duplicates,
    "sales-reconcile": sales.reconcile_cleaning,
    "hospital-clean-visits": hospital.store_clean_encounters,
    "hospital-clean-procedures": hospital.store_clean_procedures,
    "hospital-reports": hospital.run_reports,
    "hospital-standardized": hospital.run_standardized_report,
    "hospital-ingest": hospital.ingest_deliveries,
    "hospital-upsert": hospital.upsert_encounters,
    "hospital-restate": restatement.restate_claims,
    "jobs-clean": jobs.store_clean,
    "jobs-reports": jobs.run_reports,
    "jobs-standardized": jobs.run_standardized_report,
    "jobs-check-dates": jobs.check_posted_dates,
    "profile": profile.profile_raw_tables,
}

# Extra arguments that some plans accept in addition to the input and output directories.
PLAN_ARGUMENTS = ("year", "strict_dates")

# Job name -> (job function, streaming sources, static sources).
STREAMING_JOBS = {
    "daily-revenue": (maintain_daily_revenue, [SALES_EXTRACTS], []),
    "skill-demand": (maintain_skill_demand, [JOB_POSTINGS], []),
    "claim-checks": (maintain_claim_checks, [ENCOUNTERS, PROCEDURES], []),
    "readmission-alerts": (maintain_alerts, [ENCOUNTERS], STATIC_INPUTS),
}

# Leading and trailing spaces are significant in labels, so preserve them on export.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

QUERY_MODULES = {
    "sales": sales_queries,
    "hospital": hospital_queries,
    "jobs": jobs_queries,
}

# Errors in the input or stored tables, reported as a message without a stack trace.
EXPECTED_ERRORS = (
    ColumnMismatchError,
    ConcurrentChangeError,
    FileNotFoundError,
    InputChangedError,
    UnreadableValueError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show or save its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"tallyhouse: {error}") from error
    if options.save_to:
        result.write.options(**CSV_EXPORT_OPTIONS).save(options.save_to, options.format)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--rows", type=int, default=30, help="how many result rows to show"
    )
    output_args.add_argument(
        "--save-to", help="write the whole result to this new folder instead"
    )
    output_args.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    query_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    query_args.add_argument(
        "data_dir", help="the folder of raw tables, or the output of a refresh"
    )
    pipeline_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    pipeline_args.add_argument("data_dir", help="the folder of raw tables")
    pipeline_args.add_argument("output_dir", help="the folder for stored tables")

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *parents: argparse.ArgumentParser,
        summary: str = "",
    ) -> argparse.ArgumentParser:
        summary = summary or _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", _refresh, pipeline_args)
    refresh_parser.add_argument(
        "--domains", nargs="+", choices=DOMAINS, default=DOMAINS
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="rebuild up-to-date tables too"
    )

    plan_parsers = _add_job_subparsers(
        add_command("run", _run), "PLAN", PLANS, pipeline_args
    )
    plan_parsers["sales-purge-year"].add_argument(
        "--year", type=int, default=OUT_OF_SCOPE_YEAR, help="the year to delete"
    )
    plan_parsers["jobs-clean"].add_argument(
        "--strict-dates", action="store_true", help="fail on an unreadable posting date"
    )

    stream_jobs = {name: job for name, (job, _, _) in STREAMING_JOBS.items()}
    for stream_parser in _add_job_subparsers(
        add_command("stream", _stream), "STREAM", stream_jobs, pipeline_args
    ).values():
        stream_parser.add_argument(
            "--poll", help="keep looking for new files, say every '1 minute'"
        )
        stream_parser.add_argument(
            "--batch-bytes", type=int, help="the most file bytes in one batch"
        )

    for domain, module in QUERY_MODULES.items():
        domain_parser = add_command(
            domain, _query, summary=f"Answer one question about the {domain} data."
        )
        _add_job_subparsers(
            domain_parser, "QUESTION", discover_queries(module), query_args
        )
    add_command("table", _table, output_args).add_argument(
        "path", help="the table's folder"
    )
    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("output_dir", help="the folder of stored tables")
    sql_parser.add_argument("statement")
    return parser


def _add_job_subparsers(
    command_parser: argparse.ArgumentParser,
    metavar: str,
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
    shared_args: argparse.ArgumentParser,
) -> dict[str, argparse.ArgumentParser]:
    """Register a subcommand for each job, using its docstring as the help text."""
    subparsers = command_parser.add_subparsers(
        required=True, metavar=metavar, dest="name"
    )
    parsers = {}
    for name, job in jobs_by_name.items():
        parsers[name] = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            parents=[shared_args],
        )
        parsers[name].set_defaults(job=job)
    return parsers


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def discover_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a domain's `queries` module, keyed by name."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the clean tables up to date."""
    return refresh_domains(
        spark, options.data_dir, options.output_dir, options.domains, options.force
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a plan that stores its results."""
    plan_kwargs = {
        name: getattr(options, name) for name in PLAN_ARGUMENTS if name in options
    }
    return options.job(spark, options.data_dir, options.output_dir, **plan_kwargs)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Feed newly arrived Parquet files into a stored table."""
    job, streaming_sources, static_sources = STREAMING_JOBS[options.name]
    streams = [
        read_file_stream(
            spark,
            child_path(options.data_dir, f"{source.name}.parquet"),
            source,
            options.batch_bytes,
        )
        for source in streaming_sources
    ]
    static_tables = read_raw_tables(spark, options.data_dir, static_sources)
    return job(*streams, *static_tables, options.output_dir, options.poll)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.job(spark, options.data_dir)


def _table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a stored table."""
    return read_table(spark, options.path)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the stored clean tables."""
    register_views(spark, options.output_dir)
    return spark.sql(options.statement)
