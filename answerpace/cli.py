"""Command-line interface: ``python -m answerpace --help``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from answerpace.plans.dumps.loading import load_posts, load_users
from answerpace.plans.leaderboard.catalog import build_catalog_leaderboard
from answerpace.plans.leaderboard.resumable import STAGES, run_resumable
from answerpace.plans.leaderboard.single_file import run_single_file
from answerpace.plans.leaderboard.staged import PAIR_PARTS, run_staged
from answerpace.registry import all_jobs
from answerpace.rules import DEFAULT, WHOLE_SECONDS
from answerpace.session import open_session
from answerpace.sources.lines import scan_numbered_lines
from answerpace.sources.reports import REPORT_PARTS
from answerpace.sources.scratch import own_scratch
from answerpace.streaming.ingest import DumpIngest
from answerpace.streaming.replay import read_line_stream

_log = logging.getLogger("answerpace")

Command = Callable[[SparkSession, argparse.Namespace], None]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a folder of the site's tables."""
    job = all_jobs()[args.job]
    job_kwargs = {"folder": args.folder} if args.folder else {}
    if job_kwargs and "folder" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} writes no tables of its own, so it takes no --folder"
        )
    _write_or_show(job(spark, args.data_dir, **job_kwargs), args.output)


def _catalog_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the leaderboard from two catalog tables."""
    base_rules = DEFAULT if args.milliseconds else WHOLE_SECONDS
    rules = dataclasses.replace(base_rules, min_seconds=args.min_seconds)
    _write_or_show(
        build_catalog_leaderboard(spark, args.posts_table, args.users_table, rules),
        args.output,
    )


def _staged_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the XML dumps into a delimited report in sorted parts, keeping each stage's files."""
    run_staged(
        spark,
        args.posts,
        args.users,
        args.output,
        args.strict,
        args.pair_parts,
        args.report_parts,
    )


def _single_file_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the XML dumps into one sorted file of (mean,(id,name)) lines."""
    run_single_file(spark, args.users, args.posts, args.output, args.strict)


def _resumable_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the XML dumps into a leaderboard table, skipping the stages that are complete."""
    _write_or_show(
        run_resumable(spark, args.posts, args.users, args.stages_dir, args.until),
        args.output,
    )


def _load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an XML dump into a new catalog table."""
    load = load_posts if args.dump == "posts" else load_users
    load(spark, args.path, args.table, args.folder)


def _archive_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store text files as a table of numbered lines, which the dump inspections read."""
    scan_numbered_lines(spark, args.path).write.parquet(args.output)


def _ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of new dump files in a landing folder to a posts table."""
    DumpIngest(spark, args.folder, interval=args.interval).run(
        read_line_stream(spark, args.landing)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="answerpace", description="Answer-speed analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs that 'run' offers.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run = add_command("run", _run_job_command)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name that 'list' shows"
    )
    run.add_argument("data_dir", help="holds posts.parquet, users.parquet and so on")
    run.add_argument(
        "--folder", help="where the job keeps its tables; some jobs can resume in it"
    )

    catalog = add_command("catalog", _catalog_command, "posts_table", "users_table")
    catalog.add_argument("--min-seconds", type=float, default=DEFAULT.min_seconds)
    catalog.add_argument(
        "--milliseconds", action="store_true", help="keep fractions of a second"
    )

    staged = add_command("staged", _staged_command, "posts", "users", "output")
    staged.add_argument("--pair-parts", type=int, default=PAIR_PARTS)
    staged.add_argument("--report-parts", type=int, default=REPORT_PARTS)
    for command in (
        staged,
        add_command("single-file", _single_file_command, "users", "posts", "output"),
    ):
        command.add_argument(
            "--strict", action="store_true", help="fail on a non-numeric id"
        )

    resumable = add_command(
        "resumable", _resumable_command, "posts", "users", "stages_dir"
    )
    resumable.add_argument("--until", choices=STAGES, default=STAGES[-1])
    for command in (run, catalog, resumable):
        command.add_argument(
            "--output", help="a new Parquet folder; without it, show the first rows"
        )

    load = add_command("load", _load_command)
    load.add_argument("dump", choices=("posts", "users"))
    load.add_argument("path")
    load.add_argument("table")
    load.add_argument(
        "folder", help="receives the table's files and the quarantined lines"
    )

    add_command("archive", _archive_command, "path", "output")
    ingest = add_command("ingest", _ingest_command, "landing", "folder")
    ingest.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, else 1."""
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    if args.command is None:
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        spark = open_session("answerpace")
        with own_scratch(spark):
            args.command(spark, args)
    except Exception:
        _log.exception("the job failed")
        return 1
    return 0
