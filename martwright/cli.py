"""Marketplace analytics on Spark: run all layers, a single job, a stream or a query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from martwright import catalog
from martwright.plans.bronze.audit import audit_landing
from martwright.plans.marketplace import DATASETS, FOLLOWUPS
from martwright.plans.runs.end_to_end import LAYERS, run
from martwright.plans.runs.incremental import update
from martwright.session import build_session
from martwright.sources.lake import Lake
from martwright.sources.landing import Landing
from martwright.streaming.ingest import start_landing_stream
from martwright.streaming.job import await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    options.command(options)


def _run(options: argparse.Namespace) -> None:
    """Load new exports and rebuild silver, the star schema and marts; resumes interrupted runs."""
    reports = run(
        build_session(),
        options.landing_dir,
        options.out_dir,
        run_id=options.run_id,
        retry_after_seconds=options.retry_after,
    )
    print(json.dumps(reports, indent=2))


def _update(options: argparse.Namespace) -> None:
    """Incrementally merge new and late-arriving files into silver, the star schema and marts."""
    dirs = options.landing_dir, options.out_dir
    reports = update(build_session(), *dirs, retry_after_seconds=options.retry_after)
    print(json.dumps(reports, indent=2))


def _audit(options: argparse.Namespace) -> None:
    """Check exports for missing datasets, changed headers and malformed records."""
    _write_or_show(audit_landing(build_session(), options.landing_dir), options)


def _job(options: argparse.Namespace) -> None:
    """Run a single job; 'job --help' lists them all."""
    param_names = list(inspect.signature(options.job).parameters)[1:]
    df = options.job(
        build_session(), **{name: getattr(options, name) for name in param_names}
    )
    _write_or_show(df, options)


def _sql(options: argparse.Namespace) -> None:
    """Query the stored bronze, silver, star and mart tables by name."""
    lake = Lake(build_session(), options.data_dir)
    lake.register_views(
        filter(lake.is_complete, chain(*LAYERS.values(), [FOLLOWUPS.silver]))
    )
    _write_or_show(lake.spark.sql(options.query), options)


def _watch(options: argparse.Namespace) -> None:
    """Stream arriving CSV files into bronze."""
    spark = build_session()
    landing = Landing(spark, options.landing_dir)
    lake = Lake(spark, options.out_dir)
    await_all(
        [
            start_landing_stream(landing, dataset, lake, options.every)
            for dataset in DATASETS
        ]
    )


def _follow(options: argparse.Namespace) -> None:
    """Stream new bronze rows into a silver table, a mart or a monitor."""
    spark = build_session()
    job = options.stream(Lake(spark, options.data_dir), Lake(spark, options.out_dir))
    await_all([job.start(options.every)])
    _write_or_show(job.result(), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    landing = _shared_argument_parser(
        "landing_dir", "the folder into which CSV exports arrive"
    )
    data = _shared_argument_parser(
        "data_dir", "the folder with the bronze tables or later layers"
    )
    out = _shared_argument_parser("out_dir", "the folder to write to")
    interval = _shared_argument_parser(
        "--every", "keep running at an interval such as '5 minutes'"
    )
    result = _shared_argument_parser(
        "--save", "write the whole result to this new folder"
    )
    result.add_argument(
        "--show", type=int, default=20, help="or else print this many rows"
    )

    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    add_command = _subcommand_factory(parser, "command")

    run_parser = add_command("run", _run, landing, out)
    run_parser.add_argument(
        "--run-id", help="a new id rebuilds the tables even without new exports"
    )
    for subparser in (run_parser, add_command("update", _update, landing, out)):
        subparser.add_argument(
            "--retry-after", type=float, default=180, metavar="SECONDS"
        )
    add_command("audit", _audit, landing, result)
    add_command("sql", _sql, data, result).add_argument("query")
    add_command("watch", _watch, landing, out, interval)

    add_job = _subcommand_factory(add_command("job", _job), "job")
    for name, job in sorted(catalog.discover_jobs().items()):
        _add_job_options(add_job(name, job, data, result), job)

    add_stream = _subcommand_factory(add_command("follow", _follow), "stream")
    for name, stream in catalog.discover_streams().items():
        add_stream(name, stream, data, out, interval, result)
    return parser


def _shared_argument_parser(name: str, help_text: str) -> argparse.ArgumentParser:
    """Build a parent parser for an argument shared by several subcommands."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(name, help=help_text)
    return parent


def _subcommand_factory(
    parser: argparse.ArgumentParser, dest: str
) -> Callable[..., argparse.ArgumentParser]:
    """Return a function that registers a subcommand on ``parser``.

    Each subcommand stores its handler in ``dest`` and uses the handler's docstring as help text.
    """
    subparsers = parser.add_subparsers(required=True, metavar=dest.upper())

    def add_subcommand(
        name: str, handler: object, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(handler)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, parents=parents
        )
        subparser.set_defaults(**{dest: handler})
        return subparser

    return add_subcommand


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each optional job parameter, inferring its type from the default."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        default = parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default) if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help="default: %(default)s",
        )
