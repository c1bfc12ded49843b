"""Command-line interface: list the analyses and jobs, run one, or start a streaming query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.catalog import discover_runnables
from tallyframe.plans.staging import stage
from tallyframe.session import build_session
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_table
from tallyframe.streaming.duration_histogram import start_duration_histogram
from tallyframe.streaming.hourly_summary import start_hourly_summary
from tallyframe.streaming.live import read_file_stream
from tallyframe.streaming.vehicle_state import start_vehicle_state

STREAMS = ("hourly_summary", "vehicle_state", "duration_histogram")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    options.command(options, parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe everything").set_defaults(
        command=_list_command
    )

    run = commands.add_parser(
        "run", help="run an analysis or a job, and show its first rows"
    )
    run.set_defaults(command=_run_command)
    run.add_argument("name")
    run.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    run.add_argument(
        "--output", help="location to publish to; without it nothing is kept"
    )
    run.add_argument(
        "--files", help="folder of kiosk CSV files to read in place of export_lines"
    )
    run.add_argument(
        "--strict", action="store_true", help="stop at a repeated poll answer"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    stream = commands.add_parser(
        "stream", help="keep a live table current as files arrive"
    )
    stream.set_defaults(command=_stream_command)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--output", required=True, help="location to publish to")
    stream.add_argument(
        "--data", help="folder with riders.parquet, for duration_histogram"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )
    return parser


def _list_command(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_runnables().items()
    }
    print(
        "".join(f"{name:<27}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _run_command(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    runnable = discover_runnables().get(options.name)
    if runnable is None:
        parser.error(f"there is no {options.name!r}; see 'tallyframe list'")
    parameters = inspect.signature(runnable).parameters
    kwargs = {
        name: value for name in ("files", "strict") if (value := getattr(options, name))
    }
    if unsupported := kwargs.keys() - parameters:
        parser.error(f"{options.name} does not take --{min(unsupported)}")

    spark = build_session()
    if "output" in parameters:
        result = runnable(spark, options.data, output=options.output, **kwargs)
    else:
        observations = {"report": Observation()} if "report" in parameters else {}
        result = runnable(spark, options.data, **observations)
        if observations:
            # Observed metrics are complete only once the result is fully materialised.
            result = stage(result)
            print(observations["report"].get)
        if options.output:
            target = Output(spark, options.output)
            with target.run() as run:
                run.write(options.name, result)
            result = target.read(options.name)
    result.show(options.show)


def _stream_command(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    if options.name == "duration_histogram" and not options.data:
        parser.error("duration_histogram needs --data")
    _start_stream(build_session(), options).awaitTermination()


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    if options.name == "vehicle_state":
        readings = read_file_stream(spark, options.inbox, "telemetry")
        return start_vehicle_state(readings, options.output, options.every)
    rides = read_file_stream(spark, options.inbox, "rides")
    if options.name == "hourly_summary":
        return start_hourly_summary(rides, options.output, options.every)
    riders = read_table(spark, options.data, "riders")
    return start_duration_histogram(rides, riders, options.output, options.every)
