"""List or run jobs, refresh an external store, or maintain the input and output tables."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countywise.jobs import AREAS, JOBS, accepts_parameter
from countywise.plans.compaction import compact_by_day
from countywise.plans.document_store import refresh_store
from countywise.plans.downloads import land_files
from countywise.plans.ingestion import SOURCES
from countywise.session import build_session
from countywise.sources.records import materialize_current_reports
from countywise.storage.outside import Collection, DocumentStore
from countywise.storage.tables import Table
from countywise.streaming.runner import Pace
from countywise.streaming.topics import KafkaTopic

_SOURCES = {source.name: source for source in SOURCES}
_FLAG_ERROR_MESSAGES = {
    "pace": "--every needs a streaming job",
    "topic": "--kafka needs a job on a topic",
    "store": "--store needs a job that delivers to a store",
    "copy_to": "--copy-to with --every needs a stream that appends",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("countywise").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))


def run_job(
    spark: SparkSession, name: str, data_dir: str, out_dir: str, **options
) -> DataFrame:
    """Run a job. Unless it writes its own tables, save its result to a table named after it."""
    job = JOBS[name]
    if accepts_parameter(job, "out_dir"):
        return job(spark, data_dir, out_dir, **options)
    return Table(spark, out_dir, name).refresh(job(spark, data_dir, **options))


def _list_jobs(_: argparse.Namespace) -> None:
    for area, jobs in AREAS.items():
        for name, job in jobs.items():
            print(f"{name:31} {area:21} {job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    copy_sink = args.copy_to and Collection(args.copy_to[0], _options(args.copy_to[1:]))
    copy_per_batch = accepts_parameter(JOBS[args.job], "copy_to") or args.every
    flags = {
        "pace": args.every,
        "topic": args.kafka,
        "store": args.store and _parse_store(args.store),
        "copy_to": copy_per_batch and copy_sink,
    }
    options = {
        **dict(args.set),
        **{name: value for name, value in flags.items() if value},
    }
    for name in options:
        if not accepts_parameter(JOBS[args.job], name):
            reason = _FLAG_ERROR_MESSAGES.get(
                name, f"--set {name} needs a job with that parameter"
            )
            raise argparse.ArgumentTypeError(f"{reason}, which {args.job} is not")
    result = run_job(
        build_session(args.master), args.job, args.input, args.output, **options
    )
    if copy_sink and not copy_per_batch:
        copy_sink.replace(result)
    result.show(args.show, truncate=40)


def _refresh(args: argparse.Namespace) -> None:
    refresh_store(build_session(args.master), _parse_store(args.store)).show(
        args.show, truncate=40
    )


def _store_current(args: argparse.Namespace) -> None:
    materialize_current_reports(build_session(args.master), args.input)


def _list_superseded(args: argparse.Namespace) -> None:
    for folder in Table(
        build_session(args.master), args.output, args.table
    ).superseded():
        print(folder)


def _land(args: argparse.Namespace) -> None:
    num_new = land_files(
        build_session(args.master), _SOURCES[args.source], args.files, args.input
    )
    print(f"new payloads of {args.source}: {num_new}")


def _compact(args: argparse.Namespace) -> None:
    table = Table(build_session(args.master), args.output, args.table)
    compact_by_day(table).show(args.show, truncate=40)


def _options(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings)


def _parse_store(store_args: Sequence[str]) -> DocumentStore:
    if len(store_args) < 2:
        raise argparse.ArgumentTypeError("--store needs a FORMAT and an ADDRESS")
    return DocumentStore(store_args[1], store_args[0], _options(store_args[2:]))


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=VALUE with a JSON value"
        ) from None


def _parse_kafka_topic(text: str) -> KafkaTopic:
    servers, _, name = text.rpartition("/")
    if not servers or not name:
        raise argparse.ArgumentTypeError(f"{text!r} is not SERVERS/TOPIC")
    return KafkaTopic(servers, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countywise", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="say what each job does").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(action=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--every", type=Pace, help="keep a stream running, such as every '1 minute'"
    )
    run.add_argument(
        "--kafka",
        type=_parse_kafka_topic,
        metavar="SERVERS/TOPIC",
        help="use this topic",
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter of the job, such as top=3",
    )
    run.add_argument(
        "--copy-to",
        nargs="+",
        metavar=("FORMAT", "OPTION=VALUE"),
        help="keep a copy of the result in a Spark sink, such as: csv path=out/ header=true",
    )

    land = commands.add_parser(
        "land", help="add downloaded files to a source's input table"
    )
    land.set_defaults(action=_land)
    land.add_argument("source", choices=_SOURCES)
    land.add_argument("files", help="a file, a folder or a pattern")

    compact = commands.add_parser(
        "compact", help="rewrite a message table into few files per day"
    )
    compact.set_defaults(action=_compact)
    compact.add_argument(
        "table", help="a table with raw values, such as landed_messages"
    )

    superseded = commands.add_parser(
        "superseded", help="list a table's folders that may be dropped"
    )
    superseded.set_defaults(action=_list_superseded)
    superseded.add_argument("table")

    refresh = commands.add_parser(
        "refresh", help="rebuild the final collection of an outside store"
    )
    refresh.set_defaults(action=_refresh)

    current = commands.add_parser(
        "current", help="store the current reports for later jobs to read"
    )
    current.set_defaults(action=_store_current)

    for command in (run, refresh):
        command.add_argument(
            "--store",
            nargs="+",
            required=command is refresh,
            metavar=("FORMAT ADDRESS", "OPTION=VALUE"),
            help="the store that dashboards read, such as: json store/",
        )
    for command in (run, land, current):
        command.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
    for command in (run, compact, superseded):
        command.add_argument(
            "--output", required=True, help="the folder of output tables"
        )
    for command in (run, compact, refresh):
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    for command in (run, land, compact, superseded, refresh, current):
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser
