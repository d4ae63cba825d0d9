"""Command-line interface. Each command is a thin wrapper around a library call."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens import catalog
from feedlens.plans import daily, producer, registry, search, storage, word_count
from feedlens.session import build_session
from feedlens.sources.results import DEFAULT_FILE_BYTES
from feedlens.sources.tables import read_records
from feedlens.sources.topics import topic_at
from feedlens.streaming import feed, ingest, runner, words
from feedlens.streaming.analyses import SHOWN_ROWS
from feedlens.streaming.poller import Poller

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_MEGABYTE = 1024 * 1024

# String parsers for job parameters, keyed by type annotation.
_PARAMETER_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def _build_batch_rules(args: Arguments) -> producer.BatchRules:
    return producer.BatchRules(args.batch_size, args.fallback_threshold, args.seed)


def _trigger_kwargs(args: Arguments) -> dict[str, str]:
    """Return the trigger as kwargs, or an empty dict so that the job's default applies."""
    return {} if args.trigger is None else {"trigger": args.trigger}


def _endpoint(pair: str) -> tuple[str, str]:
    """Split ``URL=TYPE`` on the last equals sign, since the URL may contain others."""
    url, _, source_type = pair.rpartition("=")
    if not url:
        raise argparse.ArgumentTypeError(f"{pair!r} is not URL=TYPE")
    return url, source_type


def _register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add endpoints to the registry, or update their source types."""
    return registry.register(spark, args.data_dir, args.endpoints).orderBy("url")


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Poll the registered endpoints and write the responses to the landing tables."""
    poller = Poller(
        args.data_dir, args.dataset, args.producers, args.fallback_threshold
    )
    runner.supervise([poller.start(spark, **_trigger_kwargs(args))])


def _produce(spark: SparkSession, args: Arguments) -> None:
    """Publish a batch of messages to the topic for each landed polling cycle."""
    config = replace(_build_batch_rules(args), wall_clock=args.wall_clock)
    output = ingest.start_producer(
        spark,
        args.data_dir,
        args.topic,
        args.folder,
        rules=config,
        **_trigger_kwargs(args),
    )
    runner.supervise([output])


def _process(spark: SparkSession, args: Arguments) -> None:
    """Run the seven streaming analyses on the topic and archive its messages."""
    feed.process_feed(
        args.topic.stream(spark),
        args.results,
        args.archive,
        triggers=args.trigger,
        shown_rows=args.rows,
        late_limit=args.late_limit,
        latest_first=args.latest_first,
        parse_once=args.parse_once,
    )


def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check, produce, process and archive one day or all days, then exit."""
    totals = daily.run_daily(
        spark,
        args.data_dir,
        args.folder,
        args.day,
        _build_batch_rules(args),
        args.topic,
    )
    return totals.orderBy("run_date")


def _word_count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the words in text files and write the counts to a new Parquet folder."""
    return word_count.run_word_count(spark, args.input, args.folder, args.format)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse API responses into records as they land, without sampling."""
    runner.supervise(
        [
            ingest.start_ingest(
                spark, args.data_dir, args.folder, **_trigger_kwargs(args)
            )
        ]
    )


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run a single streaming job on the topic."""
    start = catalog.TOPIC_JOBS[args.job].start
    kwargs = {} if args.late_limit is None else {"late_limit": args.late_limit}
    if kwargs and inspect.signature(start).parameters.keys().isdisjoint(
        {"late_limit", "options"}
    ):
        raise SystemExit(f"{args.job} keeps no state that --late-limit could bound")
    runner.supervise(
        [
            start(
                args.topic.stream(spark), args.folder, **_trigger_kwargs(args), **kwargs
            )
        ]
    )


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preview a streaming job's current output."""
    return catalog.STREAM_JOBS[args.job].read(spark, args.folder)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the paths in a streaming job's output that are no longer read."""
    for table in catalog.STREAM_JOBS[args.job].tables(spark, args.folder):
        for path in table.superseded():
            print(path)


def _dropped(spark: SparkSession, args: Arguments) -> None:
    """Print the number of late-arriving words dropped by the closed_windows job."""
    print(words.count_dropped_late_words(spark, args.folder))


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay the stored records to the topic."""
    producer.replay(read_records(spark, args.data_dir), args.topic, args.send_time)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the archive or in another streaming job's output."""
    for table in catalog.STREAM_JOBS[args.job].tables(spark, args.folder):
        table.compact(args.file_mb * _MEGABYTE, args.keep_batches).show(
            args.rows, truncate=False
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute the statistics table for one day or all days."""
    storage.backfill_stats(read_records(spark, args.data_dir), args.folder, args.day)


def _index(spark: SparkSession, args: Arguments) -> None:
    """Build a keyword index over the stored stories in a new folder."""
    search.write_index(read_records(spark, args.data_dir), args.folder)


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search an index for keywords and rank the matching stories."""
    return search.search(search.read_index(spark, args.folder), args.words, args.rows)


def _parse_job_parameters(
    job: catalog.Job, settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments using the job's type annotations."""
    params = inspect.signature(job).parameters.values()
    optional = [param for param in params if param.default is not param.empty]
    parsers = {
        param.name: _PARAMETER_PARSERS[param.annotation]
        for param in optional
        if param.annotation in _PARAMETER_PARSERS
    }
    raw_values = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := raw_values.keys() - parsers.keys():
        raise SystemExit(
            f"{job.__name__} takes {sorted(parsers)}, not {sorted(unknown)}"
        )
    return {name: parsers[name](value) for name, value in raw_values.items()}


def _run(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a job on a folder of input tables, and print or save its result."""
    job = catalog.discover_jobs()[args.job]
    result = job(spark, args.data_dir, **_parse_job_parameters(job, args.set))
    return result if args.output is None else result.write.parquet(args.output)


# Shared argument definitions, which subcommands reference by name.
_ARGUMENTS = {
    "data_dir": {
        "help": "the folder of input tables; for stored records, also an archive"
    },
    "topic": {
        "type": topic_at,
        "help": "kafka://SERVERS[/NAME], or a folder standing for a topic",
    },
    "folder": {"help": "where the output and its checkpoint are kept"},
    "results": {"help": "the folder for the seven results"},
    "archive": {"help": "the folder for the archive"},
    "input": {"help": "a file, a folder or a glob pattern"},
    "endpoints": {"type": _endpoint, "nargs": "+", "metavar": "URL=TYPE"},
    "words": {"nargs": "+", "help": "what to look for"},
    "--topic": {
        "type": topic_at,
        "help": "the topic to use instead of a folder in the output",
    },
    "--job": {
        "choices": catalog.STREAM_JOBS,
        "default": feed.ARCHIVE_QUERY,
        "metavar": "JOB",
    },
    "--keep-batches": {
        "type": int,
        "default": 0,
        "help": "leave the newest to running streams",
    },
    "--wall-clock": {
        "action": "store_true",
        "help": "stamp the real send time, not the due time",
    },
    "--format": {
        "default": "text",
        "help": "text, or a format with a column named line",
    },
    "--day": {"type": date.fromisoformat, "help": "one UTC day, as YYYY-MM-DD"},
    "--batch-size": {
        "type": int,
        "default": producer.BATCH_SIZE,
        "help": "messages per cycle",
    },
    "--fallback-threshold": {
        "type": int,
        "default": producer.FALLBACK_THRESHOLD,
        "help": "add the CSV files below this many API records",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "decides which records a batch draws",
    },
    "--trigger": {"help": "an interval such as '30 seconds'"},
    "--once": {
        "dest": "trigger",
        "action": "store_const",
        "const": runner.AVAILABLE_NOW,
        "help": "stop when the present input is used up",
    },
    "--late-limit": {
        "help": "bound the state by dropping records later than, say, '6 hours'"
    },
    "--latest-first": {"action": "store_true", "help": "show the newest windows first"},
    "--parse-once": {
        "action": "store_true",
        "help": "let all analyses follow the archive",
    },
    "--dataset": {
        "action": "append",
        "default": [],
        "help": "the url of a fallback CSV file",
    },
    "--producers": {
        "type": int,
        "default": 1,
        "help": "how many cycles share the endpoints",
    },
    "--send-time": {
        "type": float,
        "help": "epoch seconds to stamp instead of the wall clock",
    },
    "--file-mb": {
        "type": int,
        "default": DEFAULT_FILE_BYTES // _MEGABYTE,
        "help": "target size",
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "a parameter of the job, as NAME=VALUE",
    },
    "--output": {"help": "a new folder for the whole result, as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlens", description="Web feed jobs on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[*]; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the jobs that 'run' takes.")

    def add_command(
        name: str, command: Command, *arguments: str, jobs: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help=f"one of {', '.join(jobs)}"
            )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=SHOWN_ROWS, help="how many rows to print"
        )

    batch_args = ("--batch-size", "--fallback-threshold", "--seed")
    trigger_args = ("--trigger", "--once")
    topic_jobs = list(catalog.TOPIC_JOBS)
    stream_jobs = list(catalog.STREAM_JOBS)
    add_command("register", _register, "data_dir", "endpoints")
    add_command(
        "poll",
        _poll,
        "data_dir",
        "--dataset",
        "--producers",
        "--fallback-threshold",
        *trigger_args,
    )
    add_command(
        "produce",
        _produce,
        "data_dir",
        "topic",
        "folder",
        *batch_args,
        "--wall-clock",
        *trigger_args,
    )
    tuning_args = ("--late-limit", "--latest-first", "--parse-once")
    add_command(
        "process", _process, "topic", "results", "archive", *trigger_args, *tuning_args
    )
    add_command("daily", _daily, "data_dir", "folder", "--day", "--topic", *batch_args)
    add_command("word-count", _word_count, "input", "folder", "--format")
    add_command("ingest", _ingest, "data_dir", "folder", *trigger_args)
    add_command(
        "follow",
        _follow,
        "topic",
        "folder",
        *trigger_args,
        "--late-limit",
        jobs=topic_jobs,
    )
    add_command("show", _show, "folder", jobs=stream_jobs)
    add_command("superseded", _superseded, "folder", jobs=stream_jobs)
    add_command("dropped", _dropped, "folder")
    add_command("replay", _replay, "data_dir", "topic", "--send-time")
    add_command("compact", _compact, "folder", "--job", "--file-mb", "--keep-batches")
    add_command("backfill", _backfill, "data_dir", "folder", "--day")
    add_command("index", _index, "data_dir", "folder")
    add_command("search", _search, "folder", "words")
    add_command(
        "run", _run, "data_dir", "--set", "--output", jobs=list(catalog.discover_jobs())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.name == "list":
        summaries = {
            name: job.__doc__.splitlines()[0]
            for name, job in catalog.discover_jobs().items()
        }
        print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    try:
        result = args.command(build_session(f"feedlens {args.name}", args.master), args)
    except daily.NotReadyError as error:
        print(f"not ready: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0
