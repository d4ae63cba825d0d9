"""Look up batch jobs, their equivalent SQL and streaming jobs by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.stories import catalog_table
from feedlens.sources.archive import message_archive
from feedlens.sources.results import BatchTable
from feedlens.streaming import feed, hygiene, ingest, stories, words
from feedlens.streaming.analyses import FEED_ANALYSES, OTHER_SOURCES
from feedlens.streaming.runner import Output

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("feedlens.plans", "feedlens.streaming", "feedlens.learning")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to an output folder.

    ``table`` is the result table, or None if the job uses Spark's built-in file sink. ``memory``
    is an optional internal state table.
    """

    start: Callable[..., Output]
    table: Callable[[SparkSession, str], BatchTable] | None = None
    memory: Callable[[SparkSession, str], BatchTable] | None = None

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the job's current output from ``folder``. Works from any Spark application."""
        return (
            self.table(spark, folder).read()
            if self.table
            else spark.read.parquet(folder)
        )

    def tables(self, spark: SparkSession, folder: str) -> list[BatchTable]:
        """Return the tables in ``folder`` that accumulate small files with each micro-batch."""
        return [
            factory(spark, folder) for factory in (self.table, self.memory) if factory
        ]


# Jobs that consume the topic, keyed by streaming query name.
TOPIC_JOBS = {
    **{
        spec.name: StreamJob(spec.start, spec.table)
        for spec in (*FEED_ANALYSES, OTHER_SOURCES)
    },
    feed.ARCHIVE_QUERY: StreamJob(feed.start_archive, message_archive),
    "validation": StreamJob(hygiene.start_validation),
    "resend_filter": StreamJob(hygiene.start_resend_filter, hygiene.sends_table),
    "topic_health": StreamJob(hygiene.start_topic_health, hygiene.health_table),
    "story_catalog": StreamJob(stories.start_catalog, catalog_table),
    "story_sessions": StreamJob(stories.start_sessions, stories.sessions_table),
    "silences": StreamJob(
        stories.start_silence_alerts, stories.silences_table, stories.activity_table
    ),
    "story_pickups": StreamJob(
        stories.start_pickups, stories.pickups_table, stories.sightings_table
    ),
    "title_variety": StreamJob(stories.start_title_variety, stories.variety_table),
    "closed_windows": StreamJob(
        words.start_closed_windows, memory=words.arrivals_table
    ),
    "word_totals": StreamJob(words.start_word_totals, words.totals_table),
    "leaderboard": StreamJob(words.start_leaderboard, words.leaderboard_table),
}

# All streaming jobs: the topic consumers plus the jobs that read the landing tables.
STREAM_JOBS = {
    **TOPIC_JOBS,
    "ingest": StreamJob(ingest.start_ingest, ingest.records_table),
    "producer": StreamJob(ingest.start_producer, ingest.report_table),
}


def discover_jobs() -> dict[str, Job]:
    """Find all public functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                params = inspect.signature(func).parameters.values()
                required = [
                    param.name for param in params if param.default is param.empty
                ]
                is_local_public = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and required == ["spark", "data_dir"]:
                    jobs[name] = func
    return dict(sorted(jobs.items()))


def load_equivalent_sql(name: str) -> str | None:
    """Load a job's equivalent DuckDB query over the input tables, or None if it has none.

    A SQL file can include another as a subquery by referencing its name in double braces.
    """
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_equivalent_sql(match[1])})",
                sql,
            )
    return None
