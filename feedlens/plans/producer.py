"""Producer that publishes each polling cycle's landed responses as one batch of messages."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    map_from_entries,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from feedlens.functions.times import finite_or_null, utc_date
from feedlens.operators import datasets, replies, wire
from feedlens.operators.rows import broadcast_if_small, sample_per_group
from feedlens.schemas import DATASET, WIRE_FIELDS
from feedlens.session import text_codec
from feedlens.sources import folders
from feedlens.sources.tables import Landing, read_records
from feedlens.sources.topics import FolderTopic, Topic, header, headers_from

log = logging.getLogger(__name__)

# Maximum records sent per cycle, and the API record count below which the CSV fallback applies.
BATCH_SIZE = 50
FALLBACK_THRESHOLD = 10

# Fixed send time for deterministic replays: 14 March 2025, 00:00 UTC.
REPLAY_SEND_TIME = 1_741_910_400

# Cycles whose IDs differ only in this many low bits form a run, sampled and sent by one task.
_RUN_BITS = 6

# Above this count, a cycle's API or CSV records are pre-sampled before repartitioning by run.
_CROWDED_POOL = 1000

REPORT_SCHEMA = (
    "cycle_id BIGINT, producer_id BIGINT, run_date DATE, api_records BIGINT, fell_back BOOLEAN, "
    "pool_size BIGINT, sent_messages BIGINT"
)


@dataclass(frozen=True)
class BatchRules:
    """Batch sampling settings. ``wall_clock`` uses the current time instead of the scheduled one."""

    batch_size: int = BATCH_SIZE
    fallback_threshold: int = FALLBACK_THRESHOLD
    seed: int = 0
    wall_clock: bool = False


DEFAULT_BATCH_CONFIG = BatchRules()


def _candidate_counts(
    landing: Landing, response_counts: DataFrame | None = None
) -> DataFrame:
    """Return ``cycle_id``, ``source`` and the ``records`` count of each response and download."""
    if response_counts is None:
        response_counts = replies.record_counts(
            landing.responses, landing.endpoints, landing.lookups
        )
    file_counts = datasets.count_records(landing.files).withColumn(
        "source", lit(DATASET)
    )
    columns = ("cycle_id", "source", "records")
    return response_counts.select(*columns).union(file_counts.select(*columns))


def _with_pool_sizes(
    cycles: DataFrame, candidate_counts: DataFrame, fallback_threshold: int
) -> DataFrame:
    """Return the known cycles with their pool sizes, computed in a single aggregation."""
    is_csv = col("source") == DATASET
    record_count = col("records")
    api_count, csv_count = (
        zeroifnull(F.sum(when(condition, record_count)))
        for condition in (~is_csv, is_csv)
    )
    needs_fallback = api_count < fallback_threshold
    return (
        candidate_counts.unionByName(cycles, allowMissingColumns=True)
        .groupBy("cycle_id")
        .agg(
            F.max("producer_id").alias("producer_id"),
            F.max("send_time").alias("send_time"),
            utc_date(F.max("started_at")).alias("run_date"),
            api_count.alias("api_records"),
            needs_fallback.alias("fell_back"),
            when(needs_fallback, api_count + csv_count)
            .otherwise(api_count)
            .alias("pool_size"),
        )
        .filter(col("run_date").isNotNull())
    )


def _is_pool_oversized(is_fallback: bool) -> Column:
    """Check whether a cycle's CSV (if ``is_fallback``) or API records need pre-sampling."""
    api_count = col("api_records")
    return (col("pool_size") - api_count if is_fallback else api_count) > _CROWDED_POOL


def _filter_to_known_cycles(responses: DataFrame, landing: Landing) -> DataFrame:
    """Keep responses whose cycle has landed, joining against the smaller set of orphan IDs."""
    polled_ids = landing.responses.select("cycle_id").distinct()
    orphan_ids = polled_ids.join(landing.cycles, "cycle_id", "left_anti").toDF(
        "stray_id"
    )
    # Spark would push an anti join below the parsing step, where it could shuffle full payloads.
    joined = responses.join(
        broadcast_if_small(folders.reliable_checkpoint(orphan_ids)),
        expr("cycle_id = stray_id"),
        "left",
    )
    return joined.filter("cycle_id IS NOT NULL AND stray_id IS NULL").drop("stray_id")


@dataclass(frozen=True)
class Pools:
    """Candidate records from which each polling cycle's batch is sampled.

    ``cycles`` holds ``api_records``, ``pool_size`` and the ``fell_back`` flag for each cycle.
    ``answers`` holds the parsed API responses, and ``files`` the landed CSV downloads.
    """

    cycles: DataFrame
    answers: DataFrame
    files: DataFrame

    @classmethod
    def gather(
        cls, landing: Landing, folder: str, fallback_threshold: int = FALLBACK_THRESHOLD
    ) -> "Pools":
        """Build each cycle's pool from API records, adding CSV records if below the threshold.

        Payloads are parsed once and materialized in ``folder``, so counting scans no text columns.
        CSV files are parsed into records only for cycles that use the fallback.
        """
        parsed = replies.parse_api_responses(
            landing.responses, landing.endpoints, landing.lookups
        )
        record_count = array_size("items").alias("records")
        with_counts = parsed.select(
            "cycle_id", "fetch_id", "source", record_count, "items"
        )
        matched = _filter_to_known_cycles(with_counts, landing)
        responses = folders.stored(
            matched, f"{folder}/replies", text_codec(matched.sparkSession)
        )
        cycles = _with_pool_sizes(
            landing.cycles, _candidate_counts(landing, responses), fallback_threshold
        )
        return cls(folders.reliable_checkpoint(cycles), responses, landing.files)

    @cached_property
    def _counts(self) -> Row:
        """Total and oversized cycle counts used to plan sampling, computed in one pass."""
        return self.cycles.agg(
            count("*").alias("cycles"),
            count_if(_is_pool_oversized(is_fallback=False)).alias("crowded_by_apis"),
            count_if(_is_pool_oversized(is_fallback=True)).alias("crowded_by_files"),
        ).first()

    @cached_property
    def cycles_to_join(self) -> DataFrame:
        """The cycles, broadcast if small enough to avoid shuffling the other side of a join."""
        return broadcast_if_small(self.cycles, self._counts.cycles)

    def records(self) -> DataFrame:
        """Return one row per record in each cycle's pool, with an ``is_fallback`` flag.

        The flag is a literal in each branch of the union, so filtering on it prunes the other.
        """
        files = self.files.join(
            self.cycles_to_join.filter("fell_back"), "cycle_id", "left_semi"
        )
        csv_records = datasets.parse_dataset_records(files).withColumnRenamed(
            "download_id", "fetch_id"
        )
        api_records = replies.explode_records(self.answers, "cycle_id")
        return api_records.withColumn("is_fallback", lit(False)).unionByName(
            csv_records.withColumn("is_fallback", lit(True)), allowMissingColumns=True
        )

    def draw(self, rules: BatchRules = DEFAULT_BATCH_CONFIG) -> DataFrame:
        """Sample each cycle's pool uniformly and encode the records with their send time.

        ``seq`` numbers the messages with API records before CSV records, then in fetch order.
        Adjacent cycles are co-located. They share time windows and vocabulary, which improves
        compression and map-side aggregation in the downstream analyses.
        """
        cycle_keys = ["run", "cycle_id"]
        sort_keys = ["is_fallback", "fetch_id", "position"]
        run_id = shiftright("cycle_id", _RUN_BITS)

        def sample_batches(records: DataFrame) -> DataFrame:
            return sample_per_group(
                records, cycle_keys, sort_keys, rules.batch_size, rules.seed
            ).drop("seq")

        pool_records = self.records().withColumn("run", run_id)

        def presample_oversized(oversized_count: int, is_fallback: bool) -> DataFrame:
            """Select API or CSV records, pre-sampling only if needed since it scans them twice."""
            records = pool_records.filter(col("is_fallback") == is_fallback)
            if not oversized_count:
                return records
            oversized_ids = self.cycles.filter(_is_pool_oversized(is_fallback)).select(
                "cycle_id"
            )
            oversized_ids = broadcast_if_small(oversized_ids, oversized_count)
            sampled = sample_batches(
                records.join(oversized_ids, "cycle_id", "left_semi")
            )
            return records.join(oversized_ids, "cycle_id", "left_anti").unionByName(
                sampled
            )

        api_records = presample_oversized(
            self._counts.crowded_by_apis, is_fallback=False
        )
        csv_records = presample_oversized(
            self._counts.crowded_by_files, is_fallback=True
        )
        candidates = api_records.unionByName(csv_records)
        seq = row_number().over(Window.partitionBy(*cycle_keys).orderBy(*sort_keys))
        batches = sample_batches(candidates.repartition("run")).withColumn("seq", seq)

        cycle_entry = struct("cycle_id", struct("send_time", "run_date", "pool_size"))
        cycles_by_id = map_from_entries(collect_list(cycle_entry)).alias("cycles")
        runs = self.cycles.groupBy(run_id.alias("run")).agg(cycles_by_id).hint("merge")
        joined = batches.join(runs, "run").withColumn(
            "own", col("cycles")[col("cycle_id")]
        )
        enriched = joined.select(*batches.columns, "own.*")
        send_time = None if rules.wall_clock else col("send_time")
        encoded = wire.encode(enriched, send_time, nest_datasets=True)
        headers = headers_from("run_date", "cycle_id", "seq", "pool_size")
        return encoded.select("value", headers, "run_date", "cycle_id", "seq")


def _build_report(cycle_stats: DataFrame, batch_size: int) -> DataFrame:
    sent_count = least("pool_size", lit(batch_size))
    return cycle_stats.drop("send_time").withColumn("sent_messages", sent_count)


def cycle_report(
    landing: Landing, rules: BatchRules = DEFAULT_BATCH_CONFIG
) -> DataFrame:
    """Return candidate and sent counts per cycle as ``REPORT_SCHEMA``, without storing text."""
    cycles = _with_pool_sizes(
        landing.cycles, _candidate_counts(landing), rules.fallback_threshold
    )
    return _build_report(cycles, rules.batch_size)


def report_totals() -> list[Column]:
    """Return the aggregate expressions that summarise a ``cycle_report``."""
    return [
        count("*").alias("cycles"),
        count_if("fell_back").alias("fallback_cycles"),
        count_if(col("pool_size") == 0).alias("empty_cycles"),
        zeroifnull(F.sum("sent_messages")).alias("sent_messages"),
    ]


def produce(
    landing: Landing,
    topic: Topic,
    rules: BatchRules = DEFAULT_BATCH_CONFIG,
    delivery_key: Column | None = None,
    already_sent: DataFrame | None = None,
) -> DataFrame:
    """Send every cycle's batch to the topic, log the totals and return the ``cycle_report``.

    ``delivery_key`` is an optional idempotency key for folder topics and may use ``run_date``.
    Messages whose ``cycle_id`` and ``seq`` are in ``already_sent`` are skipped.
    """
    with folders.scratch_folder(landing.cycles.sparkSession, "pools") as temp_dir:
        pools = Pools.gather(landing, temp_dir, rules.fallback_threshold)
        messages = pools.draw(rules)
        if already_sent is not None and not already_sent.isEmpty():
            messages = messages.join(already_sent, ["cycle_id", "seq"], "left_anti")
        topic.send(messages, delivery_key)
    report = _build_report(pools.cycles, rules.batch_size)
    log.info(
        "%d cycles, of which %d fell back and %d sent nothing; %d messages sent",
        *report.agg(*report_totals()).first(),
    )
    return report


def sent_messages(messages: DataFrame) -> DataFrame:
    """Decode messages sent by ``produce`` into their batch headers and wire fields."""
    return wire.decode(messages).select(
        header("cycle_id", "BIGINT"),
        header("seq", "INT"),
        header("pool_size", "BIGINT"),
        *WIRE_FIELDS,
    )


def sampling_loss(
    landing: Landing, rules: BatchRules = DEFAULT_BATCH_CONFIG
) -> DataFrame:
    """Compute candidate counts and expected sent counts per UTC day and source.

    Sampling scales down every count downstream of the topic by the factor ``sent_share``.
    """
    candidate_counts = (
        _candidate_counts(landing)
        .groupBy("cycle_id", "source")
        .agg(F.sum("records").alias("count"))
    )
    # Each window partition holds only one row per source.
    cycle_window = Window.partitionBy("cycle_id")
    is_csv = col("source") == DATASET
    api_count = zeroifnull(F.sum(when(~is_csv, col("count"))).over(cycle_window))
    is_pooled = (col("count") > 0) & (~is_csv | (api_count < rules.fallback_threshold))
    pool_counts = candidate_counts.withColumn("is_pooled", is_pooled).filter(
        "is_pooled"
    )
    sampling_rate = least(rules.batch_size / F.sum("count").over(cycle_window), lit(1))
    with_rates = pool_counts.withColumn("chance", sampling_rate)
    expected_sent = F.sum(col("count") * col("chance"))
    return (
        with_rates.join(landing.cycles, "cycle_id")
        .groupBy(utc_date("started_at").alias("run_date"), "source")
        .agg(
            F.sum("count").alias("gathered"),
            count_if(col("chance") < 1).alias("sampled_cycles"),
            expected_sent.alias("expected_sent"),
            (expected_sent / F.sum("count")).alias("sent_share"),
        )
    )


def replay(records: DataFrame, topic: Topic, send_time: float | None = None) -> None:
    """Replay stored records as standard JSON, stamped with ``send_time`` or the current time."""
    sanitized = records.withColumn("timestamp", finite_or_null(col("timestamp")))
    messages = wire.encode(sanitized, None if send_time is None else lit(send_time))
    topic.send(messages.select("value", headers_from("record_id")))


def ingest_with_fallback(
    spark: SparkSession, data_dir: str, fallback_threshold: int = FALLBACK_THRESHOLD
) -> DataFrame:
    """Ingest each cycle's API records, adding its CSV records if below ``fallback_threshold``."""
    work_dir = folders.work_folder(spark, "pools")
    pools = Pools.gather(Landing.read(spark, data_dir), work_dir, fallback_threshold)
    return pools.records().drop("is_fallback")


def produce_feed_batches(
    spark: SparkSession, data_dir: str, rules: BatchRules = DEFAULT_BATCH_CONFIG
) -> DataFrame:
    """Send one batch per cycle (up to 50 messages by default) to a folder topic; read it back."""
    topic = FolderTopic(folders.work_folder(spark, "topic"))
    produce(Landing.read(spark, data_dir), topic, rules)
    return sent_messages(topic.read(spark))


def polling_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts, fallback usage and sent message counts per polling cycle."""
    return cycle_report(Landing.read(spark, data_dir))


def sampling_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected share of records sent under the batch size limit, per day and source."""
    return sampling_loss(Landing.read(spark, data_dir))


def replay_records_to_topic(
    spark: SparkSession, data_dir: str, send_time: float = REPLAY_SEND_TIME
) -> DataFrame:
    """Replay all stored records to a folder topic and read the messages back."""
    topic = FolderTopic(folders.work_folder(spark, "topic"))
    replay(read_records(spark, data_dir), topic, send_time)
    messages = wire.decode(topic.read(spark))
    return messages.select(header("record_id", "BIGINT"), "value", *WIRE_FIELDS)
