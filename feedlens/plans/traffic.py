"""Traffic reports on late-arriving messages and volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    median,
    struct,
    when,
)

from feedlens.functions.times import HOUR, MINUTE, floor_time, seconds_between, utc_hour
from feedlens.operators import wire
from feedlens.operators.sequences import with_running_max
from feedlens.schemas import KNOWN_SOURCES
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records, read_table

# The watermark delays to compare, in minutes.
CANDIDATE_DELAYS = (1, 5, 10, 30, 60, 360)


def count_late_messages(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count messages per source that lag the maximum event time by more than each delay.

    The maximum event time is a running maximum over the whole topic in arrival order. It is
    computed in parallel range buckets, on a narrow four-column projection that is parsed once.
    """
    order_by = ["arrived_at", "message_id"]
    arrivals = wire.with_valid_event_time(wire.decode(messages)).select(
        *order_by, "source", "event_time"
    )
    with_max_time = with_running_max(
        reliable_checkpoint(arrivals), [], order_by, col("event_time"), "newest"
    )
    lag = seconds_between("event_time", "newest")
    late_counts = (
        struct(lit(delay).alias("delay"), count_if(lag > delay * MINUTE).alias("late"))
        for delay in delays
    )
    source_counts = with_max_time.groupBy("source").agg(
        count("*").alias("messages"), array(*late_counts).alias("tallies")
    )
    return source_counts.select("*", inline("tallies")).select(
        "source",
        col("delay").alias("delay_minutes"),
        "messages",
        col("late").alias("late_messages"),
        (col("late") / col("messages")).alias("late_share"),
    )


def hourly_volume(
    records: DataFrame, sources: Sequence[str] = KNOWN_SOURCES
) -> DataFrame:
    """Count records per source for every hour with feed activity, including zero counts."""
    counts = array(*(count_if(col("source") == source) for source in sources))
    by_hour = wire.with_valid_event_time(records).groupBy(
        floor_time("event_time", HOUR).alias("hour_start")
    )
    hourly_counts = by_hour.agg(
        map_from_arrays(lit(list(sources)), counts).alias("counts")
    )
    exploded = hourly_counts.select(
        "hour_start", explode("counts").alias("source", "records")
    )
    return exploded.select("source", "hour_start", "records")


def classify_hourly_volume(
    records: DataFrame, factor: float = 2, margin: float = 5
) -> DataFrame:
    """Classify hourly volume as spike, drop or normal against the source's hour-of-day median."""
    # Each window partition holds one row per day.
    hour_of_day_window = Window.partitionBy("source", utc_hour("hour_start"))
    actual = col("records")
    baseline = col("usual")
    classification = (
        when(actual > factor * baseline + margin, "spike")
        .when(baseline > factor * actual + margin, "drop")
        .otherwise("normal")
    )
    with_baseline = hourly_volume(records).withColumn(
        "usual", median(actual).over(hour_of_day_window)
    )
    return with_baseline.withColumn("verdict", classification)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages per source would be late under each candidate watermark delay."""
    return count_late_messages(read_table(spark, data_dir, "feed_messages"))


def source_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a source's volume is far above or below its baseline."""
    return classify_hourly_volume(read_records(spark, data_dir))
