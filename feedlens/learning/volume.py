"""Forecast each source's hourly volume for a day from the preceding days, for capacity planning."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from feedlens.functions.times import DAY, HOUR, day_start_epoch, utc_hour
from feedlens.plans.traffic import hourly_volume
from feedlens.schemas import KNOWN_SOURCES
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records

log = logging.getLogger(__name__)

FORECAST_DAY = date(2025, 3, 9)
HISTORY_DAYS = 6


def _compute_hourly_stats(
    records: DataFrame, start: int, history_days: int
) -> DataFrame:
    """Compute the ``actual`` count and historical mean and variance per source and hour of day."""
    seconds = col("timestamp")
    period_df = records.filter(
        (seconds >= start - history_days * DAY) & (seconds < start + DAY)
    )
    zero_counts = records.sparkSession.range(24, numPartitions=1).select(
        explode(lit(list(KNOWN_SOURCES))).alias("source"),
        timestamp_seconds(start + col("id") * HOUR).alias("hour_start"),
        lit(0).alias("records"),
    )
    is_history = unix_seconds("hour_start") < start
    history_count = when(is_history, col("records")).otherwise(0).cast("double")
    mean = F.sum(history_count) / history_days
    return (
        hourly_volume(period_df)
        .unionByName(zero_counts)
        .groupBy("source", utc_hour("hour_start"))
        .agg(
            F.max("hour_start").alias("hour_start"),
            F.sum(when(~is_history, col("records"))).alias("actual"),
            mean.alias("baseline"),
            greatest(
                F.sum(history_count * history_count) / history_days - mean * mean,
                lit(0),
            ).alias("variance"),
        )
    )


def forecast_volume(
    records: DataFrame, day: date, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the actual count, baseline and forecast for each source and hour of ``day``.

    The baseline is the source's historical mean for that hour, which a single spike can skew. The
    forecast scales the pooled daily seasonality of all sources by the source's level, then adds
    the part of its own deviation that exceeds day-to-day noise (empirical Bayes shrinkage). After
    the initial aggregation, the computation runs on only 24 rows per source.
    """
    baseline = col("baseline")
    pooled_mean = col("shared")
    source_window = Window.partitionBy("source")
    hour_window = Window.partitionBy("hour_start")
    hourly_stats = _compute_hourly_stats(records, day_start_epoch(day), history_days)
    seasonality_df = hourly_stats.withColumn(
        "rhythm", F.sum(baseline).over(hour_window)
    )
    level = try_divide(
        F.sum(baseline).over(source_window), F.sum("rhythm").over(source_window)
    )
    pooled_df = seasonality_df.withColumn("shared", zeroifnull(level) * col("rhythm"))

    noise = F.sum("variance").over(source_window) / max(history_days - 1, 1)
    squared_deviation = F.sum(F.pow(baseline - pooled_mean, 2)).over(source_window)
    shrinkage = least(try_divide(noise, squared_deviation), lit(1))
    forecast = shrinkage * pooled_mean + (1 - shrinkage) * baseline
    return pooled_df.select(
        "source", "hour_start", "actual", "baseline", forecast.alias("forecast")
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error (MAE) of the forecast and of the baseline."""
    mae_columns = (
        avg(F.abs(col(name) - col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(*mae_columns)


def forecast_source_volume(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast one day's hourly volume per source from daily seasonality, and log the errors."""
    forecasts = reliable_checkpoint(forecast_volume(read_records(spark, data_dir), day))
    errors = compute_forecast_errors(forecasts).first()
    log.info("mean absolute error: forecast %.2f, baseline %.2f", *errors)
    return forecasts
