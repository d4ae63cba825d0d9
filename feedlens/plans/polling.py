"""Polling reports built from the landed API requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    median,
    size,
    struct,
    when,
    zeroifnull,
)

from feedlens.functions.times import MINUTE, seconds_between, utc_date
from feedlens.operators import replies
from feedlens.operators.sequences import collapse_runs, with_previous
from feedlens.schemas import WIKIPEDIA
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_table

POLL_INTERVAL = MINUTE

_REQUEST_ORDER = ("fetch_time", "fetch_id")


def detect_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed requests per URL, with its recovery time."""
    requests = responses.select(
        "fetch_id",
        "url",
        "fetch_time",
        replies.request_failed().alias("failed"),
        col("status").isNull().cast("long").alias("no_replies"),
    ).distinct()
    runs = collapse_runs(
        requests, ["url"], _REQUEST_ORDER, "failed", sums=["no_replies"]
    )
    return runs.filter("failed").select(
        "url",
        col("first.fetch_id").alias("first_fetch_id"),
        col("length").alias("failures"),
        "no_replies",
        col("first.fetch_time").alias("failed_from"),
        col("last.fetch_time").alias("failed_until"),
        col("next.fetch_time").alias("recovered_at"),
    )


def polling_cadence_stats(
    cycles: DataFrame, responses: DataFrame, interval: int = POLL_INTERVAL
) -> DataFrame:
    """Aggregate gaps between cycles, stalls and failed requests per producer and UTC day.

    A stall is a gap longer than twice the polling ``interval``. The exact median is safe here: a
    day's gaps sum to under 86,400 seconds, so there are fewer than 420,000 distinct values.
    """
    failed = replies.request_failed().alias("failed")
    requests = responses.select("fetch_id", "cycle_id", failed).distinct()
    request_counts = requests.groupBy("cycle_id").agg(
        count("*").alias("requests"), count_if("failed").alias("failed_requests")
    )
    cycle_stats = cycles.join(request_counts, "cycle_id", "left").withColumn(
        "run_date", utc_date("started_at")
    )
    group_keys = ["producer_id", "run_date"]
    lagged = with_previous(
        cycle_stats, group_keys, ["started_at", "cycle_id"], ["started_at"]
    )
    gap = seconds_between("previous.started_at", "started_at")
    return lagged.groupBy(*group_keys).agg(
        count("*").alias("cycles"),
        median(gap).alias("median_gap"),
        F.max(gap).alias("max_gap"),
        count_if(gap > 2 * interval).alias("stalls"),
        zeroifnull(F.sum("requests")).alias("requests"),
        zeroifnull(F.sum("failed_requests")).alias("failed_requests"),
    )


def measure_freshness(parsed_responses: DataFrame) -> DataFrame:
    """Count each endpoint's distinct titles that are new since its previous non-empty poll."""
    titles = array_distinct(array_compact("items.title")).alias("titles")
    polls = parsed_responses.select("url", "source", *_REQUEST_ORDER, titles).filter(
        size("titles") > 0
    )
    lagged = with_previous(
        reliable_checkpoint(polls), ["url"], _REQUEST_ORDER, ["titles"]
    )
    poll_diffs = lagged.filter(col("previous").isNotNull()).withColumn(
        "new", size(array_except("titles", "previous.titles"))
    )
    totals = poll_diffs.groupBy("url", "source").agg(
        count("*").alias("compared_polls"),
        F.sum(size("titles")).alias("titles"),
        F.sum("new").alias("new_titles"),
        count_if(col("new") == 0).alias("stale_polls"),
    )
    return totals.withColumn("fresh_share", col("new_titles") / col("titles"))


def measure_tenure(front_pages: DataFrame) -> DataFrame:
    """Aggregate front-page appearances, ranks and first/last/peak times per list and story."""
    appearances = front_pages.select(
        "*", explode(array_distinct("ids")).alias("item_id")
    )
    ranked = appearances.withColumn(
        "rank", array_position("ids", col("item_id")).cast("int")
    )
    peak = F.min(struct("rank", "fetch_time"))
    return ranked.groupBy("url", "item_id").agg(
        count("*").alias("polls"),
        peak["rank"].alias("best_rank"),
        avg("rank").alias("avg_rank"),
        F.min("fetch_time").alias("first_time"),
        F.max("fetch_time").alias("last_time"),
        peak["fetch_time"].alias("peak_time"),
    )


def page_activity(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Count edits and editors per changed Wikipedia page.

    Successive polls overlap and changes have no ID, so edits are deduplicated by title, user and
    comment. All three aggregations pre-aggregate heavily edited pages before the shuffle.
    """
    entries = replies.LISTING_LAYOUTS[WIKIPEDIA].entries()
    successful = replies.successful_responses(responses, endpoints, [WIKIPEDIA])
    change = col("change")
    changes = successful.select("fetch_time", explode(entries).alias("change")).select(
        change["title"].alias("title"),
        change["user"].alias("user"),
        replies.text_or_empty(change, "comment").alias("comment"),
        col("fetch_time").alias("first_time"),
        col("fetch_time").alias("last_time"),
    )
    time_bounds = (
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    edits = (
        changes.filter(col("title").isNotNull())
        .groupBy("title", "user", "comment")
        .agg(*time_bounds)
    )
    edits_per_user = edits.groupBy("title", "user").agg(
        count("*").alias("edits"), *time_bounds
    )
    editor_sort_key = when(col("user").isNotNull(), struct(-col("edits"), "user"))
    return edits_per_user.groupBy("title").agg(
        F.sum("edits").alias("edits"),
        count("user").alias("editors"),
        F.min(editor_sort_key)["user"].alias("top_editor"),
        *time_bounds,
    )


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's outages and recovery times."""
    return detect_outages(read_table(spark, data_dir, "api_responses"))


def producer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling cadence and failed request counts per producer and day."""
    return polling_cadence_stats(
        read_table(spark, data_dir, "poll_cycles"),
        read_table(spark, data_dir, "api_responses"),
    )


def poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of new titles per endpoint to help tune the polling interval."""
    return measure_freshness(
        replies.parse_api_responses(
            read_table(spark, data_dir, "api_responses"),
            read_table(spark, data_dir, "feed_endpoints"),
            read_table(spark, data_dir, "story_items"),
        )
    )


def front_page_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each story's tenure and rank in the top 20 of the ranked lists."""
    responses = read_table(spark, data_dir, "api_responses")
    return measure_tenure(
        replies.parse_front_pages(
            responses, read_table(spark, data_dir, "feed_endpoints")
        )
    )


def wikipedia_page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and editors per page from raw responses, since records omit the user field."""
    return page_activity(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "feed_endpoints"),
    )
