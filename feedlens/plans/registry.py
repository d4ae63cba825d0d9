"""Registry of API endpoints, defining which URLs to poll and how to parse their responses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from feedlens.schemas import API_SOURCES, TABLE_SCHEMAS
from feedlens.sources import folders
from feedlens.sources.tables import read_table, table_path

_REGISTRY_TABLE = "feed_endpoints"


def register(
    spark: SparkSession, data_dir: str, endpoints: DataFrame | Iterable[tuple[str, str]]
) -> DataFrame:
    """Upsert ``(url, source_type)`` pairs into the registry in ``data_dir`` and return it.

    Values are stored as given, including unknown types. Existing URLs are updated and all other
    entries are preserved. Raises ``ValueError`` before writing if a pair contains a null or a URL
    has conflicting types.
    """
    if not isinstance(endpoints, DataFrame):
        endpoints = spark.createDataFrame(
            list(endpoints), TABLE_SCHEMAS[_REGISTRY_TABLE]
        )
    entries = endpoints.select("url", "source_type").distinct()
    is_valid = (count("*") == 1) & (count("source_type") == 1) & col("url").isNotNull()
    if (
        invalid_rows := entries.groupBy("url")
        .agg(is_valid.alias("clear"))
        .filter("NOT clear")
        .take(5)
    ):
        raise ValueError(
            f"each url needs exactly one type: {[row.url for row in invalid_rows]}"
        )

    if folders.exists(spark, table_path(data_dir, _REGISTRY_TABLE)):
        unchanged = read_table(spark, data_dir, _REGISTRY_TABLE).join(
            entries, "url", "left_anti"
        )
        entries = entries.unionByName(unchanged)
    staging_dir = folders.staging_folder(data_dir)
    entries.hint("rebalance").write.parquet(staging_dir)
    folders.replace(spark, staging_dir, data_dir, f"{_REGISTRY_TABLE}.parquet")
    return read_table(spark, data_dir, _REGISTRY_TABLE)


def registry_usage(
    endpoints: DataFrame, responses: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Return the request count, latest producer and ``state`` per registered or requested URL.

    The state is the first match among unregistered, unknown_type, idle and active.
    """
    requests = responses.select("fetch_id", "cycle_id", "url").distinct()
    sort_key = when(col("started_at").isNotNull(), struct("started_at", "cycle_id"))
    usage = (
        requests.join(cycles, "cycle_id", "left")
        .groupBy("url")
        .agg(
            count("*").alias("requests"),
            max_by("producer_id", sort_key).alias("producer_id"),
        )
    )
    state = (
        when(col("source_type").isNull(), "unregistered")
        .when(~col("source_type").isin(*API_SOURCES), "unknown_type")
        .when(col("requests") == 0, "idle")
        .otherwise("active")
    )
    return (
        endpoints.join(usage, "url", "full")
        .fillna(0, "requests")
        .withColumn("state", state)
    )


def register_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all endpoints in a new registry and reconcile it with the polled URLs."""
    endpoints = read_table(spark, data_dir, _REGISTRY_TABLE)
    return registry_usage(
        register(spark, folders.work_folder(spark, "registry"), endpoints),
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "poll_cycles"),
    )
