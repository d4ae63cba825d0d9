"""Audits of the data that ingestion and parsing drop silently, and the reasons for it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_contains_key,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from feedlens.functions import json_text
from feedlens.functions.json_text import STRING_MAP_TYPE, VARIANT_MAP_TYPE, bind
from feedlens.functions.reuse import built_once
from feedlens.operators import datasets, replies, wire
from feedlens.operators.replies import (
    LISTING_LAYOUTS,
    ListingLayout,
    dispatch_by_layout,
)
from feedlens.operators.rows import with_columns_evaluated_once, deduplicate_by
from feedlens.schemas import API_SOURCES, WIRE_FIELDS
from feedlens.sources import folders
from feedlens.sources.tables import read_table


@built_once
def _listing_record_count(listing: ListingLayout) -> Column:
    """Count a listing's records: 0 if a key on its path is missing, null if it is invalid."""
    payload = col("payload")
    path = listing.list_path
    missing_key_checks = (
        ~map_contains_key(
            json_text.extract_value(payload, path[:depth], STRING_MAP_TYPE), key
        )
        for depth, key in enumerate(path)
    )
    return coalesce(
        array_size(listing.entries()),
        *(when(is_missing, 0) for is_missing in missing_key_checks)
    )


def response_outcomes(
    responses: DataFrame, endpoints: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per request with its record count and outcome.

    The outcome is the first that applies of no_reply, http_error, unknown_type, bad_json, ok,
    empty (a valid response with no records) and voided (a schema mismatch or an invalid item).
    """
    payload = col("payload")
    source = col("source")
    records = col("records")
    with_source = responses.join(
        endpoints.withColumnRenamed("source_type", "source"), "url", "left"
    )
    with_counts = with_columns_evaluated_once(
        with_source,
        records=when(
            ~replies.request_failed(), dispatch_by_layout(_listing_record_count)
        ),
    )
    failure_reason = (
        when(col("status").isNull(), "no_reply")
        .when(replies.request_failed(), "http_error")
        .when(source.isNull() | ~source.isin(*API_SOURCES), "unknown_type")
        .when(records.isNull() & ~json_text.is_valid_json(payload), "bad_json")
    )
    requests = deduplicate_by(
        with_counts.select(
            "fetch_id", "source", "records", failure_reason.alias("problem")
        ),
        "fetch_id",
    )

    stories = replies.build_story_responses(
        replies.parse_front_pages(responses, endpoints), lookups
    )
    story_counts = stories.select("fetch_id", array_size("items").alias("stories"))
    record_count = coalesce("records", "stories")
    parse_outcome = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .otherwise("voided")
    )
    return requests.join(story_counts, "fetch_id", "left").select(
        "fetch_id",
        source.alias("source_type"),
        coalesce("problem", parse_outcome).alias("outcome"),
        zeroifnull(record_count).cast("long").alias("records"),
    )


def lookup_outcomes(
    responses: DataFrame, endpoints: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count ids and lists per story list URL and lookup outcome, with first and last fetch times.

    ``voids`` indicates whether the outcome invalidates the whole list or only skips one story.
    """
    story_lookups = replies.join_story_lookups(
        replies.parse_front_pages(responses, endpoints), lookups
    )
    return (
        story_lookups.filter(col("item_id").isNotNull())
        .groupBy("url", "outcome")
        .agg(
            col("outcome").isin(*replies.INVALIDATING_OUTCOMES).alias("voids"),
            count("*").alias("ids"),
            count_distinct("fetch_id").alias("lists"),
            F.min("fetch_time").alias("first_time"),
            F.max("fetch_time").alias("last_time"),
        )
    )


@built_once
def _validate_items(listing: ListingLayout) -> Column:
    """Parse and validate each list element individually, keeping the text of invalid ones."""
    payload = col("payload")
    item_texts = json_text.extract_value(payload, listing.list_path, "ARRAY<STRING>")

    def validate_item(variants: Column, text: Column, index: Column) -> Column:
        def build_result(fields: Column) -> Column:
            record = replies.item(fields, listing.content_key).withField(
                "position", index + 1
            )
            is_valid = listing.is_good(fields)
            invalid_text = when(~is_valid, coalesce(text, lit("null")))
            return struct(
                record.alias("record"),
                is_valid.alias("good"),
                invalid_text.alias("item"),
            )

        # A JSON string that contains a serialized object does not count as an object.
        object_text = when(~json_text.is_string(get(variants, index)), text)
        return bind(
            json_text.extract_object_fields(object_text, listing.fields_path),
            build_result,
        )

    return bind(
        json_text.extract_value(payload, listing.list_path, "ARRAY<VARIANT>"),
        lambda variants: transform(
            item_texts, lambda text, index: validate_item(variants, text, index)
        ),
    )


def recover_valid_items(
    responses: DataFrame, endpoints: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Return the valid items of listings rejected for an invalid item, and quarantine the rest.

    Only payloads that strict ingestion rejects take the slower, item-by-item parse.
    """

    def validate_if_rejected(listing: ListingLayout) -> Column:
        return when(listing.entries().isNull(), _validate_items(listing))

    listings = replies.successful_responses(responses, endpoints, list(LISTING_LAYOUTS))
    validated = with_columns_evaluated_once(
        listings, items=dispatch_by_layout(validate_if_rejected)
    ).select(
        "fetch_id",
        "source",
        "items",
        array_size(array_remove("items.good", True)).alias("bad_items"),
    )
    rejected = folders.reliable_checkpoint(
        deduplicate_by(validated.filter(col("bad_items") > 0), "fetch_id")
    )
    items = rejected.select("*", inline("items")).select("*", "record.*")

    invalid_items = items.filter(~col("good")).select(
        "fetch_id", "position", "source", "item"
    )
    invalid_items.write.parquet(quarantine_dir)
    return items.filter("good").select(*replies.RECORD_COLUMNS, "bad_items")


def audit_files(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Count each download's lines that pass or fail the field count check; quarantine failures.

    Files are validated in the scan stage. Only dropped lines and totals are shuffled.
    """
    header = split(datasets.header_line("text"), ",")
    field_count_diff = col("surplus_fields")
    downloads = datasets.successful_downloads(files).withColumn(
        "header_fields", size(header)
    )
    lines = datasets.explode_lines(
        downloads, "download_id", "header_fields"
    ).withColumn("surplus_fields", datasets.field_count("line") - col("header_fields"))
    malformed = lines.filter(field_count_diff != 0).select(
        "download_id", "position", "surplus_fields", "line"
    )
    quarantined = folders.stored(malformed.distinct(), quarantine_dir)
    malformed_counts = quarantined.groupBy("download_id").agg(
        count_if(field_count_diff < 0).alias("short_lines"),
        count_if(field_count_diff > 0).alias("long_lines"),
    )

    file_stats = downloads.select(
        "download_id",
        "url",
        "header_fields",
        (size(array_distinct(header)) < size(header)).alias("repeated_header"),
        datasets.count_separators("text", "\n").alias("lines"),
    )
    with_counts = (
        file_stats.distinct().join(malformed_counts, "download_id", "left").fillna(0)
    )
    valid_count = col("lines") - col("short_lines") - col("long_lines")
    return with_counts.withColumn("lines", valid_count).withColumnRenamed(
        "lines", "kept_lines"
    )


def field_usage(messages: DataFrame) -> DataFrame:
    """Count messages per source, top-level key and JSON type, with first and last arrival times."""
    text = wire.message_text()
    parsed = with_columns_evaluated_once(
        messages, fields=json_text.parse_leading_object(text, VARIANT_MAP_TYPE)
    )
    source_variant = col("fields")["source"]
    decoded_source = json_text.compact_text(
        json_text.parse(text, "source STRING")["source"], source_variant
    )
    with_source = parsed.select(
        "arrived_at",
        when(json_text.is_string(source_variant), source_variant.cast("string"))
        .otherwise(decoded_source)
        .alias("source"),
        "fields",
    )
    entries = with_source.select(
        "source", "arrived_at", explode("fields").alias("field", "value")
    )
    json_type = json_text.json_type(col("value")).alias("json_type")
    return entries.groupBy("source", "field", json_type).agg(
        col("field").isin(*WIRE_FIELDS).alias("declared"),
        count("*").alias("messages"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def audit_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table with the record count and outcome of every API request."""
    outcomes = response_outcomes(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "feed_endpoints"),
        read_table(spark, data_dir, "story_items"),
    )
    return folders.stored(outcomes, folders.work_folder(spark, "response-audit"))


def audit_story_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each story list why its front-page ids did or did not become records."""
    table_names = ("api_responses", "feed_endpoints", "story_items")
    return lookup_outcomes(*(read_table(spark, data_dir, name) for name in table_names))


def salvage_voided_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid items from responses that ingestion rejects; quarantine the invalid items."""
    return recover_valid_items(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "feed_endpoints"),
        folders.work_folder(spark, "bad-items"),
    )


def audit_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the lines of each CSV download that ingestion drops."""
    files = read_table(spark, data_dir, "dataset_files")
    return audit_files(files, folders.work_folder(spark, "dropped-lines"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed per source, whether or not the schema has them."""
    return field_usage(read_table(spark, data_dir, "feed_messages"))
