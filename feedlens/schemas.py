"""Source identifiers and schemas for records, messages and input tables."""

NEWS = "news_api"
REDDIT = "reddit"
WIKIPEDIA = "wikipedia"
HACKERNEWS = "hackernews"
DATASET = "public_dataset"

API_SOURCES = (NEWS, REDDIT, WIKIPEDIA, HACKERNEWS)
KNOWN_SOURCES = (*API_SOURCES, DATASET)

# JSON payload sent by producers. Both timestamps (fetch time and send time) are epoch seconds.
WIRE_TYPES = {
    "source": "STRING",
    "title": "STRING",
    "content": "STRING",
    "timestamp": "DOUBLE",
    "producer_timestamp": "DOUBLE",
    "dataset_url": "STRING",
}
WIRE_FIELDS = tuple(WIRE_TYPES)
WIRE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in WIRE_TYPES.items())

ENRICHED_SCHEMA = f"{WIRE_SCHEMA}, processing_timestamp BIGINT, latency_seconds DOUBLE, event_time TIMESTAMP"

TABLE_SCHEMAS = {
    "feed_messages": "message_id BIGINT, topic_partition INT, arrived_at TIMESTAMP, value STRING",
    "feed_records": f"record_id BIGINT, {WIRE_SCHEMA}, processing_timestamp BIGINT",
    "poll_cycles": "cycle_id BIGINT, producer_id BIGINT, started_at TIMESTAMP, send_time DOUBLE",
    "feed_endpoints": "url STRING, source_type STRING",
    "api_responses": (
        "fetch_id BIGINT, cycle_id BIGINT, url STRING, fetch_time DOUBLE, status INT, "
        "payload STRING"
    ),
    "story_items": (
        "lookup_id BIGINT, fetch_id BIGINT, item_id BIGINT, fetch_time DOUBLE, status INT, "
        "body STRING"
    ),
    "dataset_files": (
        "download_id BIGINT, cycle_id BIGINT, url STRING, fetch_time DOUBLE, status INT, "
        "body STRING"
    ),
    "text_lines": "line_id BIGINT, file_name STRING, line STRING",
    "stop_words": "word STRING, list_name STRING",
}
