"""Parse landed API responses into feed records.

Three endpoint types return a listing that contains the items inline. The fourth returns a ranked
list of ids, whose items are looked up individually and land in a separate table. Both are
normalized to *parsed responses*: one row per request, with its records in the array ``items``. A
single invalid item invalidates the whole response, which makes ``items`` null.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    inline,
    isnotnull,
    lit,
    ltrim,
    map_contains_key,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
    zip_with,
)

from feedlens.functions import json_text
from feedlens.functions.json_text import STRING_MAP_TYPE, VARIANT_MAP_TYPE, bind
from feedlens.functions.reuse import built_once
from feedlens.functions.text import ASCII_WHITE_SPACE
from feedlens.operators.rows import (
    is_broadcastable,
    with_columns_evaluated_once,
    deduplicate_by,
)
from feedlens.schemas import API_SOURCES, HACKERNEWS, NEWS, REDDIT, WIKIPEDIA
from feedlens.sources.folders import reliable_checkpoint

# Number of ids to look up from the top of a ranked story list.
FRONT_PAGE_SIZE = 20

# The outcomes of ``join_story_lookups`` that invalidate an entire story list.
INVALIDATING_OUTCOMES = ("bad_list", "no_reply", "bad_body")

REQUEST_COLUMNS = ("fetch_id", "cycle_id", "url", "source", "fetch_time")
RECORD_COLUMNS = ("fetch_id", "position", "source", "title", "content", "timestamp")


@dataclass(frozen=True)
class ListingLayout:
    """The JSON path to an endpoint type's items, and the key that holds an item's content."""

    list_path: tuple[str, ...]
    content_key: str
    fields_path: tuple[str, ...] = ()
    content_required: bool = True

    def is_good(self, fields: Column) -> Column:
        """Check that an item has the required keys, even if their values are null. Never null."""
        is_valid = fields.isNotNull() & map_contains_key(fields, "title")
        if self.content_required:
            is_valid &= map_contains_key(fields, self.content_key)
        return is_valid

    def may_fit(self) -> Column:
        """Check by key search, without parsing, whether ``payload`` could match this layout."""
        payload = col("payload")
        # Any character of a key may be written as a Unicode escape.
        char_patterns = (
            rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in self.list_path[-1]
        )
        has_escapes = payload.contains(r"\u006") | payload.contains(r"\u007")
        has_escaped_key = has_escapes & payload.rlike("".join(char_patterns))
        return payload.contains(f'"{self.list_path[-1]}"') | has_escaped_key

    @built_once
    def entries(self) -> Column:
        """Parse each item's fields from ``payload``; null if malformed or any item is invalid."""
        variant_items = self._parse(VARIANT_MAP_TYPE)

        def validate(items: Column) -> Column:
            unescaped = coalesce(
                zip_with(items, variant_items, json_text.compact_fields), items
            )
            return (
                when(~forall(items, self.is_good), None)
                .when(exists(items, json_text.any_escaped_emoji), unescaped)
                .otherwise(items)
            )

        return bind(self._parse(STRING_MAP_TYPE), validate)

    @built_once
    def items(self) -> Column:
        """Return the records in ``payload``, or null if it is invalid."""
        return transform(
            self.entries(),
            lambda fields, index: item(fields, self.content_key).withField(
                "position", index + 1
            ),
        )

    def _parse(self, data_type: str) -> Column:
        for key in reversed(self.fields_path):
            data_type = f"STRUCT<`{key}`: {data_type}>"
        items = json_text.extract_value(
            col("payload"), self.list_path, f"ARRAY<{data_type}>"
        )
        return reduce(lambda values, key: values[key], self.fields_path, items)


# Payload layouts of the endpoints that return a listing.
LISTING_LAYOUTS = {
    NEWS: ListingLayout(("articles",), "description"),
    REDDIT: ListingLayout(("data", "children"), "selftext", fields_path=("data",)),
    WIKIPEDIA: ListingLayout(
        ("query", "recentchanges"), "comment", content_required=False
    ),
}


def dispatch_by_layout(
    build_expr: Callable[[ListingLayout], Column],
    sources: Sequence[str] = tuple(LISTING_LAYOUTS),
) -> Column:
    """Apply ``build_expr`` to the layout of the row's ``source``; null for any other source."""
    return coalesce(
        *(
            when(col("source") == source, build_expr(LISTING_LAYOUTS[source]))
            for source in sources
        )
    )


def text_or_empty(fields: Column, key: str) -> Column:
    """Return the value of a key, or an empty string if it is missing. A JSON null stays null."""
    return when(map_contains_key(fields, key), fields[key]).otherwise("")


def item(fields: Column, content_key: str) -> Column:
    """Build the ``title``, ``content`` and ``timestamp`` struct for an item of the response."""
    return struct(
        text_or_empty(fields, "title").alias("title"),
        text_or_empty(fields, content_key).alias("content"),
        col("fetch_time").alias("timestamp"),
    )


def request_failed() -> Column:
    """Check whether a request got no response or an HTTP error. Never null."""
    return col("status").isNull() | col("status").between(400, 599)


def successful_responses(
    responses: DataFrame, endpoints: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return successful responses from registered endpoints of the given types, with ``source``."""
    registry = endpoints.select("url", col("source_type").alias("source"))
    selected_endpoints = registry.filter(col("source").isin(*sources))
    return responses.filter(~request_failed()).join(selected_endpoints, "url")


def _deduplicated_listings(
    responses: DataFrame, endpoints: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return deduplicated ``successful_responses`` whose payload may hold a requested listing.

    Payloads of other types are filtered at the scan, regardless of registry size. Duplicates are
    detected from the ids alone, and only those responses are shuffled for deduplication. If their
    ids are too many to broadcast, all payloads are shuffled and then joined to their source types.
    """
    may_match_layout = reduce(
        operator.or_, (LISTING_LAYOUTS[source].may_fit() for source in sources)
    )
    payloads = responses.filter(
        col("fetch_id").isNotNull() & ~request_failed() & may_match_layout
    )
    id_counts = responses.groupBy("fetch_id").count()
    duplicate_ids = reliable_checkpoint(
        id_counts.filter(col("count") > 1).select("fetch_id")
    )
    if not is_broadcastable(duplicate_ids):
        source_types = successful_responses(responses, endpoints, sources).select(
            "fetch_id", "source"
        )
        source_types = deduplicate_by(source_types, "fetch_id").hint("merge")
        return deduplicate_by(payloads, "fetch_id").join(source_types, "fetch_id")
    unique = payloads.join(broadcast(duplicate_ids), "fetch_id", "left_anti")
    deduplicated = deduplicate_by(
        payloads.join(broadcast(duplicate_ids), "fetch_id", "left_semi"), "fetch_id"
    )
    registry = deduplicate_by(
        endpoints.filter(col("source_type").isin(*sources)), "url"
    )
    return successful_responses(unique.unionByName(deduplicated), registry, sources)


@built_once
def _parse_leading_ids(size: int) -> Column:
    """Return the first ``size`` ids in ``payload``, or null if it is not an array of integers."""
    is_array = ltrim("payload", lit(ASCII_WHITE_SPACE)).startswith("[")
    return bind(
        when(is_array, json_text.parse_document(col("payload"), "ARRAY<BIGINT>")),
        lambda ids: when(forall(ids, isnotnull), F.slice(ids, 1, size)),
    )


@built_once
def _parse_story() -> Column:
    """Parse the item from a lookup; null unless its status is 200 and its body is an object."""
    body_fields = when(
        col("status") == 200, json_text.extract_object_fields(col("body"))
    )
    return bind(
        body_fields, lambda fields: when(fields.isNotNull(), item(fields, "text"))
    )


def parse_front_pages(
    responses: DataFrame, endpoints: DataFrame, size: int = FRONT_PAGE_SIZE
) -> DataFrame:
    """Return one row per successful story list request, with its leading ``ids``.

    The ids are extracted in the scan stage, so no payload is shuffled.
    """
    story_lists = successful_responses(
        responses.withColumn("ids", _parse_leading_ids(size)), endpoints, [HACKERNEWS]
    )
    return deduplicate_by(story_lists.select(*REQUEST_COLUMNS, "ids"), "fetch_id")


def parse_listing_responses(
    responses: DataFrame,
    endpoints: DataFrame,
    sources: Sequence[str] = tuple(LISTING_LAYOUTS),
) -> DataFrame:
    """Parse the listing endpoint responses that may hold a list. Duplicates are parsed once."""
    requests = _deduplicated_listings(responses, endpoints, sources)
    parsed = with_columns_evaluated_once(
        requests, items=dispatch_by_layout(ListingLayout.items, sources)
    )
    return parsed.select(*REQUEST_COLUMNS, "items")


def join_story_lookups(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each id from ``parse_front_pages`` to its latest lookup's ``story`` and ``outcome``.

    The outcome is found, not_looked_up, refused (a status other than 200), no_reply or bad_body.
    A list without ids keeps one row, as empty_list or bad_list. Earlier attempts, and lookups of
    ids that are not on the page, are never parsed.
    """
    page_ids = pages.select(
        "fetch_id",
        struct(*REQUEST_COLUMNS).alias("request"),
        col("ids").isNull().alias("is_bad_list"),
        posexplode_outer("ids").alias("index", "item_id"),
    )
    latest_values = (
        max_by(name, "lookup_id").alias(name)
        for name in ("fetch_time", "status", "body")
    )
    latest_lookups = lookups.groupBy("fetch_id", "item_id").agg(*latest_values)
    # Repeated bodies compress so well that, without the hint, Spark could broadcast millions.
    joined = page_ids.join(
        latest_lookups.hint("merge"), ["fetch_id", "item_id"], "left"
    )
    outcome = (
        when(col("story").isNotNull(), "found")
        .when(col("is_bad_list"), "bad_list")
        .when(col("item_id").isNull(), "empty_list")
        .when(col("fetch_time").isNull(), "not_looked_up")
        .when(col("status").isNull(), "no_reply")
        .when(col("status") != 200, "refused")
        .otherwise("bad_body")
    )
    story = col("story").withField("position", col("index") + 1)
    return with_columns_evaluated_once(joined, story=_parse_story()).select(
        "request.*", "item_id", outcome.alias("outcome"), story.alias("story")
    )


def build_story_responses(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build parsed story list responses. An id with no story is skipped or invalidates its list."""
    is_valid = ~bool_or(col("outcome").isin(*INVALIDATING_OUTCOMES))
    request_aggs = (
        first(name).alias(name) for name in REQUEST_COLUMNS if name != "fetch_id"
    )
    # Each group holds one front page, so the collected list is bounded by the page size.
    items = when(is_valid, collect_list("story")).alias("items")
    return (
        join_story_lookups(pages, lookups).groupBy("fetch_id").agg(*request_aggs, items)
    )


def parse_api_responses(
    responses: DataFrame,
    endpoints: DataFrame,
    lookups: DataFrame,
    sources: Sequence[str] = API_SOURCES,
) -> DataFrame:
    """Parse the responses of all endpoints of the given types. Other types are ignored."""
    parsed_dfs = []
    if listing_sources := [source for source in sources if source in LISTING_LAYOUTS]:
        parsed_dfs.append(
            parse_listing_responses(responses, endpoints, listing_sources)
        )
    if HACKERNEWS in sources:
        parsed_dfs.append(
            build_story_responses(parse_front_pages(responses, endpoints), lookups)
        )
    return reduce(DataFrame.unionByName, parsed_dfs)


def record_counts(
    responses: DataFrame, endpoints: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count the ``records`` in each response, in the stage that scans the payloads."""
    counts_by_source = {
        source: when(layout.may_fit(), array_size(layout.entries()))
        for source, layout in LISTING_LAYOUTS.items()
    }
    with_source = successful_responses(
        responses.withColumns(counts_by_source), endpoints, tuple(LISTING_LAYOUTS)
    )
    record_count = coalesce(
        *(when(col("source") == source, col(source)) for source in LISTING_LAYOUTS)
    )
    stories = build_story_responses(parse_front_pages(responses, endpoints), lookups)
    request_columns = ("fetch_id", "cycle_id", "source")
    listing_counts = with_source.select(
        *request_columns, record_count.alias("records")
    ).distinct()
    return listing_counts.union(stories.select(*request_columns, array_size("items")))


def explode_records(
    parsed_responses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode parsed responses to one row per record, with ``passthrough_columns`` first."""
    records = parsed_responses.select(
        *passthrough_columns, "fetch_id", "source", inline("items")
    )
    return records.select(*passthrough_columns, *RECORD_COLUMNS)
