"""Column profiling and change detection for the fallback datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    btrim,
    col,
    count_if,
    explode,
    forall,
    lit,
    map_keys,
    map_values,
    posexplode,
    sha2,
    size,
    try_divide,
    when,
)

from feedlens.functions import json_text
from feedlens.functions.text import ASCII_WHITE_SPACE
from feedlens.operators import datasets
from feedlens.operators.rows import join_lookup
from feedlens.operators.sequences import with_previous
from feedlens.schemas import DATASET
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records, read_table

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _validated_cells(fields: Column) -> Column:
    """Return the parsed object if its keys are unique and all values are strings, else null."""
    has_unique_keys = size(array_distinct(map_keys(fields))) == size(fields)
    return when(
        has_unique_keys & forall(map_values(fields), json_text.is_string), fields
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute total, empty and distinct counts and numeric statistics per dataset column."""
    cells = json_text.bind(
        json_text.parse_document(col("content"), json_text.VARIANT_MAP_TYPE),
        _validated_cells,
    )
    entries = records.filter(col("source") == DATASET).select(
        "dataset_url", explode(cells)
    )
    whitespace = lit(ASCII_WHITE_SPACE)
    value_counts = entries.groupBy(
        "dataset_url",
        btrim("key", whitespace).alias("column_name"),
        btrim(col("value").cast("string"), whitespace).alias("cell"),
    ).count()

    cell = col("cell")
    frequency = col("count")
    number = col("number")
    typed = value_counts.withColumn(
        "number", when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))
    )
    numeric_cells = F.sum(when(number.isNotNull(), frequency).otherwise(0))
    return typed.groupBy("dataset_url", "column_name").agg(
        F.sum(frequency).alias("cells"),
        F.sum(when(cell == "", frequency).otherwise(0)).alias("empty_cells"),
        count_if(cell != "").alias("distinct_values"),
        numeric_cells.alias("numeric_cells"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        try_divide(F.sum(number * frequency), numeric_cells).alias("avg_value"),
    )


def detect_version_changes(files: DataFrame) -> DataFrame:
    """Return downloads whose header or lines differ from the previous download of the same URL.

    Most downloads are unchanged, so only content hashes are sorted. Each pair of versions is
    diffed once, regardless of how often that transition occurs.
    """
    versions = datasets.successful_downloads(files).withColumn(
        "version", sha2("text", 256)
    )
    history = versions.select("url", "fetch_time", "download_id", "version").distinct()
    lagged = with_previous(
        history, ["url"], ["fetch_time", "download_id"], ["download_id", "version"]
    )
    transitions = reliable_checkpoint(
        lagged.filter(col("version") != col("previous.version")).select(
            "url",
            "download_id",
            col("previous.download_id").alias("previous_download_id"),
            array("previous.version", "version").alias("step"),
        )
    )

    contents = versions.select("version", "text").distinct()
    diff_inputs = transitions.select("step").distinct()
    diff_inputs = diff_inputs.select(
        "step", posexplode("step").alias("is_newer", "version")
    )
    lines = datasets.explode_lines(
        diff_inputs.join(contents, "version"), "step", "is_newer"
    )
    is_header = col("is_header")
    delta = col("gain")
    line_deltas = lines.groupBy(
        "step", (col("position") == 0).alias("is_header"), "line"
    ).agg(F.sum(2 * col("is_newer") - 1).alias("gain"))
    diff_stats = (
        line_deltas.filter(delta != 0)
        .groupBy("step")
        .agg(
            bool_or(is_header).alias("header_changed"),
            F.sum(when(~is_header & (delta > 0), delta).otherwise(0)).alias(
                "added_lines"
            ),
            F.sum(when(~is_header & (delta < 0), -delta).otherwise(0)).alias(
                "removed_lines"
            ),
        )
    )
    return join_lookup(transitions, diff_stats, ["step"]).drop("step")


def dataset_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored fallback records and profile every column of every dataset."""
    return profile_columns(read_records(spark, data_dir))


def dataset_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV file changes between downloads and count the added and removed lines."""
    return detect_version_changes(read_table(spark, data_dir, "dataset_files"))
