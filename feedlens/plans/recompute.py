"""Batch recomputation of the streaming analyses from stored records or the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens.operators import wire
from feedlens.sources import folders
from feedlens.sources.tables import read_records
from feedlens.streaming.analyses import FEED_ANALYSES
from feedlens.streaming.feed import summarize_outputs


def recompute_analyses(enriched: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each analysis to a new Parquet directory named after it; return the results by name.

    Each analysis reads only the columns it needs and, from the archive, only its source's files.
    """
    return {
        analysis.name: folders.stored(
            analysis.aggregate(enriched), f"{output_dir}/{analysis.name}"
        )
        for analysis in FEED_ANALYSES
    }


def recompute_feed_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven analyses in batch over the stored records and summarise the outputs."""
    records = read_records(spark, data_dir)
    enriched = wire.enrich(records, col("processing_timestamp"))
    return summarize_outputs(
        recompute_analyses(enriched, folders.work_folder(spark, "analyses"))
    )
