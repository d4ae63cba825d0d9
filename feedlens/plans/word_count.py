"""Batch word count over plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from feedlens.functions.text import split_line
from feedlens.sources import folders
from feedlens.sources.tables import table_path


def count_words(lines: DataFrame) -> DataFrame:
    """Count whitespace-delimited tokens in the ``line`` column (case-sensitive)."""
    return (
        lines.select(explode(split_line(col("line"))).alias("word"))
        .groupBy("word")
        .count()
    )


def run_word_count(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> DataFrame:
    """Write word counts to a new Parquet folder and return them.

    The input is either plain text files or a table in another format with a ``line`` column.
    """
    lines = spark.read.schema("line STRING").format(input_format).load(input_path)
    return folders.stored(count_words(lines), output_path)


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the ``text_lines`` table."""
    output_path = folders.work_folder(spark, "word-count")
    return run_word_count(
        spark, table_path(data_dir, "text_lines"), output_path, "parquet"
    )
