"""Test that jobs do not depend on data stored only on an executor."""

from functools import partial

import pytest
from pyspark.sql import SparkSession

from feedlens import catalog
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    expected_job_result,
    simulate_executor_loss,
    run_concurrently,
)

# These jobs cover checkpointing, sample-based partitioning, iterative computation and caching.
JOBS = (
    "ingest_with_fallback",
    "story_revisions",
    "word_theme_groups",
    "upsert_story_catalog",
)


@pytest.fixture(scope="module")
def after_loss(spark, awkward_dir):
    """Compute each job's result once, then drop its shuffle files and cached blocks."""

    def run_job(name: str, session: SparkSession):
        result_df = catalog.discover_jobs()[name](session, awkward_dir)
        result_df.toArrow()
        return result_df

    results = run_concurrently(
        spark, {name: partial(run_job, name) for name in JOBS}, LARGE_INPUT_SETTINGS
    )
    simulate_executor_loss(spark)
    return results


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_executor_loss(after_loss, awkward_dir, name):
    assert_rows(after_loss[name].result(), expected_job_result(name, awkward_dir))
