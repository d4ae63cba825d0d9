"""Memoisation of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache a column expression per SparkContext and set of hashable arguments.

    Each expression node costs a dozen JVM calls, so rebuilding a JSON parser for every query or
    micro-batch would take a noticeable fraction of a second.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Column:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
