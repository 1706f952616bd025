"""Helpers that reduce the cost of building large expressions, where each node requires a JVM call."""

import json
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, avoiding a JVM call per element. The optimiser constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the results of an expression builder for the lifetime of the Spark application."""

    @lru_cache(maxsize=8)
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
