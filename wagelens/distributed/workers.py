"""Helpers for running Python code on executors and submitting independent Spark jobs concurrently."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 5
# Tasks create far fewer objects than this, so a higher count comes from imported libraries.
_LIBRARY_OBJECTS = 20_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is pickled by value; a standard broadcast pickles it by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def optimize_for_short_tasks(func: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a function used by hundreds of consecutive jobs to serialise it once and reduce GC overhead.

    A Python worker runs garbage collection after every task, which can take longer than the task.
    Library objects never become garbage, so they are frozen once to exclude them from collection.
    """
    pickled_func = cloudpickle.dumps(func)

    def wrapper(*args: object) -> object:
        if len(gc.get_objects()) > _LIBRARY_OBJECTS:
            gc.freeze()
        return pickle.loads(pickled_func)(*args)

    return wrapper


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so short stages do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
