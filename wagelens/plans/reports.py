"""Helpers to write summary tables alongside a job's output and log them."""

import logging
import posixpath
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.workers import map_concurrently
from wagelens.sources.tables import write_table

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``output_dir/<name>``."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), posixpath.join(output_dir, name))

    return dict(zip(builders, map_concurrently(spark, build_and_write, builders)))


def report(
    spark: SparkSession, run_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write each summary table in full under ``run_dir/reports`` and log its first rows."""
    saved_tables = write_tables(spark, posixpath.join(run_dir, "reports"), builders)
    if log.isEnabledFor(logging.INFO):
        for name, df in saved_tables.items():
            log.info(
                "%s:%s",
                name,
                "".join(f"\n  {row.asDict()}" for row in df.take(MAX_LOGGED_ROWS)),
            )
    return saved_tables
