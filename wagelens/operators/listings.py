"""Listing history. A listing is keyed by source and job id; each row collected for it is an observation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.distributed.components import MAX_LOCAL_EDGES, connected_components
from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.functions.dates import DAY_MICROS, period_number
from wagelens.functions.hashing import fingerprint
from wagelens.functions.salary import annual_salary
from wagelens.operators.cleaning import ADVERT_KEY, conform_schema

LISTING_KEY = ("source", "job_id")
OBSERVATION_ORDER = ("collected_at", "posting_id")
IS_OBSERVATION = "job_id IS NOT NULL AND collected_at IS NOT NULL"
LATEST_COLUMNS = ("posting_id", "job_title", "company", "location", "salary")
INACTIVITY_GAP_MICROS = 14 * DAY_MICROS

# Two rows that match on any of these keys refer to the same vacancy.
REPOST_MATCH_KEYS = (LISTING_KEY, ("url",), ADVERT_KEY)


def extract_observations(collected: DataFrame) -> DataFrame:
    """Return the conformed rows that belong to a listing, each as a single-observation period."""
    df = conform_schema(collected, as_stored=["source"]).filter(IS_OBSERVATION)
    return df.selectExpr(
        "*",
        "collected_at AS first_seen",
        "collected_at AS last_seen",
        "1L AS sightings",
    )


def unlisted(collected: DataFrame) -> DataFrame:
    """Return the conformed rows missing ``job_id`` or ``collected_at``, with a ``reason`` column."""
    df = conform_schema(collected).filter(f"NOT ({IS_OBSERVATION})")
    return df.selectExpr(
        "*", "if(job_id IS NULL, 'no_job_id', 'no_collected_at') AS reason"
    )


def latest_states(periods: DataFrame) -> DataFrame:
    """Aggregate observations, or previously computed states, into each listing's latest state."""
    latest_cols = (
        F.expr(f"max_by({name}, (last_seen, posting_id)) AS {name}")
        for name in LATEST_COLUMNS
    )
    return periods.groupBy(*LISTING_KEY).agg(*_period_aggregates(), *latest_cols)


def merge_spells(periods: DataFrame) -> DataFrame:
    """Sessionize observations, or previously computed spells, merging those at most 14 days apart.

    Periods that start in the same 14-day bucket always merge, so they are pre-aggregated. The window
    then processes one row per bucket regardless of how often a listing was observed.
    """
    time_bucket = period_number(F.col("first_seen"), INACTIVITY_GAP_MICROS)
    bucketed = periods.groupBy(*LISTING_KEY, time_bucket).agg(*_period_aggregates())
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
    sessionized = bucketed.withColumn(
        "opens", gap_micros > INACTIVITY_GAP_MICROS
    ).withColumn("spell", F.count_if("opens").over(listing_window))
    spells = (
        sessionized.groupBy(*LISTING_KEY, "spell")
        .agg(*_period_aggregates())
        .drop("spell")
    )
    return spells.selectExpr(
        "*",
        "(unix_micros(last_seen) - unix_micros(first_seen)) DIV 1000000 AS open_seconds",
    )


def salary_history(collected: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per listing, starting a new version whenever the salary text changes."""
    observations = extract_observations(collected).select(
        *LISTING_KEY, *OBSERVATION_ORDER, "salary"
    )
    indexed = with_running_aggregates(
        observations,
        LISTING_KEY,
        OBSERVATION_ORDER,
        previous=Running("max", F.struct(*OBSERVATION_ORDER, "salary"), "before"),
        position=Running("sum", F.lit(1), "before"),
        total=Running("sum", F.lit(1), "group"),
    )
    changes = indexed.filter("position = 0 OR NOT salary <=> previous.salary").drop(
        "previous"
    )
    versions = with_running_aggregates(
        changes,
        LISTING_KEY,
        ["position"],
        earlier=Running("sum", F.lit(1), "before"),
        successor=Running("min", F.struct("position", "collected_at"), "after"),
    )
    return versions.withColumn(
        "salary_avg", annual_salary(F.col("salary"))["avg"]
    ).selectExpr(
        *LISTING_KEY,
        "int(earlier + 1) AS version_no",
        "salary",
        "salary_avg",
        "collected_at AS valid_from",
        "successor.collected_at AS valid_to",
        "coalesce(successor.position, total) - position AS sightings",
    )


def repost_clusters(
    conformed: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each row with the minimum ``posting_id`` and size of its connected component of reposts.

    Rows sharing a match key are linked only to the one with the lowest id, avoiding all-pairs edges.
    """
    match_keys = (
        F.when(
            F.expr(" AND ".join(f"{c} IS NOT NULL" for c in key_cols)),
            fingerprint(*map(F.col, key_cols)),
        )
        for key_cols in REPOST_MATCH_KEYS
    )
    posting_keys = materialize(
        conformed.select(
            "posting_id", F.explode(F.array(*match_keys)).alias("link")
        ).filter("link IS NOT NULL")
    )
    key_stats = posting_keys.groupBy("link").agg(
        F.min("posting_id").alias("first"), F.count("*").alias("rows")
    )
    edges = lookup_join(
        posting_keys, key_stats.filter("rows > 1").drop("rows"), ["link"], "inner"
    )
    components = materialize(
        connected_components(
            edges.selectExpr("posting_id AS a", "first AS b"), max_local_edges
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    assignments = lookup_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "posting_id"
    )
    return (
        conformed.select("posting_id")
        .join(assignments, "posting_id", "left")
        .selectExpr(
            "posting_id",
            "coalesce(lowest, posting_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def _period_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    ]
