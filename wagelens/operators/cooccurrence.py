"""Skill co-occurrence: pairs, frequent itemsets (bundles) and graph centrality.

Postings are never self-joined. Identical skill lists are first aggregated into one weighted
basket, and skills below the minimum support are pruned before any combination is counted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.pagerank import pagerank

MIN_PAIR_POSTINGS = 5
MIN_BUNDLE_POSTINGS = 10
MIN_BUNDLE_PERCENT = 1
STRIPE_SIZE = 64

_MEASURES = ("postings", "salaried", "pay")


def skill_pairs(cleaned: DataFrame, min_support: int = MIN_PAIR_POSTINGS) -> DataFrame:
    """Return skill pairs found in at least ``min_support`` postings, with their lift and Jaccard index."""
    baskets = materialize(cleaned.groupBy("skills").agg(F.count("*").alias("postings")))
    frequent_skills = materialize(_find_frequent_skills(baskets, min_support))
    pairs = _compute_edge_weights(_prune_baskets(baskets, frequent_skills)).filter(
        F.col("postings") >= min_support
    )
    for suffix in "ab":
        counts = frequent_skills.toDF(f"skill_{suffix}", f"postings_{suffix}")
        pairs = lookup_join(pairs, counts, [f"skill_{suffix}"], "inner")
    return pairs.selectExpr(
        "skill_a",
        "skill_b",
        "postings",
        "postings_a",
        "postings_b",
        f"{_count_postings(baskets)}D * postings / (double(postings_a) * postings_b) AS lift",
        "postings / (postings_a + postings_b - postings) AS jaccard",
    )


def skill_bundles(
    cleaned: DataFrame,
    min_support: int = MIN_BUNDLE_POSTINGS,
    min_percent: float = MIN_BUNDLE_PERCENT,
) -> DataFrame:
    """Return all frequent itemsets of two or more skills, with their mean salary.

    Itemsets grow by one skill per level, Apriori-style: only frequent ones are extended.
    """
    baskets = materialize(
        cleaned.groupBy("skills").agg(
            F.count("*").alias("postings"),
            F.count("salary_avg").alias("salaried"),
            F.sum("salary_avg").alias("pay"),
        )
    )
    total_postings = _count_postings(baskets)
    min_support = max(min_support, total_postings * min_percent / 100)
    pruned_baskets = materialize(
        _prune_baskets(baskets, _find_frequent_skills(baskets, min_support))
    )
    candidates = _extend_bundles(
        pruned_baskets.withColumn("bundle", F.array().cast("array<string>"))
    )
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        if levels:
            join_key = F.to_json("bundle").alias("name")
            candidates = lookup_join(
                candidates.select("*", join_key),
                levels[-1].select(join_key),
                ["name"],
                "left_semi",
            )
        candidates = _extend_bundles(candidates)
        bundle_totals = candidates.groupBy("bundle").agg(
            *(F.sum(m).alias(m) for m in _MEASURES)
        )
        levels.append(
            materialize(bundle_totals.filter(F.col("postings") >= min_support))
        )
        candidates = candidates.filter("size(skills) > 0")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "bundle AS skills",
        "size(bundle) AS bundle_size",
        "postings",
        f"try_divide(postings, {total_postings}L) AS share",
        "try_divide(pay, salaried) AS mean_salary",
    )


def skill_centrality(cleaned: DataFrame) -> DataFrame:
    """Compute each skill's degree and weighted PageRank in the co-occurrence graph."""
    edges = _compute_edge_weights(cleaned.selectExpr("skills", "1L AS postings"))
    return pagerank(edges.toDF("a", "b", "weight")).toDF(
        "skill", "neighbours", "centrality"
    )


def _count_postings(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("postings")).collect()[0][0] or 0


def _find_frequent_skills(baskets: DataFrame, min_support: float) -> DataFrame:
    exploded = baskets.select(F.explode("skills").alias("skill"), "postings")
    return (
        exploded.groupBy("skill")
        .agg(F.sum("postings").alias("postings"))
        .filter(F.col("postings") >= min_support)
    )


def _prune_baskets(baskets: DataFrame, frequent_skills: DataFrame) -> DataFrame:
    """Remove infrequent skills from each distinct basket, dropping baskets that become empty."""
    measures = [name for name in baskets.columns if name != "skills"]
    keyed = baskets.withColumn("basket", F.unhex(F.sha2(F.to_json("skills"), 256)))
    exploded = keyed.select("basket", *measures, F.explode("skills").alias("skill"))
    grouped = lookup_join(exploded, frequent_skills, ["skill"], "left_semi").groupBy(
        "basket"
    )
    skills = F.sort_array(F.collect_list("skill")).alias("skills")
    return grouped.agg(skills, *(F.first(name).alias(name) for name in measures)).drop(
        "basket"
    )


def _compute_edge_weights(baskets: DataFrame) -> DataFrame:
    """Sum ``postings`` per skill pair with map-side aggregation. Each basket's skills must be sorted.

    Large baskets are split into stripes of leading skills and shuffled across partitions, so
    every pair is counted without overloading a single task.
    """
    stripe_starts = (
        f"if(size(skills) > 1, sequence(1, size(skills) - 1, {STRIPE_SIZE}), array())"
    )
    stripes = (
        baskets.selectExpr("skills", "postings", f"explode({stripe_starts}) AS start")
        .groupBy(F.expr("slice(skills, start, size(skills)) AS skills"))
        .agg(F.sum("postings").alias("postings"))
    )
    return (
        stripes.selectExpr(
            "*", f"posexplode(slice(skills, 1, {STRIPE_SIZE})) AS (index, skill_a)"
        )
        .selectExpr(
            "skill_a",
            "explode(slice(skills, index + 2, size(skills))) AS skill_b",
            "postings",
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("postings"))
    )


def _extend_bundles(candidates: DataFrame) -> DataFrame:
    """Emit one row per remaining skill, appending it to the bundle and keeping only the skills after it."""
    return candidates.selectExpr(
        "*", "posexplode(skills) AS (index, skill)"
    ).selectExpr(
        "array_append(bundle, skill) AS bundle",
        "slice(skills, index + 2, size(skills)) AS skills",
        *_MEASURES,
    )
