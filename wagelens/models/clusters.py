"""K-means clustering of job postings by required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize, materialize_as_table
from wagelens.functions.hashing import SEED, fingerprint
from wagelens.functions.skills import SKILL_FEATURES
from wagelens.operators.demand import top_skills_by

NUM_CLUSTERS = 8
SEEDING_DIMENSIONS = 1 << 14
CONVERGENCE_TOLERANCE = 0.005


def cluster_postings(
    cleaned: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    seeding_dimensions: int = SEEDING_DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the postings that list skills, with ``cluster_no`` and ``distance`` to the centroid.

    MLlib stores dense centroids, so it is used only for initialization, on skill profiles hashed to a
    fixed dimension. Lloyd iterations then run on the unhashed skills, with centroids in a table, until
    almost no postings would be reassigned. Identical skill sets are deduplicated and weighted by count.
    """
    with_skill_flags = cleaned.withColumn("flags", F.sort_array(F.expr(SKILL_FEATURES)))
    postings = materialize(
        with_skill_flags.withColumn("profile", fingerprint(F.to_json("flags")))
    )
    postings = postings.filter("size(flags) > 0")
    profiles = materialize(
        postings.groupBy("profile", "flags").agg(F.count("*").alias("weight"))
    )
    assignments = _initialize_clusters(profiles, num_clusters, seeding_dimensions, seed)
    while True:
        distances = materialize_as_table(
            _with_centroid_distances(assignments, num_clusters)
        )
        [(reassignment_rate,)] = distances.selectExpr(
            "sum(if(nearest != cluster_no, weight, 0)) / sum(weight)"
        ).collect()
        if (reassignment_rate or 0) <= CONVERGENCE_TOLERANCE:
            break
        assignments = distances.selectExpr(
            "profile", "flags", "weight", "nearest AS cluster_no"
        )
    result = distances.select("profile", "cluster_no", "distance")
    return lookup_join(postings, result, ["profile"], "inner").select(
        *cleaned.columns, "cluster_no", "distance"
    )


def describe_clusters(clustered: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each cluster's posting count and top skills, in descending order of frequency."""
    sizes = clustered.groupBy("cluster_no").agg(F.count("*").alias("postings"))
    return sizes.join(top_skills_by(clustered, "cluster_no", top_n), "cluster_no")


def _initialize_clusters(
    profiles: DataFrame, num_clusters: int, num_features: int, seed: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    vectors = HashingTF(
        numFeatures=num_features, inputCol="flags", outputCol="features"
    ).transform(profiles)
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        maxIter=40,
        seed=seed,
        solver="row",
    )
    return materialize(k_means.fit(vectors).transform(vectors).drop("features"))


def _with_centroid_distances(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's ``distance`` to its assigned centroid, and its ``nearest`` cluster.

    For a binary vector x and a centroid m, the squared distance is |x| - 2 x.m + m.m.
    """
    sizes = dict(assignments.groupBy("cluster_no").agg(F.sum("weight")).collect())
    exploded = assignments.select(
        "profile", "weight", "cluster_no", F.explode("flags").alias("flag")
    )
    mean_exprs = (
        f"sum(if(cluster_no = {k}, weight, 0)) / {sizes.get(k, 1)} AS mean_{k}"
        for k in range(num_clusters)
    )
    centroids = materialize(exploded.groupBy("flag").agg(*map(F.expr, mean_exprs)))
    [squared_norms] = centroids.selectExpr(
        *(f"sum(mean_{k} * mean_{k})" for k in range(num_clusters))
    ).collect()
    squared_distance_exprs = (
        (
            f"greatest(count(*) - 2 * sum(mean_{k}) + {squared_norms[k]!r}D, 0)"
            if k in sizes
            else "double('inf')"
        )
        for k in range(num_clusters)
    )
    distances = (
        lookup_join(exploded, centroids, ["flag"], "inner")
        .groupBy("profile", "weight", "cluster_no")
        .agg(
            F.collect_list("flag").alias("flags"),
            F.expr(f"array({', '.join(squared_distance_exprs)}) AS squares"),
        )
    )
    return distances.selectExpr(
        *assignments.columns,
        "sqrt(squares[cluster_no]) AS distance",
        "if(squares[cluster_no] - array_min(squares) < 1e-9, cluster_no,"
        " int(array_position(squares, array_min(squares))) - 1) AS nearest",
    )
