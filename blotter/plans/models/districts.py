"""Cluster reporting districts by their crime type distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, from_json, lit
from pyspark.sql.types import StructType

from blotter.operators.joins import lookup_join
from blotter.operators.sequences import with_preceding_aggregates
from blotter.scratch import checkpoint, stage
from blotter.sources.data_folder import DataFolder

_MAX_FIT_ATTEMPTS = 10


def cluster_districts(
    crimes: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster reporting districts with k-means on each crime type's share of their reports.

    Districts are weighted equally. `distance` is the Euclidean distance from a district's profile to its
    cluster centroid, so a large value indicates an outlier that fits no cluster well.
    """
    districts = stage(_build_district_profiles(crimes))
    if not districts.n_rows:
        return districts.frame.selectExpr(
            "rpt_dist_no", "crime_total", "0 AS cluster_id", "0D AS distance"
        )

    clustered = _fit(districts.frame, n_clusters, seed).transform(districts.frame)
    shares = checkpoint(
        clustered.selectExpr(
            "rpt_dist_no", "crime_total", "cluster_id", "inline(profile)"
        )
    )
    return _compute_centroid_distances(shares)


def cluster_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reporting districts from both crime files into five clusters."""
    return cluster_districts(DataFolder(spark, data_dir).crimes())


def _build_district_profiles(crimes: DataFrame) -> DataFrame:
    """Compute each district's `crime_total` and its crime type shares, as a `profile` array and a sparse vector."""
    counts = checkpoint(
        crimes.dropna(subset=["rpt_dist_no", "crm_cd"])
        .groupBy("rpt_dist_no", "crm_cd")
        .count()
    )
    crime_types = stage(
        with_preceding_aggregates(
            counts.select("crm_cd").distinct(),
            [],
            ["crm_cd"],
            sums={"position": lit(1)},
        )
    )
    districts = lookup_join(counts, crime_types, ["crm_cd"]).groupBy("rpt_dist_no")
    type_counts = expr("sort_array(collect_list(struct(position, count))) AS mix")
    districts = districts.agg(F.sum("count").alias("crime_total"), type_counts)
    profile = "transform(mix, own -> struct(own.position, own.count / crime_total AS share)) AS profile"
    # Parsing the serialized form is the only way to build a sparse vector without a Python worker.
    vector_struct = f"named_struct('type', 0, 'size', {crime_types.n_rows}, 'indices', profile.position, 'values', profile.share)"
    vector = from_json(
        expr(f"to_json(struct({vector_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return districts.selectExpr("rpt_dist_no", "crime_total", profile).withColumn(
        "features", vector["vector"]
    )


def _fit(districts: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if it leaves an avoidable empty cluster."""
    expected_clusters = districts.select("profile").distinct().limit(n_clusters).count()
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            maxIter=500,
            tol=1e-4,
            predictionCol="cluster_id",
        ).fit(districts)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"K-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} attempts."
    )


def _compute_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each district's Euclidean distance to its centroid, including crime types absent from the district."""
    cluster_sizes = shares.groupBy("cluster_id").agg(
        count_distinct("rpt_dist_no").alias("n_districts")
    )
    share_sums = shares.groupBy("cluster_id", "position").agg(
        F.sum("share").alias("total")
    )
    share_sums = lookup_join(share_sums, cluster_sizes, ["cluster_id"])
    centroids = stage(
        share_sums.selectExpr("cluster_id", "position", "total / n_districts AS mean")
    )
    squared_norms = centroids.frame.groupBy("cluster_id").agg(
        count("*").alias("n_types"), expr("sum(mean * mean) AS whole")
    )
    absent_types_term = (
        "if(count(*) = max(n_types), 0, greatest(max(whole) - sum(mean * mean), 0))"
    )
    return (
        lookup_join(
            lookup_join(shares, centroids, ["cluster_id", "position"]),
            squared_norms,
            ["cluster_id"],
        )
        .groupBy("rpt_dist_no", "crime_total", "cluster_id")
        .agg(expr(f"sqrt(sum(pow(share - mean, 2)) + {absent_types_term}) AS distance"))
    )
