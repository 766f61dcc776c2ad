"""Peer groups based on similar emergency department performance rather than state or volume alone."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.neighbors import euclidean_distance, find_nearest_neighbors
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize, materialize_with_metrics, persisted
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import (
    ARRIVAL_TO_DEPARTURE,
    BOARDING,
    LEFT_WITHOUT_BEING_SEEN,
    STAY_EXCL_TRANSFERS,
    VOLUME,
)

WAITING_TIMES = (ARRIVAL_TO_DEPARTURE, STAY_EXCL_TRANSFERS, BOARDING)
NUM_SIMILAR_HOSPITALS = 5

CLUSTER_MEASURES = (STAY_EXCL_TRANSFERS, BOARDING, LEFT_WITHOUT_BEING_SEEN)
NUM_CLUSTERS = 8

# K-means stops once no centroid moves by more than this many standard deviations.
_CENTER_TOLERANCE = 0.01
_MAX_ITERATIONS = 100
_SEED = 1


def find_similar_hospitals(
    ed_summary: DataFrame, num_neighbors: int = NUM_SIMILAR_HOSPITALS
) -> DataFrame:
    """Find each hospital's nearest neighbors by waiting times within its volume group."""
    complete_rows = ed_summary.dropna(subset=[VOLUME, *WAITING_TIMES])
    neighbors = find_nearest_neighbors(
        complete_rows, "ccn", VOLUME, WAITING_TIMES, num_neighbors
    )
    return neighbors.withColumnRenamed("neighbor_id", "neighbor_ccn")


def standardize_features(ed_summary: DataFrame) -> tuple[DataFrame, int]:
    """Return the z-scores and the row count for hospitals that have all clustering measures."""
    complete_rows, metrics = materialize_with_metrics(
        ed_summary.select("ccn", *CLUSTER_MEASURES).dropna(),
        count=F.count("*"),
        **{name: F.max(F.abs(name)) for name in CLUSTER_MEASURES},
    )
    # Scale to [-1, 1] so that squaring cannot overflow.
    scaled = [F.col(name) / (metrics[name] or 1.0) for name in CLUSTER_MEASURES]
    moments = complete_rows.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in scaled]
    ).first()

    def standardize(value: Column, mean: float, stddev: float) -> Column:
        return (value - mean) / stddev if stddev else F.lit(0.0)

    point = F.array(
        *[
            standardize(value, *stats)
            for value, stats in zip(scaled, moments, strict=True)
        ]
    )
    return complete_rows.select("ccn", point.alias("point")), metrics["count"]


def cluster_hospitals(
    ed_summary: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on the standardized measures and return each hospital's cluster and centroid distance."""
    spark = ed_summary.sparkSession
    points, hospital_count = standardize_features(ed_summary)
    if not hospital_count:
        return create_report_df(
            spark, [], "ccn string, cluster_id int, distance double"
        )

    # Initialization samples per partition, so repartition and sort to make it independent of input order.
    # Partition count and size grow together: 3 partitions for 5,000 hospitals, 1,000 for a billion.
    partitioned = points.repartition(
        math.ceil(math.sqrt(hospital_count / 1_000)), "ccn"
    )
    vectors = partitioned.sortWithinPartitions("ccn").withColumn(
        "features", array_to_vector("point")
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=_SEED,
        tol=_CENTER_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    with persisted(vectors):
        assignments = materialize(
            kmeans.fit(vectors).transform(vectors).drop("features")
        )

    point = F.col("point")
    num_features = len(CLUSTER_MEASURES)
    centroid = F.array(*[F.avg(point[i]) for i in range(num_features)])
    centroids = materialize(
        assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    )
    distance = euclidean_distance(point, F.col("mean"), num_features)
    return assignments.join(centroids, "cluster_id").select(
        "ccn", "cluster_id", distance.alias("distance")
    )


def similar_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five exact nearest neighbors within its volume group."""
    return find_similar_hospitals(
        StarSchema(spark, data_dir).summary_columns(VOLUME, *WAITING_TIMES)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into eight peer groups by emergency department performance."""
    return cluster_hospitals(
        StarSchema(spark, data_dir).summary_columns(*CLUSTER_MEASURES)
    )
