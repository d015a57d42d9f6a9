"""K-means with a guaranteed number of clusters."""

from math import sqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, array_position, broadcast, desc, expr

from factorloom.errors import SegmentationFailed
from factorloom.limits import task_count
from factorloom.model import Vectors
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import create_local_df

SEGMENTS_SCHEMA = "segment int, segment_size bigint, centre array<double>"

_MAX_MISASSIGNED_FRACTION = 0.02
# K-means stops once no centre moves by more than this fraction of the vectors' standard deviation.
_CONVERGENCE_TOLERANCE = 0.02


def segment_vectors(
    vectors: Vectors, n_segments: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members (``id``, ``segment``, ``segment_size``, ``distance``) and the segments.

    There are ``n_segments`` non-empty segments, numbered from 0 by their lowest id, unless there
    are fewer distinct vectors. Identical vectors are clustered as one weighted point. Spark ML fits
    the centres; any empty cluster is reinitialised at the point farthest from its nearest centre.
    The centres are then refined, with no iteration limit, until nearly all vectors are closest to
    their own cluster's centre.
    """
    spark = vectors.frame.sparkSession
    rank = vectors.rank
    distinct = vectors.frame.groupBy("features").agg(
        expr("count(*) AS weight"), expr("min(id) AS lowest_id")
    )
    materialized = materialize(
        distinct.repartition(task_count(spark, vectors.max_rows), "lowest_id"),
        variance=expr(
            " + ".join(f"var_pop(get(features, {dim}))" for dim in range(rank))
        ),
    )
    points = materialized.frame
    n_required = min(n_segments, materialized.rows)
    if 1 < n_segments < materialized.rows:
        tolerance = _CONVERGENCE_TOLERANCE * sqrt(materialized.metrics["variance"])
        k_means = KMeans(
            k=n_segments, seed=seed, weightCol="weight", maxIter=50, tol=tolerance
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("features")))
        centres = [centre.tolist() for centre in model.clusterCenters()]
    else:
        centres = [row.features for row in points.take(n_segments)] or [[0.0] * rank]

    clusters, seen_means = _summarise_clusters(points, centres, rank), []
    while True:
        means = [cluster.centre for cluster in clusters]
        if len(clusters) < n_required:
            farthest = points.orderBy(
                desc(array_min(_squared_distances(means))), "lowest_id"
            ).first()
            means.append(farthest.features)
        elif (
            not clusters
            or _misassigned_fraction(points, centres, means)
            <= _MAX_MISASSIGNED_FRACTION
        ):
            break
        # Every iteration reduces the squared distances, so only rounding error can cause a cycle.
        if means in seen_means:
            raise SegmentationFailed(
                f"rounding keeps the vectors from forming {n_required} segments"
            )
        seen_means.append(means)
        centres, clusters = means, _summarise_clusters(points, means, rank)

    segment_rows = [
        (row.cluster, idx, row.size, row.centre) for idx, row in enumerate(clusters)
    ]
    segments = create_local_df(
        spark, segment_rows, f"cluster bigint, {SEGMENTS_SCHEMA}"
    )
    sq_distance = " + ".join(
        f"pow(get(features, {dim}) - centre[{dim}], 2)" for dim in range(rank)
    )
    members = (
        vectors.frame.withColumn("cluster", _nearest_centre(centres))
        .join(broadcast(segments), "cluster")
        .selectExpr("id", "segment", "segment_size", f"sqrt({sq_distance}) AS distance")
    )
    return members, segments.drop("cluster")


def _squared_distances(centres: list[list[float]]) -> Column:
    """Return the squared distance from ``features`` to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow(get(features, {dim}) - {value!r}D, 2)"
            for dim, value in enumerate(centre)
        )
        for centre in centres
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre(centres: list[list[float]]) -> Column:
    distances = _squared_distances(centres)
    return array_position(distances, array_min(distances))


def _summarise_clusters(
    points: DataFrame, centres: list[list[float]], rank: int
) -> list[Row]:
    """Return the size and mean of each non-empty cluster, sorted by lowest id."""
    mean_sql = ", ".join(
        f"sum(weight * get(features, {dim})) / sum(weight)" for dim in range(rank)
    )
    clusters = points.groupBy(_nearest_centre(centres).alias("cluster")).agg(
        expr("sum(weight) AS size"),
        expr("min(lowest_id) AS lowest_id"),
        expr(f"array({mean_sql}) AS centre"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.lowest_id)


def _misassigned_fraction(
    points: DataFrame, centres: list[list[float]], means: list[list[float]]
) -> float:
    """Return the fraction of vectors closer to another cluster's mean than to their own."""
    transitions = points.groupBy(
        _nearest_centre(centres).alias("old"), _nearest_centre(means).alias("new")
    ).agg(expr("sum(weight) AS weight"), expr("min(lowest_id) AS lowest_id"))
    transitions = sorted(transitions.collect(), key=lambda row: row.lowest_id)
    mean_idx = {
        old: idx
        for idx, old in enumerate(dict.fromkeys(row.old for row in transitions), 1)
    }
    n_misassigned = sum(
        row.weight for row in transitions if row.new != mean_idx[row.old]
    )
    return n_misassigned / sum(row.weight for row in transitions)
