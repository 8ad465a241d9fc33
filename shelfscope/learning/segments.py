"""Campaign segmentation with k-means clustering.

MLlib's k-means samples its initial centroids per partition, so its result depends on
how the input is partitioned. Here sampling is driven by a hash of each row's id
instead. Both initialization and the iterations are plain aggregations.
"""

import json
import math
import sys
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfscope.operators.scoring import all_moments
from shelfscope.storage.scratch import materialize

FEATURES = ("ctr", "cvr_click_to_install", "roas", "repeat_rate")

_NUM_INIT_CANDIDATES = 8
_MAX_ITERATIONS = 500
# Fitting has converged when at most this fraction of rows would be reassigned.
_CONVERGENCE_THRESHOLD = 0.005
# Squared distances below this are treated as floating-point error.
_SAME_POINT_TOLERANCE = 1e-20

Points = list[list[float]]


@dataclass(frozen=True)
class SegmentModel:
    """Fitted k-means model: scaling parameters, assignment centroids (``centres``) and resulting segment ``means``."""

    shift: list[float]
    scale: list[float]
    centres: Points
    means: Points

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return the ``segment`` and distance to its mean for each ``row_id`` from ``prepare_segment_features``."""
        segment = _nearest_centroid_index(_squared_distances(self.centres))
        assigned_df = _standardize(features_df, self.shift, self.scale).withColumn(
            "segment", segment
        )
        distance = sqrt(get(_squared_distances(self.means), col("segment")))
        return assigned_df.select(
            "row_id", "segment", distance.alias("centre_distance")
        )

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SegmentModel":
        """Deserialize a model from the output of ``to_json``."""
        return cls(**json.loads(text))


def prepare_segment_features(metrics_df: DataFrame) -> DataFrame:
    """Log-transform the features and materialize them for reuse, dropping rows with a missing or negative feature."""

    def log_transform(name: str) -> Column:
        # Cap ratios that overflowed to infinity at the largest finite double.
        return when(
            col(name).between(0, math.inf), log1p(least(name, lit(sys.float_info.max)))
        ).alias(name)

    return materialize(
        metrics_df.select("row_id", *map(log_transform, FEATURES))
    ).dropna()


def fit_segments(features_df: DataFrame, k: int) -> SegmentModel:
    """Cluster ``prepare_segment_features`` output into ``k`` segments, or fewer if there are fewer distinct points."""
    feature_stats = features_df.agg(all_moments(FEATURES)).first().moments
    shift = [stats.mean or 0.0 for stats in feature_stats]
    scale = [stats.std or 1.0 for stats in feature_stats]
    row_count = feature_stats[0].n
    if not row_count:
        origin = [[0.0] * len(FEATURES)]
        return SegmentModel(shift, scale, origin, origin)

    scaled_df = _standardize(features_df, shift, scale)
    centroids = _init_centroids(scaled_df, k)
    clusters = _compute_cluster_stats(scaled_df, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        new_centroids = [list(cluster.mean) for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        needs_reseed = (
            len(new_centroids) < k and farthest.distance > _SAME_POINT_TOLERANCE
        )
        if needs_reseed:
            new_centroids.append(list(farthest.point))
        new_clusters = _compute_cluster_stats(scaled_df, new_centroids, centroids)
        if (
            not needs_reseed
            and sum(cluster.moved for cluster in new_clusters)
            <= _CONVERGENCE_THRESHOLD * row_count
        ):
            break
        centroids, clusters = new_centroids, new_clusters
    else:
        raise RuntimeError(
            f"The segments did not settle within {_MAX_ITERATIONS} passes"
        )
    means = {cluster.segment: list(cluster.mean) for cluster in clusters}
    return SegmentModel(
        shift,
        scale,
        centroids,
        [means.get(i, centroid) for i, centroid in enumerate(centroids)],
    )


def _standardize(
    features_df: DataFrame, shift: list[float], scale: list[float]
) -> DataFrame:
    # Features are never null. Coalescing marks them non-nullable, so codegen omits null checks in every iteration.
    scaled = [
        coalesce((col(name) - mean) / std, lit(0.0))
        for name, mean, std in zip(FEATURES, shift, scale)
    ]
    return features_df.withColumns(dict(zip(FEATURES, scaled)))


def _squared_distances(centroids: Points) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(FEATURES, centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(
    scaled_df: DataFrame, centroids: Points, previous_centroids: Points
) -> list[Row]:
    """Return each non-empty cluster's mean, farthest point and count of rows reassigned since ``previous_centroids``."""
    distances = col("now")
    previous_distances = col("earlier")
    stats_df = (
        scaled_df.withColumns(
            {
                "now": _squared_distances(centroids),
                "earlier": _squared_distances(previous_centroids),
            }
        )
        .withColumns(
            {
                "segment": _nearest_centroid_index(distances),
                "before": _nearest_centroid_index(previous_distances),
                "distance": array_min(distances),
            }
        )
        .groupBy("segment")
        .agg(
            array(*map(avg, FEATURES)).alias("mean"),
            count_if(col("segment") != col("before")).alias("moved"),
            struct(
                F.max("distance").alias("distance"),
                array(*[max_by(name, "distance") for name in FEATURES]).alias("point"),
            ).alias("farthest"),
        )
    )
    return sorted(stats_df.collect())


def _init_centroids(scaled_df: DataFrame, k: int) -> Points:
    """Run greedy k-means++: sample candidates by squared distance to the nearest centroid and add the lowest-cost one.

    For weighted sampling, each row's key is an exponential variate divided by its weight; the smallest key is selected.
    """
    centroids: Points = []
    while len(centroids) < k:
        min_sq_distance = (
            array_min(_squared_distances(centroids))
            if centroids
            else lit(None).cast("double")
        )
        distances_df, weight = scaled_df.withColumn("gap", min_sq_distance), coalesce(
            "gap", lit(1.0)
        )
        sample_keys = [
            _exponential_sample(seed=len(centroids) * _NUM_INIT_CANDIDATES + i) / weight
            for i in range(_NUM_INIT_CANDIDATES)
        ]
        candidates = (
            distances_df.filter(weight > _SAME_POINT_TOLERANCE)
            .agg(*[min_by(array(*FEATURES), key) for key in sample_keys])
            .first()
        )
        if candidates[0] is None:
            break
        costs = distances_df.agg(
            *[
                F.sum(least("gap", _squared_distances([point])[0]))
                for point in candidates
            ]
        ).first()
        # Floating-point sums vary with row order, so compare with a tolerance to break ties deterministically.
        centroids.append(
            next(
                point
                for point, cost in zip(candidates, costs)
                if cost <= min(costs) * (1 + 1e-9)
            )
        )
    return centroids


def _exponential_sample(seed: int) -> Column:
    return -log((pmod(xxhash64(lit(seed), "row_id"), 2**52) + 0.5) / 2**52)
