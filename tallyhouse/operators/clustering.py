"""K-means clustering with no empty clusters and distances measured to the actual cluster means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    sqrt,
    struct,
)

from tallyhouse.session import checkpoint_dataframe

Point = Sequence[float]

# Floating-point tolerance for comparing distances.
_EPSILON = 1e-12


def assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    max_misassigned_fraction: float = 0.002,
) -> DataFrame:
    """Add a zero-based ``cluster_no`` and the Euclidean ``distance`` to that cluster's mean.

    All ``k`` clusters are non-empty unless there are fewer distinct points. At most
    ``max_misassigned_fraction`` of the points are closer to another cluster's mean. MLlib
    guarantees neither, so its centres are checked and refined until both conditions hold.
    """
    points = checkpoint_dataframe(points)
    centres = _fit_initial_centres(points, feature_cols, k)
    if not centres:
        return points.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    while True:
        assigned = _with_distances(points, feature_cols, centres).select(
            *points.columns,
            array_min("_distances").alias("distance"),
            (array_position("_distances", array_min("_distances")) - 1)
            .cast("int")
            .alias("cluster_no"),
        )
        cluster_stats = sorted(
            assigned.groupBy("cluster_no")
            .agg(
                array(*map(avg, feature_cols)).alias("mean"),
                F.max(struct("distance", *feature_cols)).alias("farthest"),
            )
            .collect()
        )
        means = [row.mean for row in cluster_stats]
        max_distance, *farthest_point = max(row.farthest for row in cluster_stats)
        if len(means) < k and max_distance > _EPSILON:
            means.append(farthest_point)
        elif len(means) == len(centres):
            scored = _with_distances(assigned, feature_cols, means).withColumn(
                "distance", get("_distances", "cluster_no")
            )
            is_misassigned = col("distance") > array_min("_distances") + _EPSILON
            if (
                scored.agg(avg(is_misassigned.cast("int"))).first()[0]
                <= max_misassigned_fraction
            ):
                return scored.select(*points.columns, "cluster_no", "distance")
        centres = means


def _fit_initial_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Point]:
    """Fit centres with MLlib. Return ``[]`` if all points are equal, which MLlib cannot handle."""
    point = array(*feature_cols)
    min_point, max_point = points.agg(F.min(point), F.max(point)).first()
    if min_point == max_point:
        return []
    features = points.select(array_to_vector(point).alias("features"))
    model = KMeans(k=k, maxIter=100, tol=1e-5, seed=1).fit(features)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _with_distances(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    distances = [_distance(feature_cols, centre) for centre in centres]
    return points.withColumn("_distances", array(*distances))


def _distance(feature_cols: Sequence[str], centre: Point) -> Column:
    return sqrt(
        sum((col(name) - value) ** 2 for name, value in zip(feature_cols, centre))
    )
