"""Lloyd's k-means, initialized from given cluster assignments.

The result is reproducible and no worse than the initial assignments. Spark ML's k-means only
supports random initialization and may return fewer clusters than requested. Here points and
centroids are sparse tables joined on ``axis``, so any number of dimensions is supported. Only a
few statistics per centroid are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.sources.scratch import materialize

# Stop iterating when at most this fraction of points would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005
# Squared distances up to this value are floating-point error from averaging identical points.
EPSILON = 1e-24


def kmeans(entries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Refine cluster assignments, given non-zero sparse entries ``point, label, axis, value``.

    Labels are integers in ``[0, k)``. Returns the assignments as ``point, cluster_id, distance``
    (squared distance to the centroid) and the centroids as ``cluster_id, axis, mean``. Produces k
    clusters unless there are fewer than k distinct points.
    """
    entries = materialize(entries.select("point", "label", "axis", "value"))
    while True:
        means = materialize(_compute_centroids(entries))
        stats = _collect_centroid_stats(means)
        labels = sorted(stats)
        points = _with_centroid_distances(entries, means, stats, k)
        centroids = means
        for label in sorted(set(range(k)) - set(labels)):
            min_distances = points.select(
                "point", F.array_min("distances").alias("gap")
            )
            farthest = min_distances.orderBy(F.desc("gap"), "point").first()
            if farthest is None or farthest.gap <= EPSILON:
                break
            seed_point = entries.filter(F.col("point") == farthest.point)
            centroids = centroids.union(
                seed_point.select(F.lit(label), "axis", "value")
            )
            points = _with_centroid_distances(
                entries, centroids, _collect_centroid_stats(centroids), k
            )

        is_reassigned = F.expr("distances[label] > array_min(distances)")
        reassigned_fraction = (
            points.agg(F.avg(is_reassigned.cast("int"))).first()[0] or 0
        )
        if centroids is means and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        nearest_label = (
            "int(array_position(distances, array_min(distances)) - 1) AS label"
        )
        entries = points.selectExpr("point", nearest_label, "inline(cells)")

    position = F.array_position(F.lit(labels).cast("array<int>"), F.col("label"))
    cluster_id = (position - 1).cast("int").alias("cluster_id")
    return (
        points.select("point", cluster_id, F.expr("distances[label] AS distance")),
        means.select(cluster_id, "axis", "mean"),
    )


def _compute_centroids(entries: DataFrame) -> DataFrame:
    sizes = entries.groupBy("label").agg(F.count_distinct("point").alias("size"))
    totals = entries.groupBy("label", "axis").agg(F.sum("value").alias("total"))
    return totals.join(sizes, "label").selectExpr(
        "label", "axis", "total / size AS mean"
    )


def _collect_centroid_stats(centroids: DataFrame) -> dict[int, tuple[int, float]]:
    """Collect each centroid's number of populated dimensions and squared norm."""
    stats = centroids.groupBy("label").agg(F.count("*"), F.expr("sum(mean * mean)"))
    return {
        label: (num_dims, squared_norm)
        for label, num_dims, squared_norm in stats.collect()
    }


def _with_centroid_distances(
    entries: DataFrame,
    centroids: DataFrame,
    stats: dict[int, tuple[int, float]],
    k: int,
) -> DataFrame:
    """Return each point with its label, sparse entries (``cells``) and squared ``distances``.

    Distances are indexed by label, and are null for labels without a centroid.
    """

    def distance_sql(label: int) -> str:
        if label not in stats:
            return "CAST(NULL AS DOUBLE)"
        (num_dims, squared_norm), mean = stats[label], f"mean_{label}"
        remainder = f"greatest({squared_norm!r}D - sum(pow(nvl({mean}, 0), 2)), 0)"
        missing_dims_term = f"if(count({mean}) = {num_dims}, 0, {remainder})"
        return f"sum(pow(value - nvl({mean}, 0), 2)) + {missing_dims_term}"

    means_by_axis = centroids.groupBy("axis").agg(
        *(
            F.expr(f"max(if(label = {label}, mean, NULL)) AS mean_{label}")
            for label in range(k)
        )
    )
    return materialize(
        entries.join(means_by_axis, "axis", "left")
        .groupBy("point", "label")
        .agg(
            F.expr("collect_list(struct(axis, value)) AS cells"),
            F.expr(f"array({', '.join(map(distance_sql, range(k)))}) AS distances"),
        )
    )
