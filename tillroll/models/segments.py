"""Customer segments by k-means on recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillroll.reports.customers import compute_rfm_metrics
from tillroll.runtime import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "invoice_count", "revenue")
_POINTS_PER_TASK = 10_000


def _assign_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the position of the nearest centre as ``cluster``, and the squared ``distance`` to it."""
    options = [
        struct(
            sum((col("point")[at] - value) ** 2 for at, value in enumerate(centre)),
            lit(cluster),
        )
        for cluster, centre in enumerate(centres)
    ]
    return points.select(
        "*", inline(array(array_min(array(*options)))).alias("distance", "cluster")
    )


def _rank_centres_by_revenue(
    points: DataFrame, centres: list[list[float]], wanted: int
) -> list[list[float]]:
    """The centres that have customers, by ascending mean revenue.

    K-means can end with too few, so the worst-placed point becomes a centre until there are enough.
    """
    while True:
        clusters = (
            _assign_nearest_centre(points, centres)
            .groupBy("cluster")
            .agg(
                avg("revenue").alias("revenue"),
                F.max(struct("distance", "point")).alias("worst"),
            )
            .collect()
        )
        centres = [
            centres[row.cluster]
            for row in sorted(clusters, key=lambda row: (row.revenue, row.cluster))
        ]
        worst = max(row.worst for row in clusters)
        if len(centres) == wanted or worst.distance == 0:
            return centres
        centres.append(worst.point)


def segment_customers(
    history: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """The buying profiles with a ``segment``, numbered from 1 by ascending mean revenue.

    Each measure is taken as ln(1 + x) and standardised. The points reach k-means in a layout that
    depends only on the customers, so a rerun gives the same segments on any cluster.
    """
    profiles, measured = materialize_with_metrics(
        compute_rfm_metrics(history),
        customers=count("*"),
        **{f"mean_{name}": F.round(avg(log1p(name)), 9) for name in RFM_COLUMNS},
        **{
            f"spread_{name}": F.round(stddev_pop(log1p(name)), 9)
            for name in RFM_COLUMNS
        },
    )
    if not measured["customers"]:
        return profiles.withColumn("segment", lit(1))

    def standardised(name: str):
        spread = measured[f"spread_{name}"]
        return (log1p(name) - measured[f"mean_{name}"]) / spread if spread else lit(0.0)

    points = profiles.withColumn("point", array(*map(standardised, RFM_COLUMNS)))
    laid_out = (
        points.repartition(2 + measured["customers"] // _POINTS_PER_TASK, "customer_id")
        .sortWithinPartitions("customer_id")
        .select(array_to_vector(col("point")).alias("features"))
    )
    fitted = (
        KMeans(k=segments, seed=seed, maxIter=30, tol=0.01)
        .fit(laid_out)
        .clusterCenters()
    )
    centres = _rank_centres_by_revenue(
        points, [centre.round(9).tolist() for centre in fitted], segments
    )
    return _assign_nearest_centre(points, centres).select(
        *profiles.columns, (col("cluster") + 1).alias("segment")
    )
