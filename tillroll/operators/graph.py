"""Connected components and PageRank. Each iteration runs as a Spark job and materializes its result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from tillroll.runtime import IterationMaterializer, cached


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``node``, ``other``) to ``root``, its component's smallest node.

    Roots and isolated nodes are omitted. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which halve long paths
    using only min aggregations and joins, so adjacency lists are never collected.
    """

    def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
        """Return each node's smallest neighbour. Aggregating the key forces a reshuffle so joins can split hot keys."""
        return (
            edges_df.groupBy("node")
            .agg(F.min("node"), F.min("other"))
            .drop("node")
            .toDF("node", "lowest")
        )

    def symmetrize(edges_df: DataFrame) -> DataFrame:
        return edges_df.union(edges_df.select("other", "node"))

    def is_star_forest(edges_df: DataFrame) -> bool:
        """Check that every node with a smaller neighbour has degree one."""
        degrees = (
            symmetrize(edges_df)
            .groupBy("node")
            .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
        )
        return degrees.filter("lowest < node and degree > 1").isEmpty()

    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    materializer = IterationMaterializer()
    current_edges, _ = materializer.advance(
        oriented_edges.filter("node != other").distinct()
    )
    while not is_star_forest(current_edges):
        neighbours = symmetrize(current_edges)
        large_star = (
            neighbours.filter("other > node")
            .join(get_min_neighbours(neighbours), "node")
            .select(col("other").alias("node"), least("node", "lowest").alias("other"))
        )
        child = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
        small_star = large_star.join(get_min_neighbours(large_star), "node").select(
            child.alias("node"), col("lowest").alias("other")
        )
        current_edges, _ = materializer.advance(small_star.distinct())
    return current_edges.withColumnRenamed("other", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning ``node``, ``neighbour_count`` and ``score``.

    ``edges`` (``node``, ``other``, ``weight``) must include both directions. They are partitioned once
    by ``other`` and cached. Dangling nodes distribute their score across all nodes, which
    only scales the solution of ``x - damping * received(x) = 1``.

    For undirected edges, that system is symmetric when weighted by node strength. The conjugate gradient
    method then needs a fifth as many iterations as power iteration on poorly connected graphs. The
    Chronopoulos and Gear (1989) variant computes both inner products of an iteration in one job.
    """
    with cached(
        edges.select("node", "other", "weight")
        .repartition("other")
        .sortWithinPartitions("other")
    ) as cached_edges:
        return _solve_page_rank(nodes, cached_edges, damping, tolerance)


def _solve_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    degrees = edges.groupBy("node").agg(
        count("*").alias("neighbour_count"), F.sum("weight").alias("strength")
    )
    materializer = IterationMaterializer()
    initial_values = {
        "score": 0.0,
        "residual": 1.0,
        "direction": 0.0,
        "direction_image": 0.0,
    }
    state, _ = materializer.advance(
        nodes.select("node")
        .join(degrees, "node", "left")
        .fillna({"neighbour_count": 0, "strength": 1})
        .withColumns({name: lit(value) for name, value in initial_values.items()})
    )

    residual = col("residual")
    residual_image = col("residual_image")
    strength = col("strength")
    alpha, previous_norm = 1.0, float("inf")
    while True:
        contribs = state.select(
            col("node").alias("other"), (residual / strength).alias("share")
        )
        received = (
            edges.join(contribs, "other")
            .groupBy("node")
            .agg(expr("sum(share * weight)").alias("received"))
        )
        state, metrics = materializer.advance(
            state.join(received, "node", "left")
            .withColumn(
                "residual_image", residual - damping * coalesce("received", lit(0.0))
            )
            .drop("received"),
            norm=F.sum(residual * residual / strength),
            energy=F.sum(residual * residual_image / strength),
            error=F.max(F.abs(residual)),
            total=F.sum("score"),
        )
        if metrics["error"] is None or not metrics["error"] > tolerance:
            return state.select(
                "node",
                "neighbour_count",
                (col("score") / metrics["total"]).alias("score"),
            )

        beta = metrics["norm"] / previous_norm
        alpha = metrics["norm"] / (metrics["energy"] - beta * metrics["norm"] / alpha)
        previous_norm = metrics["norm"]
        direction = residual + beta * col("direction")
        direction_image = residual_image + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "score": col("score") + alpha * direction,
                "residual": residual - alpha * direction_image,
            }
        )
