"""Store segmentation and brand recommendations based on the brands each store sells."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfledger.analytics.inventory import STORE_BRAND_KEYS
from shelfledger.operators.lookup import join_aggregate, join_lookup
from shelfledger.operators.ordered import with_row_number
from shelfledger.runtime import map_concurrently, materialize


def segment_stores(
    sales: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster stores by each brand's share of units sold, keeping the best of several k-means runs.

    Returns two DataFrames: stores with their `segment` and squared `distance` to its centroid, and
    the mean `share` per segment and brand. Product returns and rows with a null store or brand ID
    are excluded. Feature vectors are sparse, so a long tail of rare brands adds little cost.
    """
    positive_sales = sales.filter("day_qty > 0").dropna(subset=STORE_BRAND_KEYS)
    units_sold = materialize(
        positive_sales.groupBy(*STORE_BRAND_KEYS).agg(F.sum("day_qty").alias("units"))
    )
    brands = with_row_number(
        units_sold.select("brand_id").distinct(), ["brand_id"], "position"
    )
    assignments = materialize(
        _assign_segments(
            _compute_brand_shares(units_sold, brands), num_segments, num_restarts
        ).drop("features")
    )

    # Both broadcast DataFrames are small: one row per segment.
    segment_sizes = broadcast(
        assignments.groupBy("segment").agg(count("*").alias("stores"))
    )
    store_shares = assignments.select("store_id", "units", "segment", inline("mix"))
    share_totals = store_shares.groupBy("segment", "brand_id").agg(
        F.sum("share").alias("total")
    )
    centroids = materialize(
        share_totals.join(segment_sizes, "segment").selectExpr(
            "segment", "brand_id", "total / stores as mean"
        )
    )
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(expr("sum(mean * mean) as mean_square"))
    )

    # Start from the centroid's squared norm (its squared distance to zero), then correct the term for each brand sold.
    join_key = struct("segment", "brand_id").alias("cell")
    corrections = (
        join_lookup(
            store_shares.withColumn("cell", join_key),
            centroids.select(join_key, "mean"),
            "cell",
            spread_by=["store_id"],
        )
        .groupBy("store_id", "units", "segment")
        .agg(expr("sum(share * (share - 2 * mean)) as correction"))
    )
    distance = expr("greatest(mean_square + correction, 0) as distance")
    stores = corrections.join(squared_norms, "segment").select(
        "store_id", "units", "segment", distance
    )
    grid = brands.withColumn("segment", explode(lit(list(range(num_segments))))).join(
        squared_norms, "segment", "semi"
    )
    segment_shares = grid.join(centroids, ["segment", "brand_id"], "left")
    return stores, segment_shares.select(
        "segment", "brand_id", zeroifnull("mean").alias("share")
    )


def recommend_brands(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend each store's `top_n` unsold brands by mean cosine similarity to the brands it sells.

    Only brands that co-occur in a store are paired, so a long tail of rare brands adds little cost.
    Both the co-occurrence counts and the scores are partially aggregated before the shuffle.
    """
    positive_sales = sales.filter("day_qty > 0").dropna(subset=STORE_BRAND_KEYS)
    baskets = materialize(
        positive_sales.groupBy("store_id").agg(collect_set("brand_id").alias("basket"))
    )
    store_brands = baskets.withColumn("sold_id", explode("basket"))
    brand_pairs = store_brands.select("sold_id", explode("basket").alias("brand_id"))
    cooccurrences = materialize(brand_pairs.groupBy("sold_id", "brand_id").count())

    # The diagonal of the co-occurrence matrix is the number of stores that sell each brand.
    store_counts = cooccurrences.filter("sold_id = brand_id")
    similarities = (
        cooccurrences.join(
            store_counts.selectExpr("sold_id", "count as sold_stores"), "sold_id"
        )
        .join(store_counts.selectExpr("brand_id", "count as brand_stores"), "brand_id")
        .selectExpr(
            "sold_id",
            "brand_id",
            "count / sqrt(double(sold_stores) * brand_stores) as similarity",
        )
    )
    scores = (
        join_aggregate(store_brands, similarities, "sold_id")
        .filter(~array_contains("basket", col("brand_id")))
        .groupBy(*STORE_BRAND_KEYS)
        .agg(F.sum(col("similarity") / F.size("basket")).alias("score"))
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.round("score", 9).desc(), "brand_id"
    )
    return scores.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )


def _compute_brand_shares(units_sold: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute each store's total `units` and brand shares, as both a `mix` array and sparse `features`."""
    baskets = (
        join_lookup(units_sold, brands, "brand_id", spread_by=["store_id"])
        .groupBy("store_id")
        .agg(
            F.sum("units").alias("units"),
            expr("sort_array(collect_list((position, brand_id, units))) as basket"),
        )
    )
    mix_expr = "transform(basket, one -> (one.position - 1 as slot, one.brand_id as brand_id, one.units / units as share))"
    brand_shares = baskets.select("store_id", "units", expr(mix_expr).alias("mix"))
    features = _sparse_vector(brands.count(), col("mix.slot"), col("mix.share"))
    return materialize(
        brand_shares.withColumn("features", features).sortWithinPartitions("store_id")
    )


def _assign_segments(
    brand_shares: DataFrame, num_segments: int, num_restarts: int
) -> DataFrame:
    """Assign each store a `segment` using the k-means run with the lowest training cost."""
    if brand_shares.isEmpty():
        return brand_shares.withColumn("segment", lit(0))

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, predictionCol="segment"
        ).fit(brand_shares)

    models = map_concurrently(
        brand_shares.sparkSession, fit_kmeans, range(num_restarts)
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(brand_shares)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON. Spark has no built-in for this, and JSON avoids a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    return from_json(to_json(vector_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
