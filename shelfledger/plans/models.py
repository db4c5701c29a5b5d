"""Jobs that train a model and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models import assortment, brand_names, demand, stockouts
from shelfledger.plans.inputs import JobInputs
from shelfledger.runtime import new_work_folder
from shelfledger.schemas import FACT_SALES, SALES, STOCK
from shelfledger.sources.parquet import read_input, save_result


def smooth_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed daily demand rate for each store and brand."""
    return demand.estimate_smoothed_demand(read_input(spark, data_dir, FACT_SALES))


def forecast_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 3, 17)
) -> DataFrame:
    """Return a two-week demand forecast per store and brand, alongside actual sales."""
    return demand.forecast_demand(read_input(spark, data_dir, FACT_SALES), cutoff)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price elasticity from its daily units sold and average price."""
    return demand.estimate_price_elasticity(JobInputs(spark, data_dir).star())


def predict_stockouts(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 3, 22)
) -> DataFrame:
    """Return the one-week-ahead stockout risk per store and brand, alongside the actual outcome."""
    return stockouts.predict_stockouts(*JobInputs(spark, data_dir).facts(), cutoff)


def infer_unknown_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a brand for each stock product that the naming rule cannot classify."""
    inputs = JobInputs(spark, data_dir)
    return brand_names.infer_unknown_brands(
        inputs.table(SALES.lines), inputs.table(STOCK.lines)
    )


def segment_stores(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Cluster stores into five segments by brand mix and write each segment's mean mix to `segment_mixes`."""
    store_segments, segment_mixes = assortment.segment_stores(
        read_input(spark, data_dir, FACT_SALES)
    )
    save_result(
        segment_mixes,
        output_folder or new_work_folder(spark, "segments"),
        "segment_mixes",
    )
    return store_segments


def recommend_store_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three new brands per store, based on brand co-occurrence in other stores."""
    return assortment.recommend_brands(read_input(spark, data_dir, FACT_SALES))
