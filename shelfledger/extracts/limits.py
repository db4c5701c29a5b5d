"""Validate prepared rows against the warehouse's length and range limits."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    struct,
)

from shelfledger.extracts.preparation import UPLOAD_ORDER
from shelfledger.schemas import Feed
from shelfledger.settings import DEFAULT_RULES, Rules

_REVENUE_COLUMN = "day_revenue"


def summarize_stores(
    prepared: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate to one row per upload and store for the limit checks, store dimension and upload log.

    The store name comes from the row with the latest date, with ties broken by brand in descending order.
    """
    # A null quantity means the sum overflowed.
    invalid_quantities = (
        isnull(measure) | ~col(measure).between(rules.min_quantity, rules.max_quantity)
        for measure in feed.measures
        if measure != _REVENUE_COLUMN
    )
    invalid_revenue = (
        F.abs(_REVENUE_COLUMN) >= rules.revenue_bound
        if _REVENUE_COLUMN in feed.measures
        else lit(False)
    )
    return prepared.groupBy("id_store", *UPLOAD_ORDER).agg(
        max_by("store_name", struct(feed.date, "brand")).alias("store_name"),
        count("*").alias("fact_rows"),
        F.max(feed.date).alias("last_fact_date"),
        count_if(reduce(or_, invalid_quantities)).alias("quantity_range"),
        count_if(invalid_revenue).alias("revenue_range"),
    )


def find_limit_violations(
    prepared: DataFrame, store_summary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per upload and violated rule, with `upload_id`, `rule_name` and a `violations` count.

    `store_summary` is the result of `summarize_stores` for the `prepared` rows.
    """
    brand_violations = (
        prepared.filter(length("brand") > rules.max_brand_length)
        .select("upload_id", "brand")
        .distinct()
        .selectExpr("upload_id", "'brand_length' as rule_name", "1L as violations")
    )
    name_too_long = (
        (length("store_name") > rules.max_store_name_length)
        .cast("bigint")
        .alias("store_name_length")
    )
    per_store = store_summary.unpivot(
        "upload_id",
        [name_too_long, "quantity_range", "revenue_range"],
        "rule_name",
        "violations",
    )
    return (
        per_store.filter("violations > 0")
        .unionByName(brand_violations)
        .groupBy("upload_id", "rule_name")
        .agg(F.sum("violations").alias("violations"))
    )
