"""Brand inference for stock products whose brand cannot be parsed from the product name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    lit,
    lower,
    max_by,
    min_by,
    split,
    struct,
    zeroifnull,
)

from shelfledger.extracts.cleaning import in_category
from shelfledger.functions.brands import brand_of_product, normalize_brand
from shelfledger.functions.text import squash
from shelfledger.operators.lookup import join_aggregate
from shelfledger.runtime import materialize
from shelfledger.settings import DEFAULT_RULES, UNKNOWN_BRAND, Rules


def infer_unknown_brands(
    sales_lines: DataFrame, stock_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict a brand for each stock product name that the naming rule cannot resolve.

    The model is a decision list trained on sales lines, which have both a product name and a brand.
    Each token maps to the brand it most often occurs with, and a name's highest-confidence token,
    such as a product series, determines the prediction. The model has one row per token, so even a
    token that appears in every name causes no join fan-out.

    The names to predict are excluded from training. `sales_brand`, their most frequent label in the
    sales lines, is included for evaluation.
    """
    name = col("product_name")
    label = col("label")
    line_count = col("lines")
    unresolved_names = materialize(
        stock_lines.filter(in_category(rules))
        .filter(brand_of_product(name, rules) == UNKNOWN_BRAND)
        .select(squash(name).alias("product_name"))
        .filter(name != "")
        .distinct()
    )
    label_counts = materialize(
        sales_lines.filter(in_category(rules))
        .groupBy("product_name", "brand_name")
        .count()
        .groupBy(
            squash(name).alias("product_name"),
            normalize_brand(col("brand_name"), rules).alias("label"),
        )
        .agg(F.sum("count").alias("lines"))
    ).filter((name != "") & ~label.isin(UNKNOWN_BRAND, UNKNOWN_BRAND.title()))
    name_stats = label_counts.groupBy(name).agg(
        F.sum(line_count).alias("name_lines"),
        min_by(label, struct(-line_count, label)).alias("sales_brand"),
    )

    # Give each name one vote, split across its labels, so that best sellers don't dominate.
    token_votes = (
        label_counts.join(unresolved_names, "product_name", "left_anti")
        .join(name_stats, "product_name")
        .select(
            _explode_words(name),
            label,
            (line_count / col("name_lines")).cast("decimal(10,9)").alias("votes"),
        )
        .groupBy("word", label)
        .agg(F.sum("votes").cast("double").alias("votes"))
    )
    # Smooth the confidence by adding 1 to the denominator, so rare tokens score lower than frequent ones.
    decision_list = token_votes.groupBy("word").agg(
        min_by(label, struct(-col("votes"), label)).alias("label"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
    return (
        join_aggregate(
            unresolved_names.select(name, _explode_words(name)),
            decision_list,
            "word",
            "left",
        )
        .groupBy(name)
        .agg(
            max_by(label, struct("confidence", label)).alias("predicted_brand"),
            zeroifnull(F.max("confidence")).alias("confidence"),
        )
        .join(name_stats.select(name, "sales_brand"), "product_name", "left")
    )


def _explode_words(name: Column) -> Column:
    """Explode a name into distinct tokens, plus an empty token that learns the most frequent brand as a fallback."""
    return explode(array_union(split(lower(name), r"[^\p{L}\p{N}]+"), lit([""]))).alias(
        "word"
    )
