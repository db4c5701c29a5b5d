"""Entity resolution for brand spellings, product names and store numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    ifnull,
    length,
    lit,
    lower,
    min_by,
    sequence,
    sha2,
    struct,
    when,
)

from shelfledger.extracts.cleaning import clean_sales_lines, clean_stock_lines
from shelfledger.functions.brands import brand_of_product, normalize_brand
from shelfledger.functions.text import squash
from shelfledger.operators.components import find_components_by_key
from shelfledger.operators.grouping import get_mode_per_key, union_all
from shelfledger.operators.lookup import join_aggregate
from shelfledger.runtime import materialize
from shelfledger.settings import DEFAULT_RULES, UNKNOWN_STORE, Rules


def brand_spellings(sales_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each distinct `raw_brand` in the sales lines with its normalized brand and line count."""
    return _count_lines_by_value(sales_lines, "brand_name", "raw_brand").select(
        "raw_brand", normalize_brand(col("raw_brand"), rules).alias("brand"), "lines"
    )


def derive_product_brands(
    stock_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct `raw_name` in the stock lines with its derived brand and line count."""
    return _count_lines_by_value(stock_lines, "product_name", "raw_name").select(
        "raw_name", brand_of_product(col("raw_name"), rules).alias("brand"), "lines"
    )


def find_brand_mismatches(
    sales_lines: DataFrame, stock_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find products whose most frequent brand differs between the sales and stock lines."""

    def get_most_frequent_brand(clean_lines: DataFrame, prefix: str) -> DataFrame:
        brand_modes = get_mode_per_key(clean_lines, ["product_code"], "brand")
        return brand_modes.withColumnsRenamed(
            {"brand": f"{prefix}_brand", "rows": f"{prefix}_lines"}
        )

    return (
        get_most_frequent_brand(clean_sales_lines(sales_lines, rules), "sales")
        .join(
            get_most_frequent_brand(clean_stock_lines(stock_lines, rules), "stock"),
            "product_code",
        )
        .filter("sales_brand <> stock_brand")
        .select(
            "product_code", "sales_brand", "stock_brand", "sales_lines", "stock_lines"
        )
    )


def brand_spelling_groups(
    sales_lines: DataFrame, min_length: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster brands transitively linked at edit distance 1, and suggest each cluster's most frequent brand.

    Each brand is keyed by every pattern formed by substituting or inserting a single wildcard.
    Two brands share a pattern if and only if they are within one edit, which avoids pairwise comparison.
    Brands shorter than `min_length` are prone to false matches and remain singletons.
    """
    brands = materialize(
        brand_spellings(sales_lines, rules)
        .groupBy("brand")
        .agg(F.sum("lines").alias("lines"), sha2("brand", 256).alias("member"))
    )
    # Even positions are insertions and odd ones are substitutions. The wildcard is a tab, which never
    # occurs in a brand. Patterns are hashed so that very long brands don't inflate the shuffle.
    wildcard_positions = when(
        length("brand") >= min_length, sequence(lit(0), length("word") * 2)
    )
    patterns = (
        brands.withColumn("word", lower("brand"))
        .withColumn("slot", explode_outer(wildcard_positions))
        .selectExpr(
            "member",
            r"sha2(concat(left(word, slot div 2), '\t', substr(word, (slot + 1) div 2 + 1)), 256) as pattern",
        )
    )
    components = find_components_by_key(patterns, "member", "pattern")
    clustered_brands = materialize(brands.join(components, "member"))
    clusters = clustered_brands.groupBy("component").agg(
        min_by("brand", struct(-col("lines"), "brand")).alias("suggested_brand"),
        count("*").alias("group_size"),
    )
    return join_aggregate(clustered_brands, clusters, "component").select(
        "brand", "lines", "suggested_brand", "group_size"
    )


def resolve_store_sites(
    stores: DataFrame,
    sales_lines: DataFrame,
    stock_lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve renumbered or renamed stores to one site by transitively linking store numbers that share a name."""
    sources = [
        stores,
        clean_sales_lines(sales_lines, rules),
        clean_stock_lines(stock_lines, rules),
    ]
    name = lower(squash("store_name"))
    store_names = (
        union_all(source.select("id_store", "store_name") for source in sources)
        .distinct()
        .select(
            "id_store", when(~name.isin("", UNKNOWN_STORE.lower()), name).alias("name")
        )
    )
    sites = materialize(
        find_components_by_key(store_names, "id_store", "name")
    ).withColumnRenamed("component", "site_id")
    site_sizes = sites.groupBy("site_id").agg(count("*").alias("site_size"))
    return join_aggregate(sites, site_sizes, "site_id").select(
        "id_store", "site_id", "site_size"
    )


def _count_lines_by_value(lines: DataFrame, column: str, name: str) -> DataFrame:
    return lines.groupBy(ifnull(column, lit("")).alias(name)).agg(
        count("*").alias("lines")
    )
