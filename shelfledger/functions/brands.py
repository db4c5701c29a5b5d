"""Derive canonical brand names from raw brand values or product names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    elt,
    ifnull,
    initcap,
    lit,
    regexp_extract,
    upper,
    when,
)

from shelfledger.functions.text import (
    WHITE_SPACE_PATTERN,
    WHITE_SPACE_RANGES,
    squash,
    title_case,
)
from shelfledger.settings import DEFAULT_RULES, UNKNOWN_BRAND, Rules

# Uppercase values that represent a missing brand.
_BLANK_BRANDS = ("", "NAN")

# Punctuation that is stripped from both ends of the brand word in a product name.
_WORD_PUNCTUATION = ".,;:()[]{}"


def normalize_brand(brand_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the brand's canonical spelling, falling back to title case, or 'UNKNOWN' if blank.

    Apply to raw values only: the string 'UNKNOWN' is treated as a regular brand and becomes 'Unknown'.
    """
    is_ascii_word = brand_name.rlike(r"^[A-Za-z]++\z")
    return _normalize_spelling(
        when(is_ascii_word, initcap(brand_name)).otherwise(
            title_case(squash(brand_name))
        ),
        rules,
    )


def brand_of_product(product_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The brand that a product name implies: 'Laptop (asus) X1' gives 'Asus'; 'UNKNOWN' if none."""
    next_word_pattern = f"{WHITE_SPACE_PATTERN}++([^{WHITE_SPACE_RANGES}/]++)"
    raw_token = regexp_extract(
        product_name, _build_prefix_pattern(rules.product_word) + next_word_pattern, 1
    )
    brand_token = btrim(raw_token, lit(_WORD_PUNCTUATION))
    prefix_matches = [
        when(product_name.rlike(_build_prefix_pattern(prefix)), brand)
        for prefix, brand in rules.brand_by_name_prefix.items()
    ]
    return _normalize_spelling(
        coalesce(*prefix_matches, title_case(brand_token)), rules
    )


def _build_prefix_pattern(prefix: str) -> str:
    """Build a regex for text that starts with `prefix`, ignoring case and extra whitespace."""
    return f"(?iu)^{WHITE_SPACE_PATTERN}*+" + f"{WHITE_SPACE_PATTERN}++".join(
        map(re.escape, prefix.split())
    )


def _normalize_spelling(brand: Column, rules: Rules) -> Column:
    """Replace a brand with its canonical spelling, if it has one.

    Unlike `when` or `coalesce`, `elt` lets Spark evaluate `brand` once for both references.
    """
    spellings = {name.upper(): name for name in rules.brand_spellings} | dict.fromkeys(
        _BLANK_BRANDS, UNKNOWN_BRAND
    )
    index = array_position(lit(list(spellings)), upper(brand)).cast("int") + 1
    return ifnull(elt(index, brand, *map(lit, spellings.values())), lit(UNKNOWN_BRAND))
