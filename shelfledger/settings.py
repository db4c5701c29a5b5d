"""Business rules for filtering, normalizing and validating extract rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

UNKNOWN_BRAND = "UNKNOWN"
UNKNOWN_STORE = "UNKNOWN STORE"


@dataclass(frozen=True)
class Rules:
    """Cleaning rules and storage limits. The defaults describe the laptop business."""

    # Keep a row only if both of its categories contain this keyword (case-insensitive).
    category_keyword: str = "Laptop"

    # Canonical brand spellings. All other brands are converted to title case.
    brand_spellings: Sequence[str] = (
        "Lenovo",
        "Asus",
        "Acer",
        "HP",
        "Dell",
        "MSI",
        "Apple",
        "Axioo",
        "Advan",
    )

    # Stock rows have no brand column, so it is derived from the product name: use the brand of a
    # matching prefix, or fall back to the word after `product_word`.
    brand_by_name_prefix: Mapping[str, str] = field(
        default_factory=lambda: {"macbook": "Apple"}
    )
    product_word: str = "Laptop"

    # Inventory statuses that count towards each stock bucket (exact match).
    new_statuses: Sequence[str] = ("1-New",)
    faulty_statuses: Sequence[str] = ("5-Error (New)",)
    display_statuses: Sequence[str] = ("3-Show", "7-Show (Sample)")

    # Warehouse validation limits. Exceeding any limit fails the entire upload.
    max_brand_length: int = 100
    max_store_name_length: int = 255
    min_quantity: int = -(2**31)
    max_quantity: int = 2**31 - 1
    revenue_bound: int = 10**16

    @property
    def status_buckets(self) -> dict[str, list[str]]:
        """The statuses that count towards each stock measure."""
        return {
            "new_stock": list(self.new_statuses),
            "error_new_units": list(self.faulty_statuses),
            "demo_units": list(self.display_statuses),
        }


DEFAULT_RULES = Rules()
