"""Display names for report sheets, rows and columns."""

BRAND_SHEET = "BRAND LEVEL"
STORE_SHEET = "SHOP LEVEL"

TOTAL_ROW_LABEL = "GRAND TOTAL"

# The brand report's columns and their display labels, in order.
BRAND_HEADERS = {
    "brand": "BRAND",
    "day_qty": "DAY Qty",
    "day_rev": "DAY Rev (IDR)",
    "mtd_qty": "MTD Qty",
    "mtd_rev": "MTD Rev (IDR)",
    "sp_qty": "SP Qty",
    "sp_rev": "SP Rev",
    "new_stock": "New",
    "error_new_units": "Error (New)",
    "demo_units": "Display",
    "stock_day": "Stock Day",
    "growth_rate": "GROWTH RATE",
}
REVENUE_COLUMNS = ("day_rev", "mtd_rev", "sp_rev")
RATIO_COLUMNS = ("stock_day", "growth_rate")

# Store report labels: the first column, the two revenue columns per brand, and the final totals group.
STORE_HEADER = "STORE NAME"
STORE_REVENUE_LABELS = ("DAY Rev", "MTD Rev")
TOTAL_GROUP = "TOTAL"

# Number of stores in the dashboard's store ranking.
TOP_STORE_COUNT = 15
