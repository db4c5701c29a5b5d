"""Small input tables with ties, nulls, orphaned foreign keys and malformed text.

All data is synthetic, including the deliberately corrupted cells and files.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from shelfledger import schemas
from shelfledger.reports.layout import BRAND_HEADERS, BRAND_SHEET, STORE_SHEET
from shelfledger.schemas import SALES, STOCK, Feed, Table
from tests import builders

INPUT_TABLES = (
    schemas.UPLOADS,
    SALES.lines,
    STOCK.lines,
    schemas.LANDING_FILES,
    schemas.DIM_BRAND,
    schemas.DIM_STORE,
    schemas.FACT_SALES,
    schemas.FACT_STOCK,
    schemas.SOURCE_LOG,
    schemas.REPORT_FILES,
    schemas.LEGACY_FILES,
)

# In UTF-16 the first of these sorts after the second; by code point it sorts before.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
ASTRAL = "\N{MATHEMATICAL BOLD DIGIT ONE}"

PADDING = ["", "", "", "", " ", "\t", "\xa0", "\n", "\N{IDEOGRAPHIC SPACE} "]
STORED_BRANDS = [
    "HP",
    "Dell",
    "UNKNOWN",
    "Unknown",
    "Total",
    "GRAND TOTAL",
    "Élan",
    WIDE,
    ASTRAL,
    "A.b`c <&>",
]
STORED_NAMES = [
    "Gate",
    "Gate",
    "UNKNOWN STORE",
    "GRAND TOTAL",
    'Mall, "2"',
    WIDE,
    ASTRAL,
    ASTRAL * 255,
    "x" * 256,
]
BRAND_CELLS = [
    "hp",
    "DELL",
    "Dell",
    "del l",
    "delll",
    "dall",
    "ÉLAN",
    "élann",
    "NaN",
    "UNKNOWN",
    "o'neil  4x",
    "",
    None,
]
NAME_CELLS = [
    "Gate",
    "gate",
    "Old  Quay",
    "old quay",
    "Pier\n9",
    ASTRAL * 255,
    "",
    None,
]
PRODUCT_CELLS = [
    "Laptop HP/14",
    "laptop\xa0(dell), X",
    "MACBOOKAir",
    "Laptop Macbook",
    "Laptops HP",
    "Laptop ...",
    "Laptop /x",
    "Laptop nan",
    "Laptop élan",
    "Notebook  Orbit",
    "",
    None,
]
STATUS_CELLS = [
    "1-New",
    "1-New",
    "3-Show",
    "5-Error (New)",
    "7-Show (Sample)",
    "1-new",
    "3 - Show",
    "2-Used",
    "",
    None,
]
NUMBER_CELLS = [
    "1",
    "2",
    "3",
    "-1",
    "0",
    "2.5",
    "3.5",
    "-2.5",
    "0.125",
    "0.135",
    "1e1",
    "25E-1",
    ".5",
    "+4.",
    "007",
    "1e15",
    "1,000",
    "1d",
    "NaN",
    "-",
    "",
    None,
    "2.5" + "0" * 30 + "1",
    "1e-99999999",
    "0e99",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
STORE_CELLS = [
    "1",
    "2",
    "3",
    "1",
    "2",
    "2.9",
    "0003",
    "3e0",
    "77",
    "-0.5",
    "99999999999",
    "S-1",
    "",
    None,
]
DATE_CELLS = [
    "20/05/2026",
    "20/5/2026",
    "1/5/2026",
    "31/05/2026",
    "20/04/2026",
    "21/04/2026",
    "30/03/2026",
    "29/03/2026",
    "31/02/2026",
    "20/05/26",
    "2026-05-20",
    "01/01/0000",
    None,
]
CATEGORY_CELLS = ["Laptop"] * 8 + [
    "LAPTOP  bag",
    "9 - 2 - Laptop",
    "22-Laptop",
    "Phone",
    "",
    None,
]
METRIC_CELLS = [
    1,
    2,
    2,
    2.5,
    -0.4,
    1234567.5,
    0.00125,
    "1.234,5",
    " 1.250 ",
    "1.234.567",
    "1e3",
    "pending",
    " ",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    uploads = _random_uploads(rng)
    table_rows = [
        # Omit the last upload so that its lines are orphaned.
        uploads[:-1],
        *(
            [
                line
                for upload in uploads
                if upload["feed"] is feed
                for line in upload["lines"]
            ]
            for feed in (SALES, STOCK)
        ),
        [_to_landing_file(rng, upload) for upload in uploads],
        [
            {"id": 2 * index + 1, "brand": brand}
            for index, brand in enumerate([*STORED_BRANDS, "y" * 101])
        ],
        [
            {
                "id": 20 - n,
                "id_store": n,
                "store_name": STORED_NAMES[n % len(STORED_NAMES)],
            }
            for n in range(1, 20)
        ],
        _random_facts(rng, SALES),
        _random_facts(rng, STOCK),
        _random_upload_log(rng),
        [_random_saved_report(rng, report_id) for report_id in range(1, 21)],
        [],
    ]
    return dict(zip(INPUT_TABLES, table_rows))


def _random_line(rng: random.Random, feed: Feed) -> dict:
    choices = {
        "date_text": DATE_CELLS,
        "id_store": STORE_CELLS,
        "store_name": NAME_CELLS,
        "main_category": CATEGORY_CELLS,
        "sub_category": CATEGORY_CELLS,
        "product_code": ["01", "1", "02", "", None],
        "product_name": PRODUCT_CELLS,
        "brand_name": BRAND_CELLS,
        "inventory_status": STATUS_CELLS,
        "quantity": NUMBER_CELLS,
        "revenue": NUMBER_CELLS,
    }
    cells = {name: rng.choice(choices.get(name, ["", None])) for name in feed.cells}
    return {
        name: cell and rng.choice(PADDING) + cell + rng.choice(PADDING)
        for name, cell in cells.items()
    }


def _random_uploads(rng: random.Random) -> list[dict]:
    overflow_lines = {
        3: [
            builders.make_sales_line(brand_name="b" * 101),
            builders.make_sales_line(quantity="2147483648"),
        ],
        4: [builders.make_sales_line(revenue="999999999999999")] * 11,
        6: [builders.make_sales_line(store_name="n" * 256)],
        7: [
            builders.make_sales_line(store_name="n" * 256, brand_name="Acer"),
            builders.make_sales_line(quantity="-2147483648"),
        ],
        8: [
            builders.make_stock_line(quantity="2147483647"),
            builders.make_stock_line(inventory_status="3-Show"),
        ],
    }
    uploads = []
    for upload_id in range(1, 41):
        feed = STOCK if upload_id % 3 == 2 else SALES
        lines = [_random_line(rng, feed) for _ in range(rng.choice([0, 5, 60, 60, 60]))]
        if upload_id > 30:
            lines = [
                {name: line[name] for name in feed.cells}
                for line in reversed(uploads[upload_id - 10]["lines"])
            ]
        file_stem = rng.choice(
            [
                "20260517",
                "20260531",
                "x20269931_20260329120000",
                "v2020260405",
                "latest",
            ]
        )
        overrides = {
            "feed": feed,
            "file_name": f"{file_stem}{'.CSV' if upload_id in overflow_lines else rng.choice(['.csv', '.xlsx', '.XLSM'])}",
            "uploaded_at": datetime(2026, 3, 8, 2, 30)
            + timedelta(days=rng.randrange(6)),
            "stock_date": rng.choice(
                [None, None, date(2026, 5, 17), date(2026, 5, 31)]
            ),
        }
        uploads.append(
            builders.make_upload(
                upload_id, lines + overflow_lines.get(upload_id, []), feed
            )
            | overrides
        )
    uploads[9]["header_names"] = None
    uploads[10]["header_names"] = [None, "ID Store ", *list(STOCK.headers)[2:]]
    uploads[11]["file_name"] = "sales.csv\n"
    uploads[12]["upload_type"] = "Sales"
    uploads[13]["file_name"] = "stock.xls"
    return uploads


def _to_landing_file(rng: random.Random, upload: dict) -> dict:
    column_order = rng.sample(
        range(len(upload["feed"].cells)),
        len(upload["feed"].cells) - (rng.random() < 0.1),
    )
    rows = [
        [row[index] for index in column_order] + ["note"]
        for row in builders.make_sheet_rows(upload["lines"], upload["feed"])
    ]
    if upload["file_name"].lower().endswith(".csv"):
        payload = builders.csv_bytes(rows)
    else:
        payload = builders.workbook_bytes(
            {"Data": builders.sheet_xml(rows), "About": ""}
        )
    corrupt_payloads = [None, b"", b"\xff" + payload[:99]]
    return upload | {
        "file_id": upload["upload_id"],
        "payload": rng.choice([payload] * 20 + corrupt_payloads),
    }


def _random_facts(rng: random.Random, feed: Feed) -> list[dict]:
    days = [
        date(2025, 12, 28) + timedelta(n)
        for n in range(0, 96, 1 if feed is SALES else 7)
    ]
    rows = []
    for store_id in [*range(1, 20), 404, None]:
        open_days = days[
            rng.choice([0, 0, len(days) * 3 // 4]) : rng.choice(
                [None, None, len(days) // 2]
            )
        ]
        for brand_id in rng.sample([*range(1, 20, 2), 404, None], 5):
            for day in (
                day
                for day in open_days
                if rng.random() < (0.2 if feed is SALES else 0.8)
            ):
                measures = {
                    name: rng.choice([None, -1, 0, 1, 1, 2, 3, 9])
                    for name in feed.measures
                }
                revenue = rng.choice(
                    [
                        None,
                        *map(
                            Decimal,
                            ["0", "-100.50", "100.50", "100.50", "250", "9000.49"],
                        ),
                    ]
                )
                uploaded_at = rng.choice(
                    [None, datetime(2026, 3, 8, rng.randrange(5), 30)]
                )
                keys = {
                    "id": 3 * len(rows) + 1,
                    feed.date: day,
                    "store_id": store_id,
                    "brand_id": brand_id,
                }
                rows.append(
                    keys
                    | measures
                    | {"day_revenue": revenue, "uploaded_at": uploaded_at}
                )
    return rows


def _random_upload_log(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        return datetime(2026, 3, 7) + timedelta(seconds=rng.randrange(40) * 7200.7)

    return [
        {
            "id": 500 - index,
            "upload_type": rng.choice(["sales", "sales", "stock", "unknown", None]),
            "file_name": rng.choice(["a.csv", "a.csv", "A.csv", None]),
            "rows_inserted": rng.choice([0, 4, None]),
            "rows_updated": rng.choice([0, 2, None]),
            "status": rng.choice(["success", "failed", "failed", "Failed", None]),
            "error_message": rng.choice(
                [" Lost\xa0\r\n at: x", "Missing: a", ":", "", None]
            ),
            "uploaded_at": rng.choice([None, *[random_timestamp()] * 9]),
        }
        for index in range(200)
    ]


def _random_saved_report(rng: random.Random, report_id: int) -> dict:
    def random_sheet_xml(groups: list, labels: list, num_detail_rows: int) -> str:
        names = [rng.choice(["Gate", " Quay", 7, None]) for _ in range(num_detail_rows)]
        names += rng.choice([[], ["GRAND TOTAL"], ["Grand Total", "GRAND TOTAL"]])
        body = [[name, *(rng.choice(METRIC_CELLS) for _ in labels)] for name in names]
        return builders.sheet_xml(
            [["Title"], groups, labels, [None] * len(labels) + ["note"], *body]
        )

    edited_labels = [None, "New", "growth rate"]
    brand_labels = [
        label if rng.random() < 0.9 else rng.choice(edited_labels)
        for label in BRAND_HEADERS.values()
    ]
    store_groups = ["SHOP", None, " Total ", None, " ", "TOTAL", None, None]
    first_label = rng.choice(["STORE NAME", None])
    store_labels = [
        first_label,
        "x",
        "DAY Rev",
        "MTD Rev",
        None,
        "DAY Rev",
        "MTD Rev",
        "MTD Rev ",
    ]
    sheets = {
        STORE_SHEET: random_sheet_xml(
            store_groups, store_labels, rng.choice([0, 3, 20])
        ),
        BRAND_SHEET: random_sheet_xml(
            [None, "DAY"], brand_labels, rng.choice([0, 2, 4])
        ),
    }
    payload = builders.workbook_bytes(
        {name: xml for name, xml in sheets.items() if rng.random() < 0.9}
    )
    payload = {1: None, 2: payload[:200]}.get(report_id, payload)
    return {
        "report_id": report_id,
        "file_name": "report.xlsx",
        "saved_at": builders.BASE_TIMESTAMP,
        "payload": payload,
    }
