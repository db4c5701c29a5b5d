"""Tests for format-preserving, consistent, reversible pseudonymization. All names, numbers and keys are synthetic."""

from __future__ import annotations

import re
from datetime import date, timedelta
from ipaddress import IPv4Address, IPv6Address

from shelfledger.llm.pseudonyms import PseudonymSettings, pseudonymize, depseudonymize
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)

KEY = "a key for tests"
PII_SAMPLES = {
    "email": [
        "jo.smith42@mail.example.com",
        "JO.SMITH42@MAIL.EXAMPLE.COM",
        "zoë_müller+x@example.org",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
    "mac": ["00:00:5e:00:53:af", "00-00-5E-00-53-AF"],
    "ipv6": [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "fe80::1ff:fe23:4567:890a",
    ],
    "date": ["1984-02-29", "29/02/1984", "29.02.1984", "2099/12/31"],
    "ipv4": ["192.0.2.17", "10.200.99.255"],
    "ssn": ["123-45-6789", "899-01-0001"],
    "card": [
        "4111 1111 1111 1111",
        "4111111111111111",
        "3782-822463-10005",
        "4111111111111112",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+4930901820"],
}
NON_PII_TEXTS = [
    "Version 3, licence 4.0, pages 10-12, 1,000.50 in the year 1999, and me@home.",
    "No such day: 2023-02-30, 31/04/2020, 1776-07-04. No such host: 300.1.1.1, 1.2.3.4.5.",
    "Never issued: 666-12-3456. A failed check: GB83WEST12345698765432, 9780306406157. Inside: x4111111111111111y.",
    "Not a day: 30 February 2020, May 32, 2020, 5 Mayors 2020, 13/13/2020. No address: face::add::bed, 2001:12:30.",
]


def pseudonymize_texts(spark, texts: list, key: str = KEY, **options) -> list:
    result_df = pseudonymize(
        make_documents_df(spark, enumerate(texts)), key, PseudonymSettings(**options)
    )
    return sorted(result_df.collect())


def shape(text: str) -> str:
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(terms) % 10 == 0


def test_pseudonyms_are_format_preserving_valid_and_consistent(spark):
    samples = [
        (pii_type, value)
        for pii_type, values in PII_SAMPLES.items()
        for value in values
    ]
    pseudonyms = {pii_type: [] for pii_type in PII_SAMPLES}
    for (pii_type, value), row in zip(
        samples,
        pseudonymize_texts(
            spark, [f"See {value}. Or ({value})!" for _, value in samples]
        ),
    ):
        pseudonym = row.pseudonyms[0].value
        assert (
            row.pseudonyms == [(pii_type, pseudonym)] * 2
            and row.text == f"See {pseudonym}. Or ({pseudonym})!"
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)
        pseudonyms[pii_type].append(pseudonym)

    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1] and pseudonyms[
        "email"
    ][0].endswith("@mail.example.com")
    assert pseudonyms["iban"][0].replace(" ", "") == pseudonyms["iban"][1]
    assert all(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        for iban in pseudonyms["iban"][1:]
    )
    assert [
        date.fromisoformat(pseudonyms["date"][0]).strftime(fmt)
        for fmt in ("%d/%m/%Y", "%d.%m.%Y")
    ] == pseudonyms["date"][1:3]
    assert [str(IPv4Address(address)) for address in pseudonyms["ipv4"]] == pseudonyms[
        "ipv4"
    ]
    assert (
        IPv6Address(pseudonyms["ipv6"][0]) == IPv6Address(pseudonyms["ipv6"][1])
        and IPv6Address(pseudonyms["ipv6"][2]).is_link_local
    )
    assert pseudonyms["mac"][0].upper().replace(":", "-") == pseudonyms["mac"][1]
    assert extract_digits(pseudonyms["card"][0]) == pseudonyms["card"][1]
    assert [passes_luhn(number) for number in pseudonyms["card"]] == [
        True,
        True,
        True,
        False,
    ]
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )
    assert [number[:3] for number in pseudonyms["phone"][2:]] == ["+44", "+49"]


def test_pseudonymization_is_a_reversible_keyed_permutation(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 97)
    ]
    other_values = [value for values in PII_SAMPLES.values() for value in values] + [
        f"{area}-07-0042" for area in range(600, 700)
    ]
    texts = [" and ".join(values) for values in (addresses, dates, other_values)]
    pseudonymized = [row.text for row in pseudonymize_texts(spark, texts)]

    permuted = pseudonymized[0].split(" and ")
    assert (
        sorted(permuted) == addresses and sum(map(str.__eq__, permuted, addresses)) < 10
    )
    assert collect_sorted(
        depseudonymize(make_documents_df(spark, enumerate(pseudonymized)), KEY),
        "doc_id",
        "text",
    ) == list(enumerate(texts))
    assert (
        pseudonymize_texts(spark, texts[2:], key="another key")[0].text
        != pseudonymized[2]
    )


def test_date_pseudonym_is_consistent_across_formats(spark):
    def format_date_variants(day: date) -> str:
        unpadded = f"{day.day}/{day.month}/{day.year}; {day.day}.{day.month}.{day.year}"
        with_month_name = (
            f"{day.day} {month} {day.year}; {month} {day.day}, {day.year}"
            for month in f"{day:%B %b}".split()
        )
        return "; ".join([str(day), unpadded, f"{day:%d-%b-%Y}", *with_month_name])

    # "May" is its own abbreviation, and two-digit days and months don't show whether they are zero-padded.
    dates = [date(1984, month, 7) for month in range(1, 13) if month != 5]
    for day, row in zip(
        dates, pseudonymize_texts(spark, [format_date_variants(day) for day in dates])
    ):
        assert (
            row.text
            == format_date_variants(date.fromisoformat(row.text[:10]))
            != format_date_variants(day)
        )


def test_pseudonymizes_non_ascii_emails_and_values_without_surrounding_spaces(spark):
    local_parts = ["δημήτρη", "ΣΟΦΊΑ", "łżś", "ёїє", "արամ", "ễệạ", "İpek"]
    texts = [f"{local_part}@example.org" for local_part in local_parts]
    texts += [
        "jo@example.org",
        "202-555-0143",
        "请联系jo@example.org或致电202-555-0143。",
    ]
    pseudonymized = [row.text for row in pseudonymize_texts(spark, texts)]
    assert all(
        actual != original and shape(actual) == shape(original)
        for actual, original in zip(pseudonymized, texts)
    )
    assert pseudonymized[-1] == f"请联系{pseudonymized[-3]}或致电{pseudonymized[-2]}。"
    assert collect_sorted(
        depseudonymize(make_documents_df(spark, enumerate(pseudonymized)), KEY),
        "doc_id",
        "text",
    ) == list(enumerate(texts))


def test_settings_control_date_order_and_card_validation(spark):
    texts = ["02/29/1984", "1984-02-29", "4111111111111112"]
    us_date, iso_date, card = (
        row.text
        for row in pseudonymize_texts(
            spark, texts, month_first=True, mistyped_cards=False
        )
    )
    assert us_date == f"{date.fromisoformat(iso_date):%m/%d/%Y}" != texts[0]
    assert card == texts[2]


def test_non_pii_and_edge_case_rows_are_unchanged_and_plan_has_no_python_udf_or_shuffle(
    spark,
):
    rows = [
        *enumerate(NON_PII_TEXTS),
        (None, None),
        (7, ""),
        (7, ""),
        (8, "1" * 10**5),
        (9, "a." * 10**5 + "@"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted(pseudonymize(docs_df, KEY, report=None)) == collect_sorted(
        docs_df
    )
    plan = get_physical_plan(
        pseudonymize(spark.range(1).selectExpr("string(id) as text"), KEY)
    )
    assert not re.search(f"Python|Arrow|Exchange|{KEY}", plan)


def test_detects_pii_at_end_of_very_long_text(spark):
    (row,) = pseudonymize_texts(spark, ["word " * 300_000 + "192.0.2.17"])
    assert row.text == "word " * 300_000 + row.pseudonyms[0].value
