"""Format-preserving pseudonymization of PII in text, using only native Spark expressions.

Each detected value is validated and mapped by a keyed permutation to another valid value in the same
format. Equal values get the same pseudonym in every document regardless of punctuation, and distinct
values never collide, so records stay linkable without a lookup table or shuffle.

| Kind | Validation | Preserved |
| --- | --- | --- |
| `email` | has a local part and a dotted domain | the domain and each character's class |
| `iban` | check digits match | the country code and check digit validity |
| `mac` | has six pairs of hexadecimal digits | zeros and the positions of letters |
| `ipv6` | unicast or multicast address with at least three groups | same as `mac`, plus the first group |
| `date` | valid date in the years 1900 to 2099 | the format, numeric or with an English month name |
| `ipv4` | no octet exceeds 255 | the width of each octet |
| `ssn` | area, group and serial are in issuable ranges | validity of all three parts |
| `card` | passes the Luhn check, or has 16 digits | the Luhn check result |
| `phone` | has 8 to 15 digits | punctuation and the country code |
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    explode,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_char,
    transform,
    upper,
    when,
    zip_with,
)

from shelfledger.llm.date_notations import (
    DATE_FORMATS,
    detect_date_format,
    build_date_regex,
    parse_date_with_format,
)
from shelfledger.llm.feistel import FeistelCipher, let
from shelfledger.llm.support import unique_column_name

# First and last lowercase letter of each non-ASCII alphabet: three accented Latin, Greek, two Cyrillic, Armenian.
LETTER_RANGES = ("àþ", "āț", "ḁỹ", "άώ", "ая", "ѐӿ", "աֆ")


def _lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase letters in an inclusive range that round-trip through uppercase."""
    letters = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        letter
        for letter in letters
        if letter.upper() != letter == letter.upper().lower()
    )


# Each character is replaced by one from the same alphabet. Characters in no alphabet are unchanged.
NUMBER_ALPHABETS = (string.digits, string.ascii_uppercase)
MAILBOX_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    *(_lowercase_letters(*bounds) for bounds in LETTER_RANGES),
)
HEXADECIMAL_ALPHABETS = ("123456789", "abcdef")

FIRST_DAY = date(1900, 1, 1)
# Factors of 73,049, the number of days in the years 1900 to 2099.
DAY_RADICES = (17, 4297)

# Regex for each kind of PII, tried in this order.
PII_PATTERNS = {
    "email": r"[\p{LC}0-9][\p{LC}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2})",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    "mac": r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
    "ipv6": r"[23fF]\p{XDigit}{3}(?:::?\p{XDigit}{1,4}){2,7}",
    "date": build_date_regex(*DATE_FORMATS),
    "ipv4": r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,2}(?:[ -]\d{2,4}){0,3}"
    ),
}
# A match must not be part of a longer word or dotted number, though a time may follow a date. Only cased
# letters count as word characters, because scripts such as Chinese put no spaces around a value.
_BEFORE = r"(?<![\p{LC}\d])(?<!\d\.(?=\d))"
_AFTER = r"(?=T\d\d:|(?![\p{LC}\d]|\.\d))"
_ANY_PII_PATTERN = f"{_BEFORE}(?:{'|'.join(PII_PATTERNS.values())}){_AFTER}"
# Calling codes have one digit for 1 and 7, two for the listed prefixes and three otherwise.
_CALLING_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)


@dataclass(frozen=True)
class PseudonymSettings:
    """PII detection settings.

    `month_first` parses 01/02/2020 as January 2. `mistyped_cards` also pseudonymizes 16-digit numbers
    that fail the Luhn check.
    """

    month_first: bool = False
    mistyped_cards: bool = True


def pseudonymize(
    docs: DataFrame,
    key: str,
    settings: PseudonymSettings = PseudonymSettings(),
    report: str | None = "pseudonyms",
) -> DataFrame:
    """Replace PII in `text` with pseudonyms.

    If `report` is set, a column of that name lists the `kind` and new `value` of each replacement.
    Rows are processed independently, so IDs, duplicates and other columns have no effect. Null text
    stays null and has no pseudonyms. The query plan contains a digest of the key, so protect plans
    and event logs as you would the key itself.
    """
    return _replace_pii(
        docs, _FormatPreservingCipher(FeistelCipher(key), settings), report
    )


def depseudonymize(
    docs: DataFrame, key: str, settings: PseudonymSettings = PseudonymSettings()
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and settings.

    Dates are restored to the same day. If a pseudonym matches two formats, as 12/11/1950 and
    12 May 1950 each do, the restored date's zero padding or month abbreviation may differ.
    """
    return _replace_pii(
        docs,
        _FormatPreservingCipher(FeistelCipher(key, inverse=True), settings),
        report=None,
    )


def _replace_pii(
    docs: DataFrame, pii_cipher: _FormatPreservingCipher, report: str | None
) -> DataFrame:
    if not pii_cipher.cipher.key:
        raise ValueError("Pseudonyms need a secret key.")
    text = col("text")
    temp_col = unique_column_name(docs, "replaced")
    # Most texts contain no digit or "@", so they skip the more expensive regex.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(_ANY_PII_PATTERN), 0)
    ).otherwise(array())
    replacements = col(temp_col)
    segments = zip_with(
        split(text, _ANY_PII_PATTERN),
        replacements["value"],
        lambda prefix, value: concat_ws("", prefix, value),
    )
    columns = {
        "text": when(size(replacements) > 0, array_join(segments, "")).otherwise(text)
    }
    if report:
        columns[report] = F.filter(
            replacements, lambda replacement: replacement["kind"].isNotNull()
        )
    # Use a generator so the replacements are evaluated once, regardless of how the output columns are used.
    replacements_expr = explode(array(transform(matches, pii_cipher.replace)))
    return (
        docs.withColumn(temp_col, replacements_expr).withColumns(columns).drop(temp_col)
    )


@dataclass(frozen=True)
class _FormatPreservingCipher:
    """Pseudonym expressions for each kind of PII. Each evaluates to null if the value is invalid."""

    cipher: FeistelCipher
    settings: PseudonymSettings

    def replace(self, value: Column) -> Column:
        """Return a struct of a match's `kind` and new `value`. Invalid values are unchanged and have a null kind."""
        handlers: dict[str, Callable[[Column], Column]] = {
            "email": self._email,
            "iban": self._iban,
            "mac": self._mac,
            "ipv6": self._ipv6,
            "date": self._date,
            "ipv4": self._ipv4,
            "ssn": self._ssn,
            "card": self._card,
            "phone": self._phone,
        }
        branches = (
            when(
                value.rlike(f"^(?:{pattern})$"),
                _replacement_struct(lit(kind), handlers[kind](value)),
            )
            for kind, pattern in PII_PATTERNS.items()
        )
        unchanged = _replacement_struct(lit(None).cast("string"), value)
        return let(
            coalesce(*branches),
            lambda result: when(result["value"].isNotNull(), result).otherwise(
                unchanged
            ),
        )

    def _email(self, value: Column) -> Column:
        local_part = substring_index(value, "@", 1)
        domain = substring_index(value, "@", -1)
        tweak = concat(lit("email "), lower(domain))
        permuted = _rewrite_preserving_case(
            local_part, lambda text: self._permute_text(text, tweak, MAILBOX_ALPHABETS)
        )
        return concat(permuted, lit("@"), domain)

    def _iban(self, value: Column) -> Column:
        compact = F.replace(value, lit(" "))
        country = substring(compact, 1, 2)
        account = substring(compact, 5, 34)

        def build_iban(bban: Column) -> Column:
            check_digits = 98 - _modulo_97(concat(bban, country, lit("00")))
            return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

        pseudonym = let(
            self._permute_text(account, concat(lit("iban "), country)), build_iban
        )
        return when(
            build_iban(account) == compact,
            _replace_preserving_format(value, pseudonym, "A-Z0-9"),
        )

    def _mac(self, value: Column) -> Column:
        return self._permute_hexadecimal(value, lit("mac"))

    def _ipv6(self, value: Column) -> Column:
        """Pseudonymize an IPv6 address that has eight groups, or fewer groups and one `::`.

        Matches without a digit are skipped because they are more likely identifiers in source code.
        """
        num_groups = size(split(value, ":+"))
        num_double_colons = regexp_count(value, lit("::"))
        pseudonym = concat(
            substring(value, 1, 4),
            self._permute_hexadecimal(substr(value, lit(5)), lit("ipv6")),
        )
        return when(
            (num_double_colons == (num_groups < 8).cast("int")) & value.rlike(r"\d"),
            pseudonym,
        )

    def _date(self, value: Column) -> Column:
        high, low = DAY_RADICES

        def permute_day(day: Column) -> Column:
            symbols = self.cipher.permute(
                array(floor(day / low), day % low), lit([high, low]), lit("date")
            )
            new_date = let(
                symbols, lambda pair: date_add(lit(FIRST_DAY), pair[0] * low + pair[1])
            )
            return when(day.between(0, high * low - 1), new_date)

        def rewrite_date(fmt: Column) -> Column:
            return to_char(
                let(
                    datediff(parse_date_with_format(value, fmt), lit(FIRST_DAY)),
                    permute_day,
                ),
                fmt,
            )

        return let(detect_date_format(value, self.settings.month_first), rewrite_date)

    def _ipv4(self, value: Column) -> Column:
        octets = split(value, r"\.").cast("array<int>")
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        offsets = zip_with(octets, lower_bounds, lambda octet, base: octet - base)
        symbols = self.cipher.permute(offsets, radices, lit("ipv4"))
        new_octets = zip_with(
            symbols, lower_bounds, lambda symbol, base: (symbol + base).cast("string")
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    def _ssn(self, value: Column) -> Column:
        """Pseudonymize an SSN within the valid ranges: area 1-899 except 666, group 1-99 and serial 1-9999."""
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

        def format_ssn(permuted: Column) -> Column:
            new_area = permuted[0] + when(permuted[0] >= 665, 2).otherwise(1)
            return format_string(
                "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
            )

        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return when(
            is_valid,
            let(
                self.cipher.permute(symbols, lit([898, 99, 9999]), lit("ssn")),
                format_ssn,
            ),
        )

    def _card(self, value: Column) -> Column:
        digits = _extract_digits(value)

        def append_check_digit(payload: Column) -> Column:
            return concat(
                payload,
                pmod(
                    _luhn_checksum(digits) - _luhn_checksum(concat(payload, lit("0"))),
                    10,
                ).cast("string"),
            )

        pseudonym = let(
            self._permute_text(left(digits, length(digits) - 1), lit("card")),
            append_check_digit,
        )
        is_valid = (_luhn_checksum(digits) == 0) | (
            (length(digits) == 16) & lit(self.settings.mistyped_cards)
        )
        return when(is_valid, _replace_preserving_format(value, pseudonym))

    def _phone(self, value: Column) -> Column:
        digits = _extract_digits(value)
        calling_code = when(
            value.startswith("+"), regexp_extract(digits, _CALLING_CODE_PATTERN, 0)
        ).otherwise("")
        pseudonym = concat(
            calling_code,
            self._permute_text(substr(digits, length(calling_code) + 1), lit("phone")),
        )
        return when(
            length(digits).between(8, 15), _replace_preserving_format(value, pseudonym)
        )

    def _permute_hexadecimal(self, text: Column, tweak: Column) -> Column:
        """Permute only the nonzero hex digits, so an address stays linkable to its forms with zeros omitted."""

        def permute_nonzero(lowercase: Column) -> Column:
            permuted = self._permute_text(
                regexp_replace(lowercase, "[^1-9a-f]", ""), tweak, HEXADECIMAL_ALPHABETS
            )
            return _replace_preserving_format(lowercase, permuted, "1-9a-f")

        return _rewrite_preserving_case(text, permute_nonzero)

    def _permute_text(
        self,
        text: Column,
        tweak: Column,
        allowed_alphabets: Sequence[str] = NUMBER_ALPHABETS,
    ) -> Column:
        """Apply the keyed permutation to a string, keeping each character within its own alphabet."""
        alphabets_col = lit(list(allowed_alphabets))

        def find_alphabet(char: Column) -> Column:
            return coalesce(
                get(
                    F.filter(alphabets_col, lambda alphabet: alphabet.contains(char)), 0
                ),
                char,
            )

        def permute_chars(alphabets: Column) -> Column:
            symbols = zip_with(
                alphabets,
                _split_characters(text),
                lambda alphabet, char: position(char, alphabet) - 1,
            )
            permuted = self.cipher.permute(
                symbols, transform(alphabets, lambda alphabet: length(alphabet)), tweak
            )
            return array_join(
                zip_with(
                    alphabets,
                    permuted,
                    lambda alphabet, i: substring(alphabet, i + 1, 1),
                ),
                "",
            )

        return let(transform(_split_characters(text), find_alphabet), permute_chars)


def _replacement_struct(kind: Column, value: Column) -> Column:
    return struct(kind.alias("kind"), value.alias("value"))


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _rewrite_preserving_case(
    text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply `rewrite` to the lowercased text, then restore the original case at each position."""

    def is_upper(char: Column) -> Column:
        # A dotted capital I lowercases to two characters.
        return (lower(char) != char) & (length(lower(char)) == 1)

    lowercase = transform(
        _split_characters(text),
        lambda char: when(is_upper(char), lower(char)).otherwise(char),
    )
    new_chars = _split_characters(let(array_join(lowercase, ""), rewrite))
    cased = zip_with(
        _split_characters(text),
        new_chars,
        lambda old, new: when(is_upper(old), upper(new)).otherwise(new),
    )
    return array_join(cased, "")


def _replace_preserving_format(
    original: Column, replacement: Column, char_class: str = "0-9"
) -> Column:
    """Overwrite the characters of `original` that match `char_class` with `replacement`, preserving punctuation."""

    def replace_char(char: Column, index: Column, source: Column) -> Column:
        source_pos = regexp_count(left(original, index + 1), lit(f"[{char_class}]"))
        return when(
            char.rlike(f"[{char_class}]"), substring(source, source_pos, 1)
        ).otherwise(char)

    def replace_all(source: Column) -> Column:
        return array_join(
            transform(
                _split_characters(original),
                lambda char, i: replace_char(char, i, source),
            ),
            "",
        )

    return let(replacement, replace_all)


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        _split_characters(reverse(digits)).cast("array<int>"), weight_digit
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _modulo_97(text: Column) -> Column:
    """Return an alphanumeric string's value modulo 97, reading the letters A to Z as 10 to 35."""
    numbers = transform(
        _split_characters(text), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
