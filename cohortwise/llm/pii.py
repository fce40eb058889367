"""Format-preserving PII pseudonymisation, using a keyed Feistel network built from native column expressions.

Each format parses a valid value into *cells*, the digits of a mixed-radix number. The network permutes the space
of cell values, and the format renders the result with the original separators. A card number therefore maps
to another valid card number, and a date to another date. The mapping is deterministic and collision-free: equal
values get the same pseudonym across documents, regardless of punctuation. It needs no lookup table
and no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.frames import column, temp_column_name

FEISTEL_ROUNDS = 10

# A match must not start or end inside a word or a dotted number. A date may be followed by a time.
START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.(?=\d))"
END_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z0-9]|\.\d)"

# Card numbers in one, four or three groups. A year preceding a hyphenated number is not matched as its first group.
CARD_PATTERNS = (
    r"\d{13,19}",
    r"\d{4}(?! \d{4}(?:-\d{4}){3})(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
)

# North American numbers, and international numbers with and without a parenthesized area code.
PHONE_PATTERNS = (
    r"(?:\+[1-9]\d{0,2}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+[1-9]\d{0,2} ?\(\d{1,4}\)(?:[ .-]?\d){6,11}",
    r"\+[1-9](?:[ .-]?\d){7,14}",
)

# Country codes by IBAN length (ISO 13616). The length keeps a match from running into the next word.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
IBAN_PATTERNS = (
    *(
        rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# A secret follows a label or issuer prefix and has at least 16 characters, including a letter and a digit.
SECRET_LABEL_PATTERN = (
    r"""(?i:(?:api[_-]?)?key|token|secret|passw(?:or)?d)["']? {0,8}[=:] {0,8}["']?"""
    r"|Bearer |AKIA|gh[opsur]_|[rs]k_live_|xox[abp]-"
)
SECRET_PATTERN = r"(?=[\w+/-]*?[A-Za-z])(?=[\w+/-]*?\d)[\w+/-]{16,}+"

# Public IPv6 addresses after their first digit (full or zero-compressed), and MAC addresses.
HEX = "[0-9A-Fa-f]"
IPV6_SUFFIX_PATTERN = rf"{HEX}{{3}}(?:(?::{HEX}{{1,4}}){{7}}|(?::{HEX}{{1,4}}){{1,5}}:(?::{HEX}{{1,4}}){{1,5}})"
MAC_ADDRESS_PATTERN = rf"{HEX}{{2}}(?:(?::{HEX}{{2}}){{5}}|(?:-{HEX}{{2}}){{5}})"

# Characters are permuted within these ranges, listed in ascending order. HEX_RANGES keeps hexadecimal values valid.
ALPHANUMERIC = "[A-Za-z0-9]"
ALPHANUMERIC_RANGES = ("09", "AZ", "az")
HEX_RANGES = ("09", "AF", "GZ", "af", "gz")

# The years 1900 to 2099 span 73,049 = 17 * 4297 days, so two cells encode the range exactly.
EPOCH_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its codec. ``read`` parses a match into cells (null if invalid); ``write`` is its inverse."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _cell(digit: Column, radix: Column | int) -> Column:
    return F.struct(digit.cast("int").alias("digit"), F.lit(radix).alias("radix"))


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _decimal_cells(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _cell(digit, 10))


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of a pattern with the n-th replacement."""
    segments = F.split(value, pattern)
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, new: F.concat_ws("", segment, new.cast("string")),
        ),
        "",
    )


def _replace_digit_groups(value: Column, numbers: Column) -> Column:
    """Replace each group of digits with a number, zero-padded to the group's width."""
    padded = F.zip_with(
        _extract_matches(value, r"\d+"),
        numbers,
        lambda old, new: F.lpad(new, F.length(old), F.lit("0")),
    )
    return _replace_matches(value, r"\d+", padded)


def _luhn_remainder(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits),
        lambda d, i: F.when((i % 2 == 1) & (d < 9), d * 2 % 9).otherwise(d),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit) % 10


def _read_card(value: Column) -> Column:
    digits = _extract_integers(value)
    return F.when(
        _luhn_remainder(digits) == 0,
        _decimal_cells(F.slice(digits, 2, F.size(digits) - 2)),
    )


def _write_card(value: Column, digits: Column) -> Column:
    """Render a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    payload = F.concat(F.slice(_extract_integers(value), 1, 1), digits)
    return _replace_matches(
        value,
        r"\d",
        F.array_append(
            payload, (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
        ),
    )


def _write_iban(value: Column, digits: Column) -> Column:
    """Render an IBAN, preserving its letters and recomputing the two check digits."""
    country = F.substring(value, 1, 2)
    account = _replace_matches(F.substr(value, F.lit(5)), r"\d", digits)
    chars = _extract_matches(F.concat(account, country, F.lit("00")), r"\w")
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.concat(country, F.lpad(98 - remainder, 2, "0"), account)


def _read_iban(value: Column) -> Column:
    digits = _extract_integers(F.substr(value, F.lit(5)))
    return F.when(_write_iban(value, digits) == value, _decimal_cells(digits))


def _read_phone(value: Column) -> Column:
    """Parse at most the last ten digits, so a number gets the same pseudonym with or without its country code."""
    digits = _extract_integers(value)
    n_changed = F.least(F.size(digits) - value.startswith("+").cast("int"), F.lit(10))
    return _decimal_cells(F.slice(digits, -n_changed, n_changed))


def _write_phone(value: Column, digits: Column) -> Column:
    old_digits = _extract_integers(value)
    return _replace_matches(
        value,
        r"\d",
        F.concat(F.slice(old_digits, 1, F.size(old_digits) - F.size(digits)), digits),
    )


def _read_ssn(value: Column) -> Column:
    """Parse and validate an SSN. No part may be zero, and the area cannot be 666 or above 899."""
    area, group, serial = (_extract_integers(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area = area - 1 - (area > 666).cast("int")
    return F.when(
        is_valid,
        F.array(_cell(area, 898), _cell(group - 1, 99), _cell(serial - 1, 9999)),
    )


def _write_ssn(value: Column, digits: Column) -> Column:
    return _replace_digit_groups(
        value,
        F.array(
            digits[0] + 1 + (digits[0] >= 665).cast("int"), digits[1] + 1, digits[2] + 1
        ),
    )


def _octet_lower_bound(octet: Column) -> Column:
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _read_ipv4(value: Column) -> Column:
    """Parse an IPv4 address into cells that preserve each octet's digit count."""

    def to_cell(octet: Column) -> Column:
        return _cell(
            octet - _octet_lower_bound(octet),
            F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    octets = _extract_integers(value, r"\d+")
    return F.when(F.array_max(octets) <= 255, F.transform(octets, to_cell))


def _write_ipv4(value: Column, digits: Column) -> Column:
    return _replace_digit_groups(
        value,
        F.zip_with(
            _extract_integers(value, r"\d+"),
            digits,
            lambda old, new: _octet_lower_bound(old) + new,
        ),
    )


def _read_date(layout: str, value: Column) -> Column:
    parts = [
        F.substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    epoch_day = F.datediff(
        F.concat_ws("-", *parts).try_cast("date"), F.lit(EPOCH_DATE).cast("date")
    )
    high, low = DAY_RADICES
    return F.when(
        epoch_day.between(0, high * low - 1),
        F.array(_cell(F.floor(epoch_day / low), high), _cell(epoch_day % low, low)),
    )


def _write_date(layout: str, _: Column, digits: Column) -> Column:
    date = F.date_add(
        F.lit(EPOCH_DATE).cast("date"), digits[0] * DAY_RADICES[1] + digits[1]
    ).cast("string")
    template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
    return F.regexp_replace(date, r"(\d+)-(\d+)-(\d+)", template)


def date_format(layout: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099. ``layout`` consists of ``yyyy``, ``MM``, ``dd`` and separators."""
    pattern = re.sub("[yMd]", r"\\d", re.escape(layout))
    return PiiFormat(
        "date", pattern, partial(_read_date, layout), partial(_write_date, layout)
    )


def _char_range(char: Column, ranges: Sequence[str]) -> tuple[Column, Column]:
    """Return the first code point and the size of the range containing ``char``."""
    starts = [F.when(F.ascii(char) <= ord(last), ord(first)) for first, last in ranges]
    sizes = [
        F.when(F.ascii(char) <= ord(last), ord(last) - ord(first) + 1)
        for first, last in ranges
    ]
    return F.coalesce(*starts), F.coalesce(*sizes)


def _read_alphanumeric(ranges: Sequence[str], value: Column) -> Column:
    def to_cell(char: Column) -> Column:
        start, size = _char_range(char, ranges)
        return _cell(F.ascii(char) - start, size)

    return F.transform(_extract_matches(value, ALPHANUMERIC), to_cell)


def _write_alphanumeric(ranges: Sequence[str], value: Column, digits: Column) -> Column:
    chars = F.zip_with(
        _extract_matches(value, ALPHANUMERIC),
        digits,
        lambda old, new: F.char(_char_range(old, ranges)[0] + new),
    )
    return _replace_matches(value, ALPHANUMERIC, chars)


def _read_email(value: Column) -> Column:
    """Parse an email's local part. ASCII letters map to letters of the same case, and digits map to digits."""
    return _read_alphanumeric(ALPHANUMERIC_RANGES, F.substring_index(value, "@", 1))


def _write_email(value: Column, digits: Column) -> Column:
    local_part = _write_alphanumeric(
        ALPHANUMERIC_RANGES, F.substring_index(value, "@", 1), digits
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def code_format(kind: str, code_pattern: str, prefix_pattern: str = "") -> PiiFormat:
    """Build a format for codes that match ``code_pattern`` after ``prefix_pattern``. The prefix is left unchanged.

    Digits map to digits and letters keep their case. A-F map to A-F, so hexadecimal values remain valid.
    Codes with the same characters are pseudonymised consistently, regardless of prefix, case and separators.
    """
    anchored_prefix = f"^(?:{prefix_pattern})"

    def read(value: Column) -> Column:
        return _read_alphanumeric(
            HEX_RANGES, F.regexp_replace(value, anchored_prefix, "")
        )

    def write(value: Column, digits: Column) -> Column:
        rewritten = _write_alphanumeric(
            HEX_RANGES, F.regexp_replace(value, anchored_prefix, ""), digits
        )
        return F.concat(F.regexp_extract(value, anchored_prefix, 0), rewritten)

    return PiiFormat(kind, f"(?:{prefix_pattern})(?:{code_pattern})", read, write)


# Order matters: the first matching pattern takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+\p{L}-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
        _read_email,
        _write_email,
    ),
    code_format("secret", SECRET_PATTERN, SECRET_LABEL_PATTERN),
    code_format("ipv6", IPV6_SUFFIX_PATTERN, "[23]"),
    code_format("mac", MAC_ADDRESS_PATTERN),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(IBAN_PATTERNS)})",
        _read_iban,
        _write_iban,
    ),
    PiiFormat("card", "|".join(CARD_PATTERNS), _read_card, _write_card),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ipv4, _write_ipv4),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn),
    *map(date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    PiiFormat("phone", "|".join(PHONE_PATTERNS), _read_phone, _write_phone),
)


def pseudonymise(
    docs: DataFrame,
    key: str,
    text: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
) -> DataFrame:
    """Replace the PII in ``text``, and add ``pseudonyms`` (kind and value, in order) and ``n_pseudonyms``.

    Text length is preserved. False positives are left unchanged, such as a card number or IBAN with an invalid
    check digit, February 30, an octet above 255, or a hash without a label like ``token =``. Long texts are not
    truncated. Nulls pass through, and null or empty texts have no pseudonyms. All rows are preserved, including
    duplicates, and existing columns are kept unless an output column overwrites them. Empty input produces empty output.

    Anyone with ``key`` can ``restore`` the text. The key appears in the query plan, so treat plans and event logs
    as equally sensitive, or redact it with ``spark.sql.redaction.string.regex``.
    """
    return _replace_pii(docs, text, formats, partial(_feistel, key, 1))


def restore(
    docs: DataFrame,
    key: str,
    text: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
) -> DataFrame:
    """Reverse ``pseudonymise``. The resulting ``pseudonyms`` column lists the original values."""
    return _replace_pii(docs, text, formats, partial(_feistel, key, -1))


def _feistel(key: str, direction: int, kind: Column, cells: Column) -> Column:
    """Encrypt or decrypt cells. Rounds alternately shift the even and odd cells by a keyed hash of the other half."""
    if not key:
        raise ValueError("The key must not be empty")
    tweak = F.concat_ws(",", kind, cells["radix"].cast("array<string>"))

    def apply_round(digits: Column, round_index: Column) -> Column:
        other_half = F.filter(digits, lambda _, i: i % 2 != round_index % 2).cast(
            "array<string>"
        )

        def shift_half(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat(digest, i.cast("string")), 256), 1, 15),
                    16,
                    10,
                )
                shifted = F.pmod(
                    digit + direction * shift.cast("bigint"), F.get(cells, i)["radix"]
                ).cast("int")
                return F.when(i % 2 == round_index % 2, shifted).otherwise(digit)

            return F.transform(digits, shift_digit)

        # Bind the digest as a lambda argument so the other half is hashed once rather than once per cell.
        digest = F.sha2(
            F.concat_ws("|", F.lit(key), tweak, round_index.cast("string"), other_half),
            256,
        )
        return F.transform(F.array(digest), shift_half)[0]

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), cells["digit"], apply_round
    )


def _replace_pii(
    docs: DataFrame, text: str, formats: Sequence[PiiFormat], cipher: Callable
) -> DataFrame:
    def dispatch_by_format(
        match: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return F.coalesce(
            *[
                F.when(match["format"] == i, build_expr(fmt))
                for i, fmt in enumerate(formats)
            ]
        )

    def detect_format(value: Column) -> Column:
        candidates = [
            F.when(value.rlike(f"^(?:{fmt.pattern})$"), i)
            for i, fmt in enumerate(formats)
        ]
        return F.struct(value.alias("old"), F.coalesce(*candidates).alias("format"))

    def parse_match(match: Column) -> Column:
        kind = dispatch_by_format(match, lambda fmt: F.lit(fmt.kind))
        cells = dispatch_by_format(match, lambda fmt: fmt.read(match["old"]))
        return _struct(old=match["old"], format=match["format"], kind=kind, cells=cells)

    def apply_cipher(match: Column) -> Column:
        digits = F.when(
            match["cells"].isNotNull(), cipher(match["kind"], match["cells"])
        )
        return _struct(
            old=match["old"], format=match["format"], kind=match["kind"], digits=digits
        )

    def render_replacement(match: Column) -> Column:
        replacement = F.when(
            match["digits"].isNotNull(),
            dispatch_by_format(
                match, lambda fmt: fmt.write(match["old"], match["digits"])
            ),
        )
        return _struct(old=match["old"], kind=match["kind"], new=replacement)

    pattern = (
        f"{START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){END_BOUNDARY}"
    )
    original = column(text).cast("string")
    matches_col = temp_column_name()
    matches = _extract_matches(F.coalesce(original, F.lit("")), pattern)
    for step in (detect_format, parse_match, apply_cipher, render_replacement):
        matches = F.transform(matches, step)

    valid_matches = F.filter(matches_col, lambda match: match["new"].isNotNull())
    rewritten = _replace_matches(
        original,
        pattern,
        F.transform(matches_col, lambda match: F.coalesce(match["new"], match["old"])),
    )
    output_columns = {
        text: F.when(F.size(valid_matches) > 0, rewritten).otherwise(original),
        "n_pseudonyms": F.size(valid_matches).cast("bigint"),
        "pseudonyms": F.transform(
            valid_matches, lambda match: _struct(kind=match["kind"], value=match["new"])
        ),
    }
    return (
        docs.withColumn(matches_col, matches)
        .withColumns(output_columns)
        .drop(matches_col)
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
