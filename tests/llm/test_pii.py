"""Tests for PII pseudonymisation. All numbers, addresses and keys are synthetic."""

import datetime
import ipaddress
import random
import re

import pytest

from cohortwise.llm import jobs
from cohortwise.llm.pii import pseudonymise, restore
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows, data_folder, get_query_plan

KEY = "made-up key"
HEX_SECRET = "0123456789abcdef" * 2
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": [
        "+1 (017) 555-7713",
        "017-555-7713",
        "(017) 555.7713",
        "+49 30 1234567",
        "+442079460958",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ipv4": ["192.168.0.17", "255.255.255.255", "10.001.099.3"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900/01/01", "2099-12-31"],
    "email": [
        "jo.81@mail7.example.com",
        "First_Last+tag@example.org",
        "zoë.1984@example.org",
    ],
    "ipv6": ["2001:db8:0:0:8:800:200c:417a", "2001:DB8::8a2e:370:7334"],
    "mac": ["00:00:5e:00:53:af", "00-00-5E-00-53-AF"],
    "secret": [
        f'token = "{HEX_SECRET}"',
        f"API_KEY={HEX_SECRET.upper()}",
        "Bearer made-up_Value/0123456789",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "DE89370400440532013001",
    "000-12-3456",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
]
INVALID_PII += [
    "2023-02-29",
    "1899-12-31",
    "13/13/2020",
    "x4111111111111111",
    "0.4111111111111111",
    "version 4.0",
    "a@b",
]
INVALID_PII += ["key: internationalisation", "token = short1", f"commit {HEX_SECRET}"]
INVALID_PII += ["face::add", "x[2000::2]", "12:30:45"]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def get_pseudonyms(spark, values, key=KEY) -> dict[str, str]:
    docs_df = make_documents_df(spark, enumerate(values)).selectExpr(
        "text AS original", "text"
    )
    return dict(pseudonymise(docs_df, key).select("original", "text").collect())


@pytest.fixture(scope="module")
def replaced(spark):
    return get_pseudonyms(spark, [*sum(VALID_PII.values(), []), *INVALID_PII])


def test_replaces_valid_pii_preserving_format_and_ignores_invalid_values(replaced):
    assert all(
        replaced[value] != value and shape(replaced[value]) == shape(value)
        for value in sum(VALID_PII.values(), [])
    )
    assert [replaced[value] for value in INVALID_PII] == INVALID_PII


def test_pseudonyms_pass_validation(replaced):
    assert all(passes_luhn(replaced[value]) for value in VALID_PII["card"])
    for iban in (replaced[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
            == 1
        )
    assert ipaddress.ip_address(
        replaced["255.255.255.255"]
    ) and datetime.date.fromisoformat(replaced["2024-02-29"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        replaced["4111 1111 1111 1111"].replace(" ", "") == replaced["4111111111111111"]
    )
    assert (
        len(
            {
                re.sub(r"\D", "", replaced[value])[-10:]
                for value in VALID_PII["phone"][:3]
            }
        )
        == 1
    )
    year, month, day = replaced["2024-02-29"].split("-")
    assert (replaced["29.02.2024"], replaced["02/29/2024"]) == (
        f"{day}.{month}.{year}",
        f"{month}/{day}/{year}",
    )


def test_secret_pseudonyms_preserve_prefix_and_alphabet_and_match_across_prefixes(
    replaced,
):
    quoted, uppercase, header = (replaced[value] for value in VALID_PII["secret"])
    pseudonym = re.fullmatch('token = "([0-9a-f]{32})"', quoted)[1]
    assert (
        pseudonym != HEX_SECRET
        and uppercase == f"API_KEY={pseudonym.upper()}"
        and header.startswith("Bearer ")
    )
    assert replaced["00-00-5E-00-53-AF"] == replaced[
        "00:00:5e:00:53:af"
    ].upper().replace(":", "-")


def test_long_secret_is_fully_pseudonymised(spark):
    [(original, pseudonym)] = get_pseudonyms(
        spark, [f"secret={HEX_SECRET * 1_000}"]
    ).items()
    assert shape(pseudonym) == shape(original) and HEX_SECRET not in pseudonym


def test_detects_pii_regardless_of_surrounding_text(spark):
    templates = {
        "BE68 5390 0754 7034": "IBAN {} BIC MADEUPXX",
        "DE89370400440532013000": "{}, 25 EUR",
    }
    templates |= {
        "AT611904300234573201": "{} 2024",
        "4111111111111111": "key: {}",
        "5500-0000-0000-0004": "2024 {}",
    }
    pseudonyms = get_pseudonyms(
        spark,
        [
            *templates,
            *(template.format(value) for value, template in templates.items()),
        ],
    )
    for value, template in templates.items():
        assert pseudonyms[value] != value and pseudonyms[
            template.format(value)
        ] == template.format(pseudonyms[value])


def test_different_key_produces_different_pseudonyms(spark, replaced):
    assert all(
        pseudonym != replaced[value]
        for value, pseudonym in get_pseudonyms(
            spark, VALID_PII["card"], "another"
        ).items()
    )


def test_all_dates_and_single_digit_ipv4_addresses_are_permuted(spark):
    dates = [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(days))
        for days in range(73_049)
    ]
    for values in (dates, [".".join(f"{number:04d}") for number in range(10_000)]):
        mapping = get_pseudonyms(spark, values)
        assert (
            sorted(mapping.values()) == values
            and sum(original == pseudonym for original, pseudonym in mapping.items())
            < 10
        )


def test_restore_round_trips_texts_with_many_values_and_edge_case_rows(spark):
    rng = random.Random(0)
    kind_by_value = {
        value: kind for kind, values in VALID_PII.items() for value in values
    }
    samples = [
        rng.choices([*kind_by_value, *INVALID_PII], k=count)
        for count in [*range(1, 30), 3_000]
    ]
    texts = [
        "".join(
            value + rng.choice([", ", ". ", "!!", " and ", ") ", "\n"])
            for value in sample
        )
        for sample in samples
    ]
    rows = [*enumerate(texts), *[(None, text) for text in EDGE_CASE_TEXTS * 2]]
    pseudonymised_df = pseudonymise(
        corpora.with_clashing_columns(make_documents_df(spark, rows)), KEY
    )

    expected = [
        (doc_id, [kind_by_value[value] for value in sample if value in kind_by_value])
        for doc_id, sample in enumerate(samples)
    ]
    assert_rows(
        pseudonymised_df.select("doc_id", "pseudonyms.kind"),
        expected + [(None, [])] * (2 * len(EDGE_CASE_TEXTS)),
    )
    assert_rows(
        corpora.collect_without_colliding_columns(
            restore(pseudonymised_df, KEY)
        ).select(["doc_id", "text"]),
        rows,
    )


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert pseudonymise(make_documents_df(spark, {}), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(make_documents_df(spark, {}), "")


def test_job_replaces_cards_emails_and_phones_without_python_udfs_or_shuffle(spark):
    source = data_folder("sf0.01")
    pseudonymised_df = jobs.pseudonymised_documents(spark, source)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_query_plan(pseudonymised_df)
    )
    docs_df = jobs.read_table(spark, source, "documents")
    before, after = (
        " ".join(row.text for row in df.collect()) for df in (docs_df, pseudonymised_df)
    )
    pii_values = re.findall(r"\S+@\S+|\+1 \(\d+\) [\d-]+", before)
    pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", before))
    assert (
        len(pii_values) > 20
        and len(before) == len(after)
        and not any(value in after for value in pii_values)
    )
