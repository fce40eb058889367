import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.functions import csv_text

FIELD_PATTERN = r'"(?:[^"]|"")*"|(?:[^",\r\n]|\r(?!\n))*'
SYMBOLS = st.sampled_from(['"', '""', ',"', '",', ",", "\n", "\r\n", "\r", "a", "é"])


def parse_rfc4180(text: str) -> list[list[str]] | None:
    """Parse CSV text into records using the RFC 4180 grammar, or return None if it is malformed."""
    if not re.fullmatch(f"(?:(?>{FIELD_PATTERN})(?:,|\r?\n))*", text + "\r\n"):
        return None
    lines = [[]]
    for field, delimiter in re.findall(f"({FIELD_PATTERN})(,|\r?\n)", text + "\r\n"):
        lines[-1].append(field)
        lines += [[]] * (delimiter != ",")
    records = [line for line in lines if line not in ([], [""])]
    return [
        [field[1:-1].replace('""', '"') if '"' in field else field for field in record]
        for record in records
    ]


def parse_in_chunks(text: str, chunk_size: int) -> list[list[str]]:
    records = []
    for chunk in csv_text.read_chunks(io.BytesIO(text.encode("utf-8-sig")), chunk_size):
        n_records = len(csv_text.find_validated_record_ends(chunk))
        chunk_records = csv_text.split_records(chunk).to_pylist()
        assert len(chunk_records) == n_records
        records += chunk_records
    return records


@settings(max_examples=2_000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(SYMBOLS, max_size=12).map("".join), size=st.integers(1, 30))
def test_parsing_matches_rfc4180_for_any_chunk_size(text, size):
    if (expected := parse_rfc4180(text)) is None:
        with pytest.raises(ValueError, match="quote"):
            parse_in_chunks(text, size)
    else:
        assert parse_in_chunks(text, size) == expected
