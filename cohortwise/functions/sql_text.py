"""Format identifiers and literals as SQL.

Transformations over dozens of columns use SQL expression strings. Each costs one call into the JVM,
whereas the same expression built from Column objects costs dozens.
"""

import math
import re
from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote a column name, so that spaces, dots and keywords are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or double as a SQL literal that Spark parses back to exactly the same value."""
    if isinstance(value, str):
        safe_match = re.fullmatch(r"[A-Za-z0-9_ ./+-]*", value)
        return (
            f"'{value}'" if safe_match else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def array_literal(values: Iterable[str | float]) -> str:
    return f"array({', '.join(map(literal, values))})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum expressions as a balanced tree. A long chain of additions can overflow the JVM's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
