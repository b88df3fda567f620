"""Numeric parsing for untrusted strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_THOUSANDS_SEPARATOR = r"(?<=[0-9]),(?=[0-9])"
_EMBEDDED_NUMBER = r"-?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def parse_decimal(column: str) -> Column:
    """Parse a single, optionally signed ASCII decimal as a double, ignoring surrounding spaces."""
    return expr(
        f"if({column} RLIKE r'{_PLAIN_DECIMAL}', try_cast({column} AS double), NULL)"
    )


def extract_first_number(column: str) -> Column:
    """Extract the first number in a string column: 35 from ``35-10``, 1234 from ``1,234*``."""
    cleaned = f"regexp_replace({column}, r'{_THOUSANDS_SEPARATOR}', '')"
    return expr(f"try_cast(regexp_substr({cleaned}, r'{_EMBEDDED_NUMBER}') AS double)")


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    return expr(f"{column} > double('-inf') AND {column} < double('inf')")
