"""Strict parsers for raw string values. Unexpected formats, including whitespace-padded values, yield null."""

import string
from collections.abc import Iterable

MONEY_TYPE = "DECIMAL(12,2)"

_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?: Z| UTC)?\z"
_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_AMOUNT_PATTERN = r"\A-?\d{1,9}(?:\.\d+)?\z"


def read_time(text: str) -> str:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff][ Z| UTC]` as a TIMESTAMP_NTZ in UTC."""
    return f"try_cast(regexp_extract({text}, r'{_TIMESTAMP_PATTERN}') AS TIMESTAMP_NTZ)"


def read_whole_number(text: str) -> str:
    """Parse an integer of one to nine digits with an optional minus sign."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def read_amount(text: str) -> str:
    """Parse an amount with an optional fractional part, rounding half away from zero to the nearest cent."""
    return (
        f"IF({text} RLIKE r'{_AMOUNT_PATTERN}', try_cast({text} AS {MONEY_TYPE}), NULL)"
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Format Python strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s++\z', '')"


def lower_case(text: str) -> str:
    """Lowercase a string, avoiding `lower` where possible: its Unicode tables take seconds to load per executor."""
    ascii_lower = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return rf"IF({text} RLIKE r'[^\p{{ASCII}}\p{{Ll}}]', lower({text}), {ascii_lower})"


def plain_amount(amount: str) -> str:
    """Format an amount without trailing fractional zeros, e.g. 2.5, 30, 0."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({amount} AS STRING)))"
