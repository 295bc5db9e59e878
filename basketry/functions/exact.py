"""Exact arithmetic. Monetary values stay decimal in all jobs and tables and are cast to double only in results."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType


def exact_divide(dividend: str, divisor: str, scale: int) -> str:
    """Divide exactly and round half away from zero to `scale` decimal places (at most four).

    Returns null for a zero divisor. The fast path uses doubles, which are ten times faster than decimals and round
    the same way unless the quotient is very large or close to a tie. Operands may have up to four decimal places.
    """
    scaled_quotient = f"try_divide(CAST({dividend} AS DOUBLE) * {10**scale}, {divisor})"
    is_double_safe = f"abs({scaled_quotient}) < 1e9 AND abs({scaled_quotient} - rint({scaled_quotient})) < 0.4999"
    rounded = f"CAST(rint({scaled_quotient}) AS INT) * {Decimal(10) ** -scale}"
    return (
        f"IF({is_double_safe}, {rounded}, {_decimal_divide(dividend, divisor, scale)})"
    )


def mean(value: str, scale: int) -> str:
    """Build an aggregate for the exact mean of the non-null values, rounded like `exact_divide`."""
    return exact_divide(f"sum({value})", f"count({value})", scale)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns(
            {name: expr(f"CAST({name} AS DOUBLE)") for name in decimal_columns}
        )
        if decimal_columns
        else df
    )


def _decimal_divide(dividend: str, divisor: str, scale: int) -> str:
    """Divide as decimals, rounding only once.

    Decimal division already rounds, and rounding its result again would turn 0.00049996 into 0.001.
    The quotient is therefore truncated to `scale + 1` decimal places, which is exact, and then rounded.
    """
    multiplier = 10 ** (scale + 1)
    scaled_dividend = f"(CAST({dividend} AS DECIMAL(38,4)) * {multiplier})"
    decimal_divisor = f"CAST({divisor} AS DECIMAL(38,4))"
    return f"round(try_divide({scaled_dividend} - try_mod({scaled_dividend}, {decimal_divisor}), {decimal_divisor} * {multiplier}), {scale})"
