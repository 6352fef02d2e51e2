"""Strict numeric parsing. A plain cast would also accept `NaN`, `1d` or surrounding whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*|\.\d+)"
_EXPONENT = r"(?:[eE][+-]?\d+)?"


def parse_number(
    text: Column, data_type: NumericType, *, exponent: bool = False
) -> Column:
    """Parse a string as `data_type`, returning null if malformed, non-finite or out of range."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(data_type))
    number = F.when(
        text.rlike(rf"\A{_DECIMAL}{_EXPONENT * exponent}\z"), text.try_cast(data_type)
    )
    return F.when(F.abs(number) < float("inf"), number)
