"""Normalization of free-text names. Case folding is ASCII-only and Unicode forms stay distinct."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab and no-break space.
PADDING = " \t\u00a0"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing `PADDING` characters."""
    return F.btrim(text, F.lit(PADDING))


def remove_padding(text: Column | str) -> Column:
    """Remove all `PADDING` characters from a string."""
    return F.translate(text, PADDING, "")
