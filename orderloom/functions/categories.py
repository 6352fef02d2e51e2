"""The built-in mapping from product name to category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Categories = Mapping[str, Sequence[str]]

# Maps each category to its product names, which must match exactly.
BUILT_IN_CATEGORIES: Categories = {
    "Computing": ("Laptop", "Tablet"),
    "Peripherals": ("Monitor", "Webcam"),
    "Accessories": ("Mouse", "Keyboard", "Headset"),
}
OTHER = "Other"


def map_category(
    name: Column,
    categories: Categories = BUILT_IN_CATEGORIES,
    default: str | None = OTHER,
) -> Column:
    """Return the first category with an exact match for `name`; `default` if unmatched or null."""
    name = name.cast("string")
    matches = [F.when(name.isin(*names), label) for label, names in categories.items()]
    return F.coalesce(*matches, F.lit(default).cast("string"))
