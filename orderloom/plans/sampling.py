"""Customer-level sampling to populate a development environment with complete order histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.batch_job import DEFAULTS, BatchSettings, TaskReport, ingest_bronze
from orderloom.tables import Namespace

_HASH_BUCKETS = 2**32


def sample_customers(orders: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all orders for approximately `fraction` of the customers, without a shuffle.

    A customer's hash bucket depends only on their ID and the seed. Row order and new rows therefore
    do not affect selection, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("long"), "customer_id"), _HASH_BUCKETS)
    return orders.filter(bucket < round(fraction * _HASH_BUCKETS))


def load_customer_sample(
    orders: DataFrame,
    namespace: Namespace,
    fraction: float,
    seed: int,
    settings: BatchSettings = DEFAULTS,
) -> TaskReport:
    """Load the sampled customers' orders into the namespace's bronze table."""
    return ingest_bronze(sample_customers(orders, fraction, seed), namespace, settings)
