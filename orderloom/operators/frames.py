"""DataFrame helpers for controlling evaluation, checkpointing and join strategy."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from orderloom.functions.quoting import identifier
from orderloom.session import broadcast_limit, shared_folder

_WORD_BYTES = 8
_MAX_PARTITIONS_PER_TASK = 32


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into every filter that uses it, which
    would repeat an expensive parse. A generator acts as an optimization barrier.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(fields)))


def in_one_wave(rows: DataFrame) -> DataFrame:
    """Coalesce a narrow, aggregated result to about one partition per core to write fewer files."""
    spark = rows.sparkSession
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _MAX_PARTITIONS_PER_TASK
    )
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, min_partitions))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    aliased_exprs = (expr.alias(name) for name, expr in metric_exprs.items())
    return materialize(rows.observe(observation, *aliased_exprs)), observation.get


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_estimate_sql(f"{expr}.{identifier(f.name)}", f.dataType)
            for f in data_type
        )
        payload_size = " + ".join(field_sizes)
    elif isinstance(data_type, ArrayType):
        element_size = _size_estimate_sql("item", data_type.elementType)
        payload_size = (
            f"zeroifnull(aggregate({expr}, 0L, (size, item) -> size + {element_size}))"
        )
    elif isinstance(data_type, StringType | BinaryType | MapType):
        payload_size = f"zeroifnull(octet_length(string({expr})))"
    else:
        payload_size = "0"
    return f"{_WORD_BYTES}L + {payload_size}"


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the total in-memory size of the schema's columns."""
    row_size = " + ".join(
        _size_estimate_sql(identifier(field.name), field.dataType) for field in schema
    )
    return F.expr(f"zeroifnull(sum({_WORD_BYTES} + {row_size}))")


def with_join_hint(lookup: DataFrame, size_bytes: int) -> DataFrame:
    """Add a size-based hint to the lookup side of a join whose other side has hot keys.

    Up to `broadcast_limit` the lookup is broadcast, which avoids shuffling the other side. Above
    that, both sides are shuffled into a sort-merge join, where adaptive query execution splits
    skewed partitions.
    """
    return lookup.hint(
        "broadcast" if size_bytes <= broadcast_limit(lookup.sparkSession) else "merge"
    )


def prepare_lookup_with_metrics(
    lookup: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like `broadcast_if_small`, but also return aggregate metrics observed in the same pass."""
    materialized, metrics = materialize_with_metrics(
        lookup, _size=estimate_total_bytes(lookup.schema), **metric_exprs
    )
    return with_join_hint(materialized, metrics.pop("_size")), metrics


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a DataFrame and apply `with_join_hint` using its measured size."""
    return prepare_lookup_with_metrics(lookup)[0]
