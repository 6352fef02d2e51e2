"""Helpers for running Python UDFs on size-bounded slices and caching worker state across tasks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SLICE_SIZE = 2 * 2**20
_LONGEST_CACHED_KEY = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as that value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class WorkerCache(dict):
    """Memoize a function of bytes, caching results for at most `capacity` short keys.

    A full cache evicts its newer half, since frequent keys tend to appear early and are therefore
    in the older half.
    """

    def __init__(self, compute: Callable[[bytes], object], capacity: int):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: bytes):
        value = self.compute(key)
        if len(key) <= _LONGEST_CACHED_KEY:
            self[key] = value
            if len(self) > self.capacity:
                for _ in range(len(self) - self.capacity // 2):
                    self.popitem()
        return value


def iter_slices(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about `_SLICE_SIZE`, never splitting a value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_SIZE
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(offsets) if end > start)


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of whole UTF-8 texts, producing one `return_type` value per text.

    Null texts are passed as empty bytes. Spark's default of 10,000 rows per batch uses a lot of
    memory when texts are copied several times, so a byte limit is set if the session has none.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * _SLICE_SIZE)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_slices(texts, pc.binary_length(texts)):
                yield func(text_slice.to_pylist())

    text_col = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(process_batches, return_type)(
        F.coalesce(text_col.cast("binary"), F.lit(b""))
    )


def list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
