"""Run NumPy and Arrow code over a column in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from litdex.shipping import ship_package

CHUNK_SIZE = 2 << 20


def utf8(text: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield row slices that split a binary or list array into chunks of about ``size`` bytes or items."""
    is_binary = pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type)
    lengths = pc.binary_length(values) if is_binary else pc.list_value_length(values)
    chunk_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def add_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
    slab_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same name; only ``inputs`` leave the JVM.

    ``compute`` receives one Arrow array per input, chunked by applying ``iter_chunks`` to the first
    input, and returns one sequence of values per new column.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks(columns[0], slab_size):
            values = compute(*(column[chunk] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Wrap the UDF in explode so that pushing down a later filter cannot make Spark evaluate it twice.
    computed = explode(array(arrow_udf(compute_batch, result_type)(*inputs)))
    temp_col = temp_column_name("computed")
    return (
        df.withColumn(temp_col, computed)
        .drop(*result_type.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame, schema: str, transform: Callable[[pa.RecordBatch], Iterator[dict]]
) -> DataFrame:
    """Flat-map each record batch with ``transform``, which yields output batches as dictionaries of columns."""
    ship_package(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for batch in batches
            for columns in transform(batch)
        )

    return df.mapInArrow(transform_partition, schema)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    n_rows = len(columns[0])
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(np.append(n_rows > 0, is_boundary))
    return starts, np.diff(starts, append=n_rows)


class BoundedCache:
    """Memoises a function of byte strings, computing it once per distinct key within a memory budget.

    When the budget is exceeded, the newer half of the entries is evicted, since frequent keys tend to appear early.
    """

    _BYTES_PER_CALL = 32 << 10

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        max_key_bytes: int = 24 << 20,
    ):
        self._compute = compute
        self._max_key_bytes = max_key_bytes
        self._keys = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each of ``keys``, computing only the cache misses."""
        encoded = keys.dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )

        key_chunks = (
            missing_keys[chunk]
            for chunk in iter_chunks(missing_keys, self._BYTES_PER_CALL)
        )
        all_values = pa.concat_arrays([self._values, *map(self._compute, key_chunks)])
        all_keys = pa.concat_arrays([self._keys, missing_keys])
        n_retained = (
            len(all_keys) // 2
            if all_keys.nbytes > self._max_key_bytes
            else len(all_keys)
        )
        self._keys, self._values = all_keys[:n_retained], all_values[:n_retained]
        # Each call allocates slightly larger arrays, so the memory pool cannot reuse the freed buffers.
        pa.default_memory_pool().release_unused()
        return all_values.take(cache_indices).take(encoded.indices)
