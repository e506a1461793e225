"""Arrow helpers for running vectorised text processing in Spark tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target chunk size. Texts are never split, so a long text can exceed it.
CHUNK_BYTES = 1024 * 1024

# Spark's default of 64 MB per Arrow batch suits narrow rows. With text input, and output several
# times larger, each Python worker would hold hundreds of megabytes.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

Columns = Mapping[str, object]


def make_arrow_udf(
    func: Callable[..., Columns], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the given ``schema``.

    ``func`` receives one Arrow array per argument, chunked by the size of the first argument, and
    returns one value per row for each field.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_arrow_batch_size(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*(array[chunk] for array in arrays)), arrow_schema
            ).to_struct_array()
            for chunk in chunk_slices(arrays[0], chunk_bytes)
        ]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks sized by column ``by``. Each may produce any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_arrow_batch_size(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[by], CHUNK_BYTES):
                yield _to_record_batch(func(batch[chunk]), arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(apply, spark_schema)


def chunk_slices(values: pa.Array, chunk_size: int) -> list[slice]:
    """Return consecutive slices of texts or lists, each about ``chunk_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // chunk_size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    ]


def to_utf8_buffer(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts``, each followed by ``suffix``, and return the byte buffer and offsets.

    Nulls are treated as empty strings.
    """
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(suffix, binary_type),
        pa.scalar(b"", binary_type),
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
