"""DataFrame helpers for batching text, broadcasting models and joining results back to the input rows."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortwise.functions.sql_text import quoted
from cohortwise.llm.arrays import byte_lengths, slice_by_size

# Maximum bytes of text a task processes at once. A longer text gets its own chunk.
MAX_CHUNK_BYTES = 2 << 20
MAX_SHARED_BYTES = 256 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_results(
    df: DataFrame, key: Column, results: DataFrame, results_key: str
) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have unique keys. Unmatched rows get nulls."""
    left_key = temp_column_name()
    right_key = temp_column_name()
    struct_col = temp_column_name()
    value_columns = [name for name in results.columns if name != results_key]
    results = results.select(
        F.col(results_key).alias(right_key), F.struct(*value_columns).alias(struct_col)
    )
    joined = df.withColumn(left_key, key).join(
        results, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in value_columns}
    ).drop(left_key, right_key, struct_col)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Its code is serialized too, so executors do not need it installed."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_SHARED_BYTES:
        raise ValueError(
            f"A {type(model).__name__} of {len(payload):,} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(_PickledPayload(payload))


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into chunks limited to ``MAX_CHUNK_BYTES`` of text."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[text]), MAX_CHUNK_BYTES):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame, values: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts, without a shuffle."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))
    broadcast_fn = share(df.sparkSession, compute)

    @F.arrow_udf(struct_type)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch), MAX_CHUNK_BYTES):
                arrays = [
                    _as_arrow(array, field.type)
                    for array, field in zip(
                        broadcast_fn.value(batch[row_slice]), fields
                    )
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its result.
    struct_col = temp_column_name()
    computed = df.withColumn(struct_col, compute_batches.asNondeterministic()(values))
    return computed.withColumns(
        {name: F.col(struct_col)[name] for name in struct_type.names}
    ).drop(struct_col)


def _as_arrow(values: pa.Array | np.ndarray, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


class _PickledPayload:
    """Wrapper that unpickles to the object serialized in ``payload``."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
