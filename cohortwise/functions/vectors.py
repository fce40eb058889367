"""Convert numeric vectors between Spark and NumPy. Model inputs are stored in columns named ``x_<feature>``."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import quoted
from cohortwise.runtime import register_cleanup

MAX_MODEL_BYTES = 512 << 20


def input_columns(features: Sequence[str]) -> list[str]:
    return [f"x_{feature}" for feature in features]


def number_array(columns: Sequence[str]) -> Column:
    """Pack columns into one ``array<double>``."""
    elements_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def input_array(features: Sequence[str]) -> Column:
    """Pack the input columns of the given features into one ``array<double>``."""
    return number_array(input_columns(features))


def apply_matrix_udf(
    columns: Sequence[str], matrix_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to Arrow batches of the given columns, returning one array per row.

    The function and the model it captures are broadcast after a size check.
    If embedded in the expression, the model would be rehashed by every optimiser rule.
    """
    pickled = cloudpickle.dumps(matrix_fn)
    if len(pickled) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled):,} bytes is too large to send to every executor"
        )
    broadcast_fn = SparkContext.getOrCreate().broadcast(pickled)
    register_cleanup(broadcast_fn.destroy)

    @F.arrow_udf("array<double>")
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = pickle.loads(broadcast_fn.value)
        for batch in batches:
            yield from_matrix(function(to_matrix(batch, len(columns))))

    return apply_model(number_array(columns))


def posexplode_sql(array_expr: str, pos_col: str, value_col: str) -> str:
    """Build SQL to explode a UDF's array result. A non-outer explode would call the UDF again to test for emptiness."""
    return f"posexplode_outer({array_expr}) AS ({pos_col}, {value_col})"


def to_matrix(batch: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow batch of equal-length arrays to a matrix. Nulls become NaN."""
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in bounds. NumPy's wrap mode is twice as fast as its raise mode."""
    return values.take(places, mode="wrap")


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
