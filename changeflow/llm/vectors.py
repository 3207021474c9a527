"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, get, sort_array

from changeflow.llm.ragged import from_arrow


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # Spark sorts nulls first, and NaN above infinity.
    has_no_nulls = get(sort_array(vector), 0).isNotNull()
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return has_no_nulls & is_finite & ((min_value != 0) | (max_value != 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return from_arrow(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
