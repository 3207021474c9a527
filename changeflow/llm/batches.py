"""Split Arrow batches into size-bounded slices for processing with NumPy.

Spark limits Arrow batches by row count, so their size depends on text length. Operators derive
arrays many times larger than the input text, so batches are split further by byte size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from changeflow.llm.ragged import run_offsets

_SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` string bytes or list elements, without splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_lengths = np.cumsum(
        np.asarray(length_fn(values).fill_null(0)), dtype=np.int64
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(cumulative_lengths // size).tolist())
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    size: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``values`` as an Arrow UDF, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, size):
                yield func(batch[batch_slice])

    return arrow_udf(apply, return_type)(values)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split across output tables.

    Unlike ``applyInArrow``, this lets one NumPy call process thousands of small groups.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(run_offsets(np.asarray(batch[key]))[-2])
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
