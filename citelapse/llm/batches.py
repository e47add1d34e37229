"""Run Python functions over Arrow batches, a few megabytes at a time.

Task memory then scales with the largest row rather than the partition size or Spark's batch size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from citelapse.llm.documents import KEY, KEY_SCHEMA

SLICE_BYTES = 5 << 20
MEMO_ENTRIES = 1_000_000

Batches = Iterator[pa.RecordBatch]


def arrow_type(schema: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(schema))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches until each is at most ``SLICE_BYTES`` or holds a single row."""
    for batch in batches:
        yield from _bisect_batch(batch)
        # Workers are reused across tasks and would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()


def _bisect_batch(batch: pa.RecordBatch) -> Batches:
    if batch.nbytes <= SLICE_BYTES or len(batch) <= 1:
        yield batch
    else:
        yield from _bisect_batch(batch[: len(batch) // 2])
        yield from _bisect_batch(batch[len(batch) // 2 :])


def cells(column: pa.Array) -> Iterable:
    """Return a column's values. Lists of structs become NumPy record arrays, empty for null."""
    if not (
        pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type)
    ):
        return column.to_pylist()
    fields = [
        field.to_numpy(zero_copy_only=False) for field in column.flatten().flatten()
    ]
    records = np.asarray(np.rec.fromarrays(fields, names=column.type.value_type.names))
    return (
        records[start:end] for start, end in pairwise(list_offsets(column).tolist())
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, plus the final end offset."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], lengths.cumsum()]).astype(np.int32)


def array_udf(func: Callable[..., pa.Array], schema: str) -> Callable[..., Column]:
    """Create a vectorised UDF that calls ``func`` with one Arrow array per argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in split_batches([batch])]
        )

    return F.arrow_udf(apply_in_slices, schema)


def cell_udf(func: Callable, schema: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per row, with values converted by ``cells``."""
    return_type = arrow_type(schema)
    return array_udf(
        lambda *columns: pa.array(map(func, *map(cells, columns)), return_type), schema
    )


def flat_map_documents(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Map each row ``(*KEY, *arguments)`` to zero or more rows ``(*KEY, *schema)``.

    ``func`` takes a row's arguments, converted by ``cells``, and returns one array or list per
    output column.
    """
    schema = f"{KEY_SCHEMA}, {schema}"
    arrow_schema = pa.schema(arrow_type(schema))

    def map_batches(batches: Batches) -> Batches:
        for batch in filter(len, split_batches(batches)):
            results = list(map(func, *map(cells, batch.columns[len(KEY) :])))
            row_indices = np.repeat(
                np.arange(len(batch)), [len(result[0]) for result in results]
            )
            keys = batch.select(KEY).take(row_indices).columns
            yield pa.record_batch(
                [*keys, *map(_concatenate, zip(*results))], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _concatenate(parts: Sequence) -> np.ndarray | list:
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else list(chain(*parts))
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``."""
    return np.flatnonzero(changes(*(batch[key].to_numpy() for key in keys)))


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch sorted rows so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


class MemoizedArrayFunction:
    """Memoize an array-to-array function so each distinct value is computed once per task."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._known = self._results = None

    def __call__(self, values: pa.Array) -> pa.Array:
        if self._known is None or len(self._known) > MEMO_ENTRIES:
            self._known, self._results = values[:0], self._function(values[:0])
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, values]).dictionary_encode()
        self._known = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._function(self._known[n_cached:])]
        )
        return self._results.take(encoded.indices[n_cached:])
