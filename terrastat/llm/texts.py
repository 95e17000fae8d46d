"""Run a Python function over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from terrastat.llm.workers import return_memory, share_package, small_batches

ARROW_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
}
# Rows handed to the function at once; bounds the memory of its results.
SLICE_ROWS = 256


class ChunkTable(dict):
    """Results by text chunk, computed on first use.

    Holds at most ``limit`` short chunks and starts afresh when full, so its
    memory stays bounded on any corpus. Chunks over ``longest`` characters are
    never kept.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int | None = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, chunk):
        result = self.compute(chunk)
        if self.longest is None or len(chunk) <= self.longest:
            self.make_room()
            self[chunk] = result
        return result

    def make_room(self) -> None:
        if len(self) >= self.limit:
            self.clear()


def without(df: DataFrame, names) -> list[str]:
    """The columns of ``df`` whose names do not clash with ``names`` (in any case)."""
    taken = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in taken]


def _values(column: pa.Array) -> list:
    """A column's values; lists come as numpy arrays, nulls as None."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return [value.values.to_numpy(zero_copy_only=False) if value.is_valid else None for value in column]


def with_computed(df: DataFrame, column: str, fields: dict[str, str],
                  start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Append columns computed from one column, a slice of rows at a time.

    ``start()`` runs once per task and returns the function that maps a list
    of values to one list per field. Input columns whose names clash with a
    field are replaced by it; all others, rows and repeated rows stay.
    """
    kept = without(df, fields)
    schema = StructType(df.select(*[f"`{c}`" for c in kept]).schema.fields
                        + StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items())).fields)
    types = [ARROW_TYPES[t] for t in fields.values()]
    share_package(df.sparkSession)
    small_batches(df.sparkSession)

    @return_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                results = compute(_values(part.column(column)))
                arrays = [part.column(c) for c in kept]
                arrays += [pa.array(r, type=t) for r, t in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *fields])

    return df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, column])]).mapInArrow(run, schema)
