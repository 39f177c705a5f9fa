"""Run NumPy code over a DataFrame's text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from gridclim.functions.columns import div
from gridclim.llm.arrays import sizes_to_offsets

# Intermediate arrays are tens of times larger than the text, and fastest when they fit in cache.
SLICE_BYTES = 1 << 19

# Approximate chunk size for shuffled partial sums, and the fan-in of the tree aggregation.
_PART_BYTES, _FAN_IN = 1 << 18, 64
_PARTIALS_SCHEMA = "part long, task long, total binary"
_SPLITS_PER_TASK = 8

Batches = Iterable[pa.RecordBatch]


class PortableBroadcast[Value]:
    """A broadcast value that may hold instances of this package's classes.

    A plain broadcast pickles classes by name, which executors without the package cannot load.
    """

    def __init__(self, value: Value):
        self._pickled = SparkSession.active().sparkContext.broadcast(
            cloudpickle.dumps(value)
        )
        self._value: Value | None = None

    @property
    def value(self) -> Value:
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def clean_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), clean_text().alias("text"))


def text_slices(batches: Batches, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // size
            )
            boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            for start, end in zip(boundaries, boundaries[1:]):
                yield batch.slice(start, end - start)


def map_text(
    text: Column | str, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply ``func`` to slices of cleaned text as an Arrow UDF returning SQL type ``kind``."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    return arrow_udf(apply_to_slices, kind)(clean_text(text))


def sum_arrays(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Aggregate all rows into a single array of totals.

    Each task calls ``accumulate`` with a zeroed array and its batches. The arrays are chunked and
    summed by tree aggregation, so each task's input is bounded and the driver gets only the total.
    """

    def compute_partial_sum(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        task_id = TaskContext.get().partitionId()
        accumulate(total, batches)
        chunks = np.array_split(total.ravel(), total.nbytes // _PART_BYTES + 1)
        for index, chunk in enumerate(chunks):
            yield pa.record_batch(
                {"part": [index], "task": [task_id], "total": [chunk.tobytes()]}
            )

    def merge_sums(group: pa.Table) -> pa.Table:
        chunks = group.sort_by("task")["total"]
        total = sum(
            np.frombuffer(chunk.as_buffer(), dtype) for chunk in chunks
        ).tobytes()
        return pa.table(
            {"part": group["part"][:1], "task": group["adder"][:1], "total": [total]}
        )

    # Coalesce input splits so that each task reads much more data than the array it emits.
    n_splits = max(rows.rdd.getNumPartitions(), 1)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(n_cores, n_splits // _SPLITS_PER_TASK), n_splits)
    partials = rows.coalesce(n_tasks).mapInArrow(compute_partial_sum, _PARTIALS_SCHEMA)
    while n_tasks > 1:
        groups = partials.withColumn("adder", div(col("task"), _FAN_IN)).groupBy(
            "part", "adder"
        )
        partials, n_tasks = groups.applyInArrow(merge_sums, _PARTIALS_SCHEMA), -(
            -n_tasks // _FAN_IN
        )
    summed = b"".join(row.total for row in sorted(partials.collect()))
    return (
        np.frombuffer(summed, dtype).reshape(shape)
        if summed
        else np.zeros(shape, dtype)
    )
