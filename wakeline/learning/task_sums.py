"""Aggregation for data-parallel fitting: reduce each partition to a vector and sum the vectors."""

from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from wakeline.shipping import ship_library
from wakeline.sources.workspace import cached

# Maximum number of partial sums collected to the driver; above this, executors merge them first.
FAN_IN = 64

Contribution = Callable[[Iterator[np.ndarray]], np.ndarray]
Batches = Iterator[pa.RecordBatch]
Steps = Generator[Contribution, np.ndarray, Any]


class Fit(NamedTuple):
    """An iterative fit and its input columns. Columns with the same name must match across fits.

    ``steps`` yields a contribution function for each pass, receives its sum over all partitions
    and finally returns the fitted result.
    """

    values: dict[str, Column]
    steps: Steps


@contextmanager
def passes_over(
    examples: DataFrame, fan_in: int = FAN_IN
) -> Iterator[Callable[[Contribution], np.ndarray]]:
    """Yield an aggregator that applies a contribution per partition and returns the flattened sum.

    The columns of ``examples`` must be all float or all double, with no nulls. Each task streams
    its rows as matrices and never loads a whole partition at once. The matrices are cached, so
    later passes skip the conversion; partitions on a lost executor are recomputed.
    """
    ship_library(examples.sparkSession)
    element_type = {"float": np.float32, "double": np.float64}[examples.dtypes[0][1]]
    row_type = np.dtype((element_type, (len(examples.columns),)))
    with cached(examples.mapInArrow(_serialize_matrices, "matrix binary")) as matrices:
        yield _summing(matrices, partial(_deserialize_arrays, element=row_type), fan_in)


def make_streaming_aggregator(
    rows: DataFrame, columns: Sequence[Column], fan_in: int = FAN_IN
) -> Callable[[Contribution], np.ndarray]:
    """Return an aggregator like ``passes_over`` that does not cache its input.

    Suited to a few passes over rows that are cheap to read. The matrices hold ``columns`` cast to
    double, with NaN for null.
    """
    ship_library(rows.sparkSession)
    vectors = rows.select(
        array(*[column.cast("double") for column in columns]).alias("values")
    )
    return _summing(vectors, partial(_batches_to_matrices, width=len(columns)), fan_in)


def run_fits(rows: DataFrame, fits: Sequence[Fit]) -> list[Any]:
    """Run all fits to completion and return their results.

    The fits that are still active share each ``make_streaming_aggregator`` pass over the data.
    """

    @cache
    def get_aggregator(*active_indices: int) -> tuple[Callable, list[list[int]]]:
        columns = {
            name: column
            for i in active_indices
            for name, column in fits[i].values.items()
        }
        column_indices = [
            [list(columns).index(name) for name in fits[i].values]
            for i in active_indices
        ]
        return make_streaming_aggregator(rows, list(columns.values())), column_indices

    results = [None] * len(fits)
    pending = {i: next(fit.steps) for i, fit in enumerate(fits)}
    while pending:
        run_pass, column_indices = get_aggregator(*pending)
        contributions = list(pending.values())
        end_offsets = np.cumsum(
            [contribution(iter(())).size for contribution in contributions]
        )
        sums = run_pass(partial(_concat_contributions, contributions, column_indices))
        for i, fit_sums in zip(list(pending), np.split(sums, end_offsets[:-1])):
            try:
                pending[i] = fits[i].steps.send(fit_sums)
            except StopIteration as stop:
                results[i] = stop.value
                del pending[i]
    return results


def _concat_contributions(
    contributions: Sequence[Contribution],
    columns: list[list[int]],
    matrices: Iterator[np.ndarray],
) -> np.ndarray:
    sums = [contribution(iter(())) for contribution in contributions]
    for matrix in matrices:
        for total, contribution, column_indices in zip(sums, contributions, columns):
            total += contribution(iter([matrix[:, column_indices]]))
    return np.concatenate(sums, axis=None)


def _summing(
    rows: DataFrame, as_matrices: Callable[[Batches], Iterator[np.ndarray]], fan_in: int
) -> Callable[[Contribution], np.ndarray]:
    num_partitions = rows.rdd.getNumPartitions()

    def run_pass(contribution: Contribution) -> np.ndarray:
        partial_sums = rows.mapInArrow(
            partial(_compute_partial_sums, contribution, as_matrices), "sums binary"
        )
        if num_partitions > fan_in:
            partial_sums = partial_sums.repartition(fan_in).mapInArrow(
                _merge_partial_sums, "sums binary"
            )
        return sum(np.frombuffer(row.sums) for row in partial_sums.collect())

    return run_pass


def _batches_to_matrices(batches: Batches, width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _serialize_matrices(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch({"matrix": [batch.to_tensor().to_numpy().tobytes()]})


def _compute_partial_sums(
    contribution: Contribution, as_matrices: Callable, batches: Batches
) -> Batches:
    yield _vector_to_batch(contribution(as_matrices(batches)))


def _merge_partial_sums(batches: Batches) -> Batches:
    yield _vector_to_batch(
        sum(_deserialize_arrays(batches, np.dtype(np.float64)), np.zeros(1))
    )


def _deserialize_arrays(batches: Batches, element: np.dtype) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(blob.as_buffer(), element)
        for batch in batches
        for blob in batch[0]
    )


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [vector.astype(np.float64).tobytes()]})
