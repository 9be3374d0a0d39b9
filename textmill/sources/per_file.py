"""Run file operations and model calls in Spark tasks. All per-row Python goes through this module."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textmill.session import get_target_parallelism

CONTENT_COLUMN = "content"
OUTPUT_BATCH_BYTES = 32 * 1024 * 1024

Handler = Callable[..., tuple]


def for_each_file(
    files: DataFrame,
    input_columns: Sequence[str],
    output_schema: StructType,
    handler_factory: Callable[[], Handler],
    num_threads: int = 1,
    preprocess: Callable[[Iterator[tuple]], Iterator[tuple]] = iter,
) -> DataFrame:
    """Append the ``output_schema`` columns and drop ``content`` so it is not passed downstream.

    ``handler_factory`` runs once per task and returns a function that maps a row's
    ``input_columns`` to its outputs. Inputs pass through ``preprocess`` in order, then each task
    processes up to ``num_threads`` rows concurrently. A retried task repeats its calls.
    """
    passthrough_schema = files.drop(CONTENT_COLUMN).schema
    passthrough_columns = passthrough_schema.names
    all_columns = passthrough_schema.names + output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handler = handler_factory()
        for batch in batches:
            arguments = preprocess(
                zip(*(batch[name].to_pylist() for name in input_columns))
            )
            remaining = batch.select(passthrough_columns)
            for results in _batch_results(_map_rows(handler, arguments, num_threads)):
                output_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*results), arrow_types)
                ]
                yield pa.record_batch(
                    remaining.slice(0, len(results)).columns + output_arrays,
                    names=all_columns,
                )
                remaining = remaining.slice(len(results))

    return files.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + output_schema.fields)
    )


def spread(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition rows evenly before opening their files, by default into a few tasks per core.

    A file listing is tiny compared with the cost of processing the files. Without repartitioning,
    Spark would size partitions by the listing and create too few tasks.
    """
    return files.repartition(
        tasks or get_target_parallelism(files.sparkSession), *files.columns
    )


def _map_rows(
    handler: Handler, rows: Iterable[tuple], num_threads: int
) -> Iterator[tuple]:
    if num_threads == 1:
        yield from starmap(handler, rows)
        return
    with ThreadPoolExecutor(num_threads) as pool:
        futures = deque()
        for row in rows:
            futures.append(pool.submit(handler, *row))
            if len(futures) >= 2 * num_threads:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _batch_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for result in results:
        batch.append(result)
        batch_bytes += sum(len(value) for value in result if isinstance(value, bytes))
        if batch_bytes >= OUTPUT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
