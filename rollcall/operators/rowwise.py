"""Work on the rows of a partition in Python, for the steps that expressions cannot state."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sized

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rollcall

BATCH_ROWS = 1024
BATCH_BYTES = 8 << 20

Rows = Iterable[tuple]
Batches = Iterator[pa.RecordBatch]
Columns = Iterator[Mapping[str, Sized]]

# Tasks carry the code that they run, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(rollcall)


def map_rows(rows: DataFrame, work: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through ``work`` as tuples, in Arrow batches of a bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_rows(work(_iter_tuples(batches))):
            columns = zip(zip(*results), arrow_schema.types)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    run.__name__ = work.__name__
    return rows.mapInArrow(run, spark_schema)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Stream each partition through ``work``, which yields arrays by name. Others are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Batches) -> Batches:
        for named in work(batches):
            absent = pa.nulls(max(map(len, named.values())))
            batch = pa.record_batch(
                {name: named.get(name, absent) for name in arrow_schema.names}
            )
            yield batch.cast(arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, spark_schema)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(first, BATCH_ROWS)
            yield from zip(*(column.to_pylist() for column in part.columns))


def _batch_rows(rows: Rows) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if hasattr(value, "__len__"))
        if len(batch) == BATCH_ROWS or size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
