"""Run a Python function over every text of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shelfscope.session import checkpoint_root

# Texts handed to a function at once hold about this many bytes (or are one longer text).
SLICE_BYTES = 4_000_000

# From the texts of a slice to one tuple of output values for each text.
SliceFunction = Callable[[Sequence], Iterable[tuple]]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one slice stay within ``limit`` bytes."""
    rows = batch.num_rows
    step = max(1, int(rows * limit / max(1, batch.column(column).nbytes)))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def map_texts(rows: DataFrame, keep: Sequence[str], texts: Sequence[str], outputs: str,
              start: Callable[[], SliceFunction]) -> DataFrame:
    """One output row for each input row: the ``keep`` columns unchanged, then ``outputs`` (as DDL).

    ``start`` runs once in each task and returns the function applied to slices of rows.
    With one text column the function gets a list of texts (None for null), with more
    a list of tuples. Other columns of ``rows`` are never read, so their names don't matter.
    """
    source = rows.select(*[F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)],
                         *[F.col(f"`{c}`").alias(f"text{i}") for i, c in enumerate(texts) if c not in keep])
    kept, made = len(keep), T.StructType.fromDDL(outputs)
    schema = T.StructType([T.StructField(name, rows.schema[name].dataType) for name in keep] + made.fields)
    names = schema.names
    sent = [*keep, *(c for c in texts if c not in keep)]  # a text that is kept is sent once
    places = [sent.index(c) for c in texts]
    types = [to_arrow_type(field.dataType) for field in made.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, places[0]):
                columns = [part.column(i).to_pylist() for i in places]
                found = list(work(columns[0] if len(columns) == 1 else list(zip(*columns))))
                values = zip(*found) if found else [()] * len(types)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:kept], *(pa.array(v, kind) for v, kind in zip(values, types))], names)

    return source.mapInArrow(run, schema)


def each(function: Callable[[str | None], tuple]) -> SliceFunction:
    """A slice function that treats every text by itself."""
    return lambda texts: map(function, texts)


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read from there."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def numbered(rows: DataFrame, column: str) -> tuple[DataFrame, str]:
    """The rows with columns c0, c1 ..., which can't clash with others, and the new name of ``column``."""
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))), f"c{rows.columns.index(column)}"


def map_column(rows: DataFrame, column: str, outputs: str, start: Callable[[], SliceFunction]) -> DataFrame:
    """``map_texts`` over one column of numbered rows, which keeps all others; the new values come last."""
    return map_texts(rows, [c for c in rows.columns if c != column], [column], outputs, start)
