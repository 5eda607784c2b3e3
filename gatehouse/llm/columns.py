"""Small helpers that the corpus operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows handed to a Python worker at once are cut into slices of about this many bytes.
SLICE_BYTES = 8 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs.

    The optimizer may copy a column's expression into a later one. Inside a
    function that runs for each element of an array, it would be computed for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def ship(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value`` together with the code of its class; the result gives it in a worker.

    Spark pickles broadcast objects by the name of their class, which only workers
    with this package could resolve. All tasks of a worker process share one object: don't change it.
    """
    shared = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def load() -> Any:
        held = shared.value
        if isinstance(held[0], bytes):
            held[0] = pickle.loads(held[0])
        return held[0]

    return load


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of bounded size, so that long texts do not pile up as Python objects."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, step):
                yield batch.slice(at, step)
