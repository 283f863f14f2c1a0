"""User-defined aggregates over whole records, with partial results of any type that merge in any order.

An ``Aggregator`` says how an empty buffer looks, how a record changes one, how
two join, and what comes out in the end.  Every task folds its own records, so
only buffers cross the network.  These are merged in a tree, so that even a key found
everywhere is the work of several tasks, and each holds one buffer at a time.
"""

from __future__ import annotations

import heapq
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any, Generic, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DoubleType, IntegerType, StructField, StructType

Buffer = TypeVar("Buffer")


class Aggregator(ABC, Generic[Buffer]):
    """A commutative aggregate; buffers must survive pickling."""

    #: Type of the finished value.
    result: DataType

    @abstractmethod
    def zero(self) -> Buffer:
        """A buffer that has seen no record."""

    @abstractmethod
    def reduce(self, buffer: Buffer, record: NamedTuple) -> Buffer:
        """The buffer after one more record, whose columns are attributes; it may change and return the given one."""

    @abstractmethod
    def merge(self, left: Buffer, right: Buffer) -> Buffer:
        """One buffer for what both have seen; it may change either."""

    @abstractmethod
    def finish(self, buffer: Buffer) -> Any:
        """The value of type ``result``."""


class MeanOf(Aggregator[tuple]):
    """Mean of a column's non-NULL values; NaN if there is none."""

    result = DoubleType()

    def __init__(self, column: str):
        self.column = column

    def zero(self) -> tuple:
        return 0.0, 0

    def reduce(self, buffer: tuple, record: NamedTuple) -> tuple:
        value = getattr(record, self.column)
        return buffer if value is None else (buffer[0] + value, buffer[1] + 1)

    def merge(self, left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1]

    def finish(self, buffer: tuple) -> float:
        return buffer[0] / buffer[1] if buffer[1] else float("nan")


class GreatestBy(Aggregator[list]):
    """The ``k`` records with the greatest ``value``, ties by the smaller ``tie``, as an array of both in that order."""

    def __init__(self, k: int, value: str, tie: str, result: DataType):
        self.k, self.value, self.tie, self.result = k, value, tie, result

    def zero(self) -> list:
        return []

    def reduce(self, buffer: list, record: NamedTuple) -> list:
        value = getattr(record, self.value)
        return buffer if value is None else self.merge(buffer, [(-value, getattr(record, self.tie))])

    def merge(self, left: list, right: list) -> list:
        return heapq.nsmallest(self.k, left + right)

    def finish(self, buffer: list) -> list[dict]:
        return [{self.value: -value, self.tie: tie} for value, tie in buffer]


def _same(value: Any) -> Any:
    """A stand-in under which NaN equals itself, as it does for Spark's grouping."""
    return "NaN" if value != value else value


def aggregate_records(
    df: DataFrame, keys: Sequence[str], aggregator: Aggregator, out: str = "value", spread: int = 8, most_keys: int = 50_000,
) -> DataFrame:
    """``aggregator``'s value as column ``out`` for every combination of ``keys`` (NULL is one of them).

    A task holds the buffers of at most ``most_keys`` keys at once and passes
    them on when there are more.  The buffers of a key are first merged in
    ``spread`` places, then these in one; 1 saves that round where keys are many
    and none is found everywhere.  Neither number changes the result.
    """
    keys, columns = list(keys), df.columns
    fields = [StructField(f"key_{n}", df.schema[k].dataType) for n, k in enumerate(keys)]
    names = [f.name for f in fields]
    partial = StructType([*fields, StructField("part", IntegerType()), StructField("buffer", BinaryType())])

    def batch_of(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from collections import namedtuple

        from pyspark import TaskContext

        part, record = TaskContext.get().partitionId(), namedtuple("Record", columns, rename=True)
        held: dict[tuple, tuple] = {}
        schema = None

        def passed_on() -> pa.RecordBatch:
            return batch_of(schema, [(*key, part, pickle.dumps(buffer)) for key, buffer in held.values()])

        for batch in batches:
            which = [columns.index(k) for k in keys]
            schema = pa.schema([*[pa.field(n, batch.column(w).type) for n, w in zip(names, which)],
                                pa.field("part", pa.int32()), pa.field("buffer", pa.binary())])
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                key = tuple(row[w] for w in which)
                same = tuple(map(_same, key))
                known = held.get(same)
                held[same] = key, aggregator.reduce(known[1] if known else aggregator.zero(), record(*row))
            if len(held) > most_keys:
                yield passed_on()
                held = {}
        if held:
            yield passed_on()

    def merge(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by key (and part), so one buffer is held at a time."""
            now = None
            for batch in batches:
                done = []
                group = [*names] if last else [*names, "part"]
                for row in zip(*[batch.column(n).to_pylist() for n in [*group, "buffer"]]):
                    same, buffer = tuple(map(_same, row[:-1])), pickle.loads(row[-1])
                    if now and now[0] == same:
                        now[2] = aggregator.merge(now[2], buffer)
                    else:
                        if now:
                            done.append(now)
                        now = [same, row[:-1], buffer]
                schema = batch.schema
                if done:
                    yield finished(schema, done)
            if now:
                yield finished(schema, [now])

        def finished(schema: pa.Schema, done: list) -> pa.RecordBatch:
            if not last:
                return batch_of(schema, [(*key, pickle.dumps(buffer)) for _, key, buffer in done])
            from pyspark.sql.pandas.types import to_arrow_type

            kinds = [schema.field(n) for n in names]
            return batch_of(pa.schema([*kinds, pa.field("value", to_arrow_type(aggregator.result))]),
                            [(*key, aggregator.finish(buffer)) for _, key, buffer in done])
        return run

    found = df.mapInArrow(fold, partial)
    if spread > 1:
        found = found.withColumn("part", F.col("part") % spread).repartition(*names, "part").sortWithinPartitions(
            *names, "part").mapInArrow(merge(last=False), partial)
    shuffled = found.repartition(*names) if names else found.coalesce(1)
    values = shuffled.sortWithinPartitions(*names, "part").mapInArrow(
        merge(last=True), StructType([*fields, StructField("value", aggregator.result)]))
    return values.toDF(*keys, out)
