"""Deliveries to receivers outside Spark that count only once the whole job has succeeded.

Every task opens a delivery of its own and hands its rows to it on the worker.
A task that fails leaves an unfinished delivery behind, and its next attempt
begins a new one.  Only when all tasks are done does Spark name the finished
deliveries, one for each task, and these are published together; after a failure
they are withdrawn.  So the receiver shows each row once or, after a failure, none.
"""

from __future__ import annotations

import base64
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class Delivery(ABC):
    """One task's rows on their way to the receiver."""

    @abstractmethod
    def send(self, row: dict) -> None:
        """Hand over a row; runs on the worker."""

    @abstractmethod
    def close(self) -> str:
        """End the delivery and return a receipt that the receiver knows it by."""


class Receiver(ABC):
    """Something outside Spark that takes rows; it is pickled and sent to the workers."""

    @abstractmethod
    def open(self) -> Delivery:
        """Begin a new delivery, invisible until it is published."""

    @abstractmethod
    def publish(self, receipts: list[str]) -> None:
        """Make exactly these deliveries visible, all at once."""

    def withdraw(self, receipts: list[str]) -> None:
        """Forget deliveries of a job that failed; unpublished ones may also just stay invisible."""


@dataclass
class _Receipt(WriterCommitMessage):
    receipt: str
    rows: int


class _Writer(DataSourceWriter):
    def __init__(self, receiver: Receiver):
        self.receiver = receiver

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        delivery, rows = self.receiver.open(), 0
        for row in iterator:
            delivery.send(row.asDict())
            rows += 1
        return _Receipt(delivery.close(), rows)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.receiver.publish([m.receipt for m in messages if m])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.receiver.withdraw([m.receipt for m in messages if m])


class _Deliveries(DataSource):
    """The data source that writes to the receiver given in its options."""

    @classmethod
    def name(cls) -> str:
        return "tablework_delivery"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _Writer(cloudpickle.loads(base64.b64decode(self.options["receiver"])))


def deliver(df: DataFrame, receiver: Receiver) -> None:
    """Hand every row of ``df`` to ``receiver`` from the workers; each is published once."""
    df.sparkSession.dataSource.register(_Deliveries)
    sent = base64.b64encode(cloudpickle.dumps(receiver)).decode()
    df.write.format(_Deliveries.name()).option("receiver", sent).mode("append").save()


class JsonFolder(Receiver):
    """A folder on shared storage: a file of JSON lines for each delivery, and a list of those that count.

    ``folder`` is a path or a URL of any file system that Arrow knows.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _place(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder) if ":/" in self.folder else (fs.LocalFileSystem(), self.folder)

    def open(self) -> Delivery:
        files, folder = self._place()
        files.create_dir(folder)
        name = f"rows-{uuid.uuid4().hex}.json"
        return _JsonFile(files.open_output_stream(f"{folder}/{name}"), name)

    def publish(self, receipts: list[str]) -> None:
        files, folder = self._place()
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/published-{uuid.uuid4().hex}.txt") as out:  # one write makes all visible
            out.write("".join(f"{r}\n" for r in receipts).encode())

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All rows published so far."""
        from pyarrow import fs

        files, folder = self._place()
        lists = [f.path for f in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)) if f.base_name.startswith("published-")]
        names = [name for path in lists for name in files.open_input_stream(path).read().decode().split()]
        return spark.read.schema(schema).json([f"{self.folder}/{n}" for n in names]) if names else spark.createDataFrame([], schema)


class _JsonFile(Delivery):
    def __init__(self, out, name: str):
        self.out, self.name = out, name

    def send(self, row: dict) -> None:
        self.out.write(json.dumps(row, default=str).encode() + b"\n")

    def close(self) -> str:
        self.out.close()
        return self.name
