"""Hand rows to things outside Spark: external commands and per-partition user
functions with one-time setup.

Both run on the executors, one task per partition; nothing is collected
to the driver.
"""

from __future__ import annotations

import re
import shlex
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def pipe_lines(df: DataFrame, column: str, command: str | list[str] | None = None) -> DataFrame:
    """Stream each partition's ``column`` values through an external command.

    Every value is written as one UTF-8 line to the command's input, and every
    line the command prints becomes a row.  A non-zero exit fails the job.
    The default command copies its input to its output.
    """
    if command is None:
        command = [sys.executable, "-c", "import shutil, sys; shutil.copyfileobj(sys.stdin, sys.stdout)"]
    cmd = command if isinstance(command, str) else shlex.join(command)
    spark = df.sparkSession
    lines = df.select(column).rdd.map(lambda r: "" if r[0] is None else r[0])
    piped = lines.pipe(cmd, checkCode=True)
    return spark.createDataFrame(piped.map(lambda s: (s,)), StructType([StructField("line", StringType())]))


def map_partitions_with_setup(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: StructType,
    with_partition_id: bool = False,
) -> DataFrame:
    """Run ``fn(state, batch)`` over every batch of a partition after one ``setup()`` per partition.

    With ``with_partition_id`` the partition number is added to each output
    batch as ``partition_id``.
    """
    out_schema = schema
    if with_partition_id:
        out_schema = StructType(list(schema.fields) + [StructField("partition_id", IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        state = setup()
        pid = TaskContext.get().partitionId()
        for batch in batches:
            out = fn(state, batch)
            if with_partition_id:
                out = out.assign(partition_id=pid)
            yield out

    return df.mapInPandas(run, out_schema)


def words_per_line(lines: DataFrame, with_partition_id: bool = True) -> DataFrame:
    """Word count of every line with a pattern compiled once per partition."""

    def setup():
        return re.compile(r"\w+", re.UNICODE)

    def count(pattern, batch: pd.DataFrame) -> pd.DataFrame:
        words = batch["line"].map(lambda s: 0 if s is None else len(pattern.findall(s)))
        return pd.DataFrame({"line_id": batch["line_id"], "words": words.astype("int64")})

    schema = StructType([StructField("line_id", LongType()), StructField("words", LongType())])
    return map_partitions_with_setup(lines.select("line_id", "line"), setup, count, schema, with_partition_id)
