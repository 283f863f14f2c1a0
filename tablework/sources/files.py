"""File formats besides the stored tables: lines of text, headerless delimited
files, JSON lines, libsvm and Hadoop key/value sequence files."""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
_TEXT = "org.apache.hadoop.io.Text"
_BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
_BINARY_SEQ_OUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text files at ``path``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", null: str = "",
) -> DataFrame:
    """Headerless delimited text with positional, typed columns and no quoting; ``null`` stands for NULL.

    Malformed rows fail the read (``FAILFAST``) rather than turning into NULLs:
    a wrong number of fields always, a value of the wrong type in any query that
    uses its column.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "FAILFAST")
        .option("nullValue", null)
        .option("columnPruning", "false")
        .csv(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given and missing fields are NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Label plus sparse feature vector; giving ``num_features`` skips a sizing pass."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def _vint(n: int) -> bytes:
    """Hadoop's variable-length encoding of a non-negative int (as used by Text)."""
    if n <= 127:
        return bytes([n])
    raw = n.to_bytes((n.bit_length() + 7) // 8, "big")
    return bytes([(-112 - len(raw)) & 0xFF]) + raw


def _long_text_record(key: int, value: str | None):
    text = (value or "").encode("utf-8")
    return bytearray(struct.pack(">q", key)), bytearray(_vint(len(text)) + text)


def write_long_text_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` rows as a Hadoop sequence file of (LongWritable, Text).

    Each record is serialised in Writable form and written through Hadoop's
    binary sequence-file output, whose header declares the key and value
    classes, so readers see genuine 64-bit keys and UTF-8 text.
    """
    pairs = df.select(key, value).rdd.map(lambda r: _long_text_record(r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(
        path,
        _BINARY_SEQ_OUT,
        keyClass=_BYTES_WRITABLE,
        valueClass=_BYTES_WRITABLE,
        conf={
            "mapreduce.output.seqbinaryoutputformat.key.class": _LONG_WRITABLE,
            "mapreduce.output.seqbinaryoutputformat.value.class": _TEXT,
        },
    )


def read_long_text_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a (LongWritable, Text) sequence file as a typed two-column table."""
    rdd = spark.sparkContext.sequenceFile(path, _LONG_WRITABLE, _TEXT)
    schema = StructType([StructField(key, LongType(), False), StructField(value, StringType(), True)])
    return spark.createDataFrame(rdd, schema)
