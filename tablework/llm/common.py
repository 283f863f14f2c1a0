"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tablework.session import work_path

#: ASCII white space separates words; everything else belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """Array of the words of ``text``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_of(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The named (default: all) columns of ``df`` packed into one struct.

    Operators work beside the packed row, so no column of the caller can clash
    with one of theirs; ``select("row.*")`` brings the caller's columns back.
    """
    return F.struct(*[df[c] for c in (df.columns if columns is None else columns)]).alias("row")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps see one fixed result, an executor's loss costs no recomputation
    of what came before, and the planner knows the true size, so it broadcasts
    only what is small.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, uid: str = "uid") -> DataFrame:
    """The rows of ``docs`` packed as ``row``, stored with an id that is theirs for good.

    Ids tell repeated rows apart, and rows whose own ids are NULL.
    """
    return stored(docs.select(row_of(docs), F.monotonically_increasing_id().alias(uid)), name)


def extended(schema: StructType, name: str, kind: DataType) -> StructType:
    """A copy of ``schema`` with one more column."""
    return StructType(list(schema.fields)).add(name, kind)
