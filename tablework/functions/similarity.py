"""A text similarity that no built-in function offers, for DataFrames and SQL text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def similarity(typed: str, text: str) -> float:
    """Jaro similarity of two texts, from 0 to 1; case and surrounding spaces don't count.

    Each character of ``typed`` in turn takes the first free equal one of
    ``text`` that is near its own place.
    """
    a, b = typed.strip(" ").lower(), text.strip(" ").lower()
    reach = max(0, max(len(a), len(b)) // 2 - 1)
    taken: dict[int, str] = {}
    matched = []
    for place, sign in enumerate(a):
        at = b.find(sign, max(0, place - reach), place + reach + 1)
        while at in taken:
            at = b.find(sign, at + 1, place + reach + 1)
        if at >= 0:
            taken[at] = sign
            matched.append(sign)
    m = len(matched)
    if not m:
        return 0.0
    moved = sum(x != taken[at] for x, at in zip(matched, sorted(taken))) // 2
    return round((m / len(a) + m / len(b) + (m - moved) / m) / 3, 6)


@F.arrow_udf(DoubleType())
def text_similarity(typed: pa.Array, text: pa.Array) -> pa.Array:
    """``similarity`` row by row; NULL if either text is."""
    pairs = zip(typed.to_pylist(), text.to_pylist())
    return pa.array([None if a is None or b is None else similarity(a, b) for a, b in pairs], pa.float64())


def register_text_similarity(spark: SparkSession, name: str = "text_similarity") -> str:
    """Make the function callable from SQL text under ``name``."""
    spark.udf.register(name, text_similarity)
    return name
