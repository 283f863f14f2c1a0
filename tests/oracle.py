"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "movies ratings friends readings purchases book_lines hero_names hero_links posts reviews samples points"
).split()


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


_SCALARS = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp", "DATE": "date", "FLOAT": "float",
}


def _spark_type(duck: str) -> str:
    duck = duck.strip()
    if duck.endswith("[]"):
        return f"array<{_spark_type(duck[:-2])}>"
    if duck.startswith("DECIMAL"):
        return duck.lower().replace(" ", "")
    return _SCALARS.get(duck, duck.lower())


def duck_types(base_dir: str, sql: str) -> list[str]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [_spark_type(str(t)) for t in rel.types]


def _norm(v, digits):
    # values keep their kind, so a DOUBLE never matches a DECIMAL or an integer
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, digits))
    if isinstance(v, Decimal):
        return ("decimal", str(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("ts", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("ts", v.isoformat())
    return ("str", str(v))


def normalise(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    cols, expected = duck_rows(base_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    spark_types = [t for _, t in spark_df.dtypes]
    assert spark_types == duck_types(base_dir, sql), (spark_types, duck_types(base_dir, sql))
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert g == e
    else:
        g = normalise(got_rows, digits)
        e = normalise(expected, digits)
        for a, b in zip(g, e):
            assert a == b, (a, b)
