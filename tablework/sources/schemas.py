"""Explicit schemas of the stored input tables.

Reading with a declared schema keeps column types stable, lets the Parquet
reader prune columns and push filters, and fails loudly when a file drifts.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVIES = _schema(
    ("movie_id", LongType()),
    ("title", StringType()),
    ("release_date", StringType()),
    ("video_release_date", StringType()),
    ("url", StringType()),
    ("genres", ArrayType(StringType())),
)

RATINGS = _schema(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", LongType()),
)

FRIENDS = _schema(
    ("friend_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("num_friends", IntegerType()),
)

READINGS = _schema(
    ("station", StringType()),
    ("day", StringType()),
    ("element", StringType()),
    ("value", IntegerType()),
    ("mflag", StringType()),
    ("qflag", StringType()),
    ("sflag", StringType()),
    ("obs_time", StringType()),
)

PURCHASES = _schema(
    ("customer_id", LongType()),
    ("item_id", LongType()),
    ("amount", DoubleType()),
)

BOOK_LINES = _schema(
    ("line_id", LongType()),
    ("book_id", LongType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

HERO_NAMES = _schema(("hero_id", LongType()), ("name", StringType()))

HERO_LINKS = _schema(("hero_id", LongType()), ("co_heroes", ArrayType(LongType())))

POSTS = _schema(
    ("post_id", LongType()),
    ("author_id", LongType()),
    ("created_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("lang", StringType()),
    ("text", StringType()),
)

REVIEWS = _schema(
    ("review_id", LongType()),
    ("movie_id", LongType()),
    ("text", StringType()),
    ("label", DoubleType()),
)

SAMPLES = _schema(
    ("sample_id", LongType()),
    ("category", StringType()),
    ("m1", DoubleType()),
    ("m2", DoubleType()),
    ("m3", DoubleType()),
    ("m4", DoubleType()),
    ("label", DoubleType()),
    ("outcome", DoubleType()),
)

POINTS = _schema(("point_id", LongType()), ("label", DoubleType()), ("x", DoubleType()))

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "friends": FRIENDS,
    "readings": READINGS,
    "purchases": PURCHASES,
    "book_lines": BOOK_LINES,
    "hero_names": HERO_NAMES,
    "hero_links": HERO_LINKS,
    "posts": POSTS,
    "reviews": REVIEWS,
    "samples": SAMPLES,
    "points": POINTS,
}
