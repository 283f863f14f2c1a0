"""Quality rules whose thresholds follow the corpus.

Two fixed rules reject texts that are too short or mostly repeat themselves.
All other limits are fences around the quartiles of a document's own language
and source, read from quantile sketches: counts per logarithmic bucket, which
keep every quantile within a fixed relative error and merge by addition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.common import let, row_of, stored, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Rates judged against their group, with the least distance a fence keeps from its quartile.
RATES = {"symbols_per_word": 0.25, "repeated_line_share": 0.3, "chars_per_word": 2.0}


def _repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more."""
    hashes = F.when(
        F.size(tokens) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - WINDOW),
            lambda i: F.xxhash64(*[tokens[i + k] for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        # each repeated window adds its five words less those the one before it covers
        steps = F.transform(
            starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(s - F.get(starts, j - 1), F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def among(windows: Column) -> Column:
        same = lambda w, j: F.coalesce(F.get(windows, j).getField("hash") == w.getField("hash"), F.lit(False))
        repeats = F.filter(windows, lambda w, j: same(w, j - 1) | same(w, j + 1))
        return let(F.sort_array(F.transform(repeats, lambda w: w.getField("at"))), covered)

    def count(found: Column) -> Column:
        located = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(located, among))

    return let(hashes, count).cast("long")


def text_measures(text: Column) -> Column:
    """Struct of the counts the rules rest on; a NULL text counts as empty."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.struct(
                F.size(found).cast("long").alias("all"),
                (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("again"),
            )).alias("lines"),
            _repeated_words(tokens).alias("n_repeat_words"),
        )

    return let(words(text), measures)


def _rate(measures: Column, name: str) -> Column:
    part, whole = {
        "symbols_per_word": (measures["n_symbols"], measures["n_words"]),
        "repeated_line_share": (measures["lines"]["again"], measures["lines"]["all"]),
        "chars_per_word": (measures["word_chars"], measures["n_words"]),
    }[name]
    return part / F.greatest(whole, F.lit(1))


def quantile_sketches(values: DataFrame, keys: list[str], value: str, error: float = 0.01) -> DataFrame:
    """Counts of the non-negative ``value`` per key and logarithmic bucket.

    Sketches of disjoint rows merge by adding the counts of equal buckets.
    """
    base = math.log((1 + error) / (1 - error))
    bucket = F.when(F.col(value) > 1e-9, F.ceil(F.log(F.col(value)) / base).cast("int"))
    return values.groupBy(*keys, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def sketch_quantiles(sketches: DataFrame, keys: list[str], wanted: dict[str, float], error: float = 0.01) -> DataFrame:
    """The ``wanted`` quantiles (column name to fraction) and the count of each key's merged sketch."""
    gamma = (1 + error) / (1 - error)
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = merged.select(
        *keys,
        F.coalesce(F.lit(2.0) * F.pow(F.lit(gamma), F.col("bucket")) / (gamma + 1), F.lit(0.0)).alias("value"),
        F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first())).alias("upto"),
        F.sum("n").over(group).alias("rows"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        *[F.min(F.when(F.col("upto") >= F.col("rows") * q, F.col("value"))).alias(name) for name, q in wanted.items()],
    )


def group_fences(scored: DataFrame, min_rows: int, reach: float) -> DataFrame:
    """Lowest and highest accepted rates for every language and source.

    A group of fewer than ``min_rows`` documents takes the fences of its
    language, and a language as small takes those of the whole corpus.
    """
    rates = scored.where(F.col("measures.n_words") >= MIN_WORDS).select(
        "lang", "source",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("rate"), _rate(F.col("measures"), name).alias("value")) for name in RATES
        ])).alias("r"),
    ).select("lang", "source", "r.*")
    no_name = F.lit(None).cast("string")
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), lang.alias("of_lang"), source.alias("of_source"))
        for level, lang, source in (
            (0, F.col("lang"), F.col("source")), (1, F.col("lang"), no_name), (2, no_name, no_name))
    ])).alias("l")
    sketches = stored(quantile_sketches(rates, ["lang", "source", "rate"], "value"), "quality-sketches")
    keys = ["level", "of_lang", "of_source"]
    quartiles = sketch_quantiles(
        sketches.select(levels, "rate", "bucket", "n").select("l.*", "rate", "bucket", "n"),
        [*keys, "rate"], {"q1": 0.25, "q3": 0.75},
    )
    slack = F.create_map(*[F.lit(x) for pair in RATES.items() for x in pair])[F.col("rate")]
    margin = F.greatest(reach * (F.col("q3") - F.col("q1")), slack)
    fences = quartiles.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("rate", F.struct(
            (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high"))))).alias("fences"),
    )
    a, b = sketches.select("lang", "source").distinct().select("lang", "source", levels).alias("a"), fences.alias("b")
    joined = a.join(b, (F.col("a.l.level") == F.col("b.level")) & F.col("a.l.of_lang").eqNullSafe(F.col("b.of_lang"))
                    & F.col("a.l.of_source").eqNullSafe(F.col("b.of_source")))
    # the finest level with enough rows; the corpus always counts
    usable = F.when((F.col("b.rows") >= min_rows) | (F.col("b.level") == 2), F.col("b.level"))
    return joined.groupBy("a.lang", "a.source").agg(F.min_by("b.fences", usable).alias("fences"))


def assess_quality(
    docs: DataFrame, carry: list[str] | None = None, min_rows: int = 200, reach: float = 3.0,
) -> DataFrame:
    """``row`` (the carried columns) and ``quality`` (counts and verdicts) of every document.

    ``docs`` needs text, lang and source.  A document fails the base rules with
    fewer than ten words or more than a fifth of its words in repeated windows.
    Of the rest, those whose rates lie within the fences of their language and
    source are kept.  NULL languages and sources form groups of their own; a
    NULL text counts as empty and fails.  Repeated rows are judged alike.
    """
    scored = stored(docs.select(
        row_of(docs, carry), docs["lang"].alias("lang"), docs["source"].alias("source"),
        text_measures(docs["text"]).alias("measures"),
    ), "quality-scored")
    fences = stored(group_fences(scored, min_rows, reach), "quality-fences")
    s, f = scored.alias("s"), fences.alias("f")
    joined = s.join(f, F.col("s.lang").eqNullSafe(F.col("f.lang")) & F.col("s.source").eqNullSafe(F.col("f.source")), "left")
    m = F.col("s.measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    inside = F.lit(True)
    for name in RATES:
        fence = F.col("f.fences")[name]
        inside = inside & F.coalesce(_rate(m, name).between(fence["low"], fence["high"]), F.lit(True))
    return joined.select(F.col("s.row").alias("row"), F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["again"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
    ).alias("quality"))
