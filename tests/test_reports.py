import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tablework.plans import books, heroes, people, spend, weather
from tests.oracle import assert_same_rows

CASES = [
    (people.friends_by_age_job, people.FRIENDS_BY_AGE_SQL, True),
    (people.friends_by_first_name_job, people.FRIENDS_BY_FIRST_NAME_SQL, True),
    (people.people_typed_records_job, people.PEOPLE_TYPED_RECORDS_SQL, False),
    (people.teenagers_sql_job, people.TEENAGERS_SQL, False),
    (people.people_under_21_job, people.PEOPLE_UNDER_21_SQL, False),
    (people.people_count_by_age_job, people.PEOPLE_COUNT_BY_AGE_SQL, False),
    (people.people_age_in_ten_years_job, people.PEOPLE_AGE_IN_TEN_YEARS_SQL, False),
    (people.udaf_average_friends_job, people.UDAF_AVERAGE_FRIENDS_SQL, False),
    (weather.min_temperature_by_station_job, weather.MIN_TEMPERATURE_SQL, False),
    (weather.max_temperature_by_station_job, weather.MAX_TEMPERATURE_SQL, False),
    (weather.wettest_day_by_station_job, weather.WETTEST_DAY_SQL, False),
    (weather.station_element_pivot_job, weather.STATION_ELEMENT_PIVOT_SQL, False),
    (weather.missing_readings_job, weather.MISSING_READINGS_SQL, False),
    (weather.longest_dry_spells_job, weather.LONGEST_DRY_SPELLS_SQL, False),
    (heroes.hero_clustering_job, heroes.HERO_CLUSTERING_SQL, False),
    (weather.station_report_sink_job, weather.STATION_REPORT_SINK_SQL, False),
    (spend.customer_spend_job, spend.CUSTOMER_SPEND_SQL, False),
    (spend.customer_spend_sorted_job, spend.CUSTOMER_SPEND_SORTED_SQL, True),
    (spend.spend_report_lines_job, spend.SPEND_REPORT_LINES_SQL, False),
    (spend.aggregator_average_spend_job, spend.AGGREGATOR_AVERAGE_SPEND_SQL, False),
    (books.word_count_raw_job, books.WORD_COUNT_RAW_SQL, False),
    (books.word_count_normalized_job, books.WORD_COUNT_NORMALIZED_SQL, False),
    (books.word_count_sorted_job, books.WORD_COUNT_SORTED_SQL, True),
    (books.total_words_job, books.TOTAL_WORDS_SQL, False),
    (books.top_first_words_job, books.TOP_FIRST_WORDS_SQL, True),
    (books.grep_book_lines_job, books.GREP_BOOK_LINES_SQL, False),
    (books.word_count_excluding_job, books.WORD_COUNT_EXCLUDING_SQL, False),
    (books.word_count_with_blank_line_counter_job, books.WORD_COUNT_WITH_BLANK_LINE_COUNTER_SQL, False),
    (books.pipe_book_lines_job, books.PIPE_BOOK_LINES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def test_split_rule_known_answers(spark):
    # made-up lines for the test
    from tablework.functions.text import split_non_word, split_spaces

    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("\tx y\t",), ("¡Hola, señor!",)], "line string")
    got = [r.t for r in df.select(split_spaces("line").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["\tx", "y\t"], ["¡Hola,", "señor!"]]
    got = [r.t for r in df.select(split_non_word("line").alias("t")).collect()]
    assert got == [["", "a", "b"], [""], [], ["", "x", "y"], ["", "Hola", "se", "or"]]


def test_blank_line_counter_counts_once(spark):
    lines = spark.createDataFrame([("a b",), ("",), ("",), ("c",)], "line string")
    counts, blank = books.word_count_with_blank_lines(lines)
    rows = {r.word: r.n for r in counts.collect()}
    counts.count()
    assert rows == {"a": 1, "b": 1, "": 2, "c": 1}
    assert blank.get["blank_lines"] == 2


def test_excluding_accepts_large_block_list_table(spark):
    lines = spark.createDataFrame([("The cat and THE dog",)], "line string")
    block = spark.createDataFrame([("THE",), ("dog",)], "word string")
    got = {r.word: r.n for r in books.word_count_excluding(lines, block).collect()}
    assert got == {"cat": 1, "and": 1}


def test_pipe_fails_on_error_exit(spark, sf0001):
    with pytest.raises(Exception):
        books.pipe_book_lines_job(spark, sf0001, command="sh -c 'cat; exit 3'").collect()


def test_pipe_with_command_transforms_lines(spark):
    lines = spark.createDataFrame([("ab",), ("cd",)], "line string")
    from tablework.operators.external import pipe_lines

    got = sorted(r.line for r in pipe_lines(lines, "line", "tr a-z A-Z").collect())
    assert got == ["AB", "CD"]


def test_partition_setup_map_counts_words(spark, sf0001):
    out = books.partition_setup_map_job(spark, sf0001)
    assert out.columns == ["line_id", "words", "partition_id"]
    lines = spark.read.parquet(f"{sf0001}/book_lines.parquet")
    assert out.count() == lines.count()
    n_parts = lines.rdd.getNumPartitions()
    assert out.agg(F.max("partition_id")).first()[0] < n_parts


def test_spend_lines_written_as_text(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "lines")
    out = spend.spend_report_lines_job(spark, sf0001, folder)
    written = spark.read.text(folder).collect()
    assert sorted(r.value for r in written) == sorted(r.line for r in out.collect())


def test_spend_is_exact_and_order_free(spark):
    rows = [(1, 0.1), (1, 0.2), (1, -0.3), (2, None), (3, 2.675), (3, 1.0000000001)]
    df = spark.createDataFrame(rows, "customer_id long, amount double")
    a = {r.customer_id: str(r.total) for r in spend.customer_spend(df).collect()}
    b = {r.customer_id: str(r.total) for r in spend.customer_spend(df.orderBy(F.desc("amount")).repartition(3)).collect()}
    assert a == b == {1: "0.00", 3: "3.68"}


def test_udaf_gives_nan_for_group_without_values(spark):
    # made-up people rows for the test
    df = spark.createDataFrame([(1, 20, None), (2, 20, None), (3, 30, 4), (4, None, 6)], "friend_id long, age int, num_friends int")
    got = {r.age: r.avg_friends for r in people.udaf_average_friends(spark, df).collect()}
    assert got[30] == 4.0 and got[None] == 6.0 and got[20] != got[20]


def test_station_sink_counts_deliveries(spark, sf0001, scratch_dir):
    # a folder named by a URL, as shared storage is
    out = weather.station_report_sink_job(spark, sf0001, f"file://{os.path.join(scratch_dir, 'sink')}")
    assert out.count() == out.schema["station"].metadata["delivered_rows"] > 0
    assert_same_rows(out, sf0001, weather.STATION_REPORT_SINK_SQL)


FAILING = """
import os, sys
from pyspark.sql import SparkSession
from tablework.operators import sinks

class Breaking(sinks.JsonFolder):
    # every task's first delivery breaks off at its third row; with ALWAYS set, every one does
    def open(self):
        delivery, send, rows = super().open(), sinks._JsonFile.send, []
        from pyspark import TaskContext
        first = TaskContext.get().attemptNumber() == 0
        def breaking(row):
            rows.append(row)
            if len(rows) == 3 and (first or os.environ.get("ALWAYS")):
                raise OSError("made to fail")
            send(delivery, row)
        delivery.send = breaking
        return delivery

spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
folder = Breaking(sys.argv[1])
try:
    sinks.deliver(spark.range(50, numPartitions=4), folder)
except Exception:
    print("failed")
print(sorted(r.id for r in folder.read(spark, "id long").collect()))
"""


@pytest.mark.parametrize("always", [False, True])
def test_failed_tasks_deliver_nothing_twice(scratch_dir, always):
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)} | ({"ALWAYS": "1"} if always else {})
    done = subprocess.run([sys.executable, "-c", FAILING, scratch_dir + "/sink"], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.splitlines() == (["failed", "[]"] if always else [str(list(range(50)))]), done.stderr[-2000:]


def test_blank_lines_can_be_read_from_the_job(spark, sf0001):
    from pyspark.sql import Observation

    blank = Observation("blank")
    books.word_count_with_blank_line_counter_job(spark, sf0001, blank).collect()
    assert blank.get["blank_lines"] == spark.read.parquet(f"{sf0001}/book_lines.parquet").where("line = ''").count() > 0


def test_dry_spell_crosses_months_and_the_latest_wins(spark):
    # made-up readings for the test
    days = ["20250130", "20250131", "20250201", "20250203", "20250204", "20250205", "20250207"]
    rows = [("s", d, "PRCP", 0, None) for d in days] + [("s", "20250207", "PRCP", 3, None), ("wet", "20250101", "PRCP", 1, None)]
    df = spark.createDataFrame(rows, "station string, day string, element string, value int, qflag string")
    assert [tuple(r) for r in weather.longest_dry_spells(df).collect()] == [("s", "20250203", "20250205", 3)]


def _jvm_split(text: str, sep: str) -> list[str]:
    """The JVM rule, written out: trailing empty tokens go, an empty text gives ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_spaces_matches_jvm_rule_on_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    import re

    from tablework.functions.text import split_non_word, split_spaces

    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=" ab\t.é", max_size=12))
    def collect(line):
        samples.append(line)

    collect()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, line string")
    rows = df.select("i", split_spaces("line").alias("t"), split_non_word("line").alias("w")).collect()
    spaces = {r.i: r.t for r in rows}
    words = {r.i: r.w for r in rows}
    assert all(spaces[i] == _jvm_split(s, " ") for i, s in enumerate(samples))
    for i, s in enumerate(samples):
        expected = [""] if s == "" else re.split("[^A-Za-z0-9_]+", s)
        while s and expected and expected[-1] == "":
            expected.pop()
        assert words[i] == expected, (s, words[i], expected)


def test_long_separator_runs_take_linear_time(spark):
    import time

    from tablework.functions.text import split_non_word

    line = F.concat(F.repeat(F.lit("-"), 1_000_000), F.lit("x"), F.repeat(F.lit("- "), 500_000))
    df = spark.range(1).select(split_non_word(F.concat(line, F.col("id").cast("string"), F.lit("!")).alias("line")).alias("words"))
    start = time.perf_counter()
    assert df.first().words == ["", "x", "0"]
    assert time.perf_counter() - start < 10  # planning included; a quadratic rule takes hours


def test_polynomial_products_with_nan(spark):
    import math

    from tablework.plans.features import polynomial_expand

    rows = spark.createDataFrame([(1, float("nan"), 0.0)], "sample_id long, m1 double, m2 double")
    terms = polynomial_expand(rows).first().terms
    assert [math.isnan(t) for t in terms] == [True, True, True, False, True, True, False, True, False]


def test_json_column_without_values_stays(spark, scratch_dir):
    from tablework.plans.formats import json_roundtrip

    people = spark.createDataFrame([(1, "a", None)], "friend_id long, name string, age int")
    assert [tuple(r) for r in json_roundtrip(people, scratch_dir + "/people").collect()] == [(1, "a", None)]


def test_expected_counts_beyond_long_products(spark):
    from tablework.plans.stats import contingency_table

    rows = spark.range(4).selectExpr("'a' AS category", "double(id % 2) AS label")
    assert [r.expected for r in contingency_table(rows).collect()] == [2.0, 2.0]
