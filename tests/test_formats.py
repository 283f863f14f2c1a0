import pytest

from tablework.plans import formats as fm
from tests.oracle import assert_same_rows

CASES = [
    (fm.people_json_roundtrip_job, fm.PEOPLE_JSON_ROUNDTRIP_SQL),
    (fm.samples_libsvm_roundtrip_job, fm.SAMPLES_LIBSVM_ROUNDTRIP_SQL),
    (fm.teenagers_global_view_job, fm.TEENAGERS_GLOBAL_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, digits=9)


def test_json_missing_field_reads_as_null(spark, scratch_dir):
    # made-up people rows for the test
    df = spark.createDataFrame([(1, "Ana", None, 3), (2, None, 20, None)], "friend_id long, name string, age int, num_friends int")
    back = {r.friend_id: r for r in fm.json_roundtrip(df, scratch_dir + "/j").collect()}
    assert back[1].age is None and back[2].name is None and back[2].age == 20


def test_delimited_and_text_readers(spark, scratch_dir):
    import os

    from tablework.sources.files import read_delimited, read_text

    # made-up rows for the test: a tab-separated ratings file and a comma-separated people file
    tsv = os.path.join(scratch_dir, "u.data")
    with open(tsv, "w") as f:
        f.write("196\t242\t3\t881250949\n186\t302\t3\t891717742\n")
    ratings = read_delimited(spark, tsv, "user_id long, movie_id long, rating double, ts long", sep="\t")
    assert [tuple(r) for r in ratings.collect()] == [(196, 242, 3.0, 881250949), (186, 302, 3.0, 891717742)]
    csv = os.path.join(scratch_dir, "people.csv")
    with open(csv, "w") as f:
        f.write('0,Will "Bill",33,385\n1,Jean-Luc,26,2\n')
    people = read_delimited(spark, csv, "id int, name string, age int, num_friends int")
    assert [r.name for r in people.collect()] == ['Will "Bill"', "Jean-Luc"]
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w") as f:
        f.write("0,Will,thirty,385\n")
    with pytest.raises(Exception):
        read_delimited(spark, bad, "id int, name string, age int, num_friends int").collect()
    lines = os.path.join(scratch_dir, "book.txt")
    with open(lines, "w") as f:
        f.write("one two\n\n  three\n")
    assert [r.line for r in read_text(spark, lines).collect()] == ["one two", "", "  three"]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_people_text_keeps_every_character(spark, scratch_dir, sep):
    # made-up names for the test
    names = ["", None, " a ", 'say "hi"', "a,b", "tab\there", "two\nlines", "cr\r\n", "\\", "\\N", "\\e", "\\bn", "C:\\new", "\0x", "#é", '"']
    rows = [(n, name, None if n % 2 else n, n) for n, name in enumerate(names)] + [(None, None, None, None)] * 2
    people = spark.createDataFrame(rows, "friend_id long, name string, age int, num_friends int")
    folder = f"{scratch_dir}/people-{ord(sep)}"
    fm.write_people_text(people, folder, sep)
    back = fm.read_people_text(spark, folder, sep)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
    assert back.dtypes == people.dtypes


@pytest.mark.parametrize("line,columns", [("1,a,2", "friend_id"), ("1,a,2,3,4", "friend_id"), ("1,a,two,3", "*")])
def test_people_text_fails_on_a_malformed_record(spark, scratch_dir, line, columns):
    folder = f"{scratch_dir}/bad-{abs(hash(line))}"
    spark.createDataFrame([(line,)], "value string").write.text(folder)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        fm.read_people_text(spark, folder).select(columns).collect()


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_people_text_roundtrip(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(fm.people_text_roundtrip_job(spark, base), base, fm.PEOPLE_TEXT_ROUNDTRIP_SQL)
