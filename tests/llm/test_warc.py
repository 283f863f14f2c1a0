import hashlib

from tablework.llm import warc


def test_magic_in_payloads_revisits_and_odd_rows(spark, scratch_dir):
    # the third page quotes a whole record, the fourth only the magic, many times
    quoted = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    long = "x" * 150
    rows = [
        (1, "http://a", long), (2, "http://b", long), (3, "http://c", quoted * 3 + "é" * 60),
        (4, None, "WARC/1.0\r\n" * 50), (5, "http://e\r\nX: y", None), (6, "http://f", ""), (7, "http://g", "short"),
        (8, "http://h", "short"), (None, "http://i", "unnamed"), (9, "http://j", quoted),
    ]
    path = scratch_dir + "/archives"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(2), path)
    found = {r.page_id: r for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        assert found[page_id].payload_bytes == len((html or "").encode())
        assert found[page_id].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
    assert (found[2].record_type, found[2].refers_to) == ("revisit", 1)
    assert found[2].payload_digest == found[1].payload_digest
    assert all(r.record_type == "response" and r.refers_to is None for n, r in found.items() if n != 2)


def test_pages_that_quote_senseless_lengths(spark, scratch_dir):
    # made-up payloads that look like records with lengths no reader can follow
    lengths = ["lots", "1" * 20, "9223372036854775807", "-5", "", "3.5", "7 bytes", "99999999", "0"]
    rows = [(n, "http://a", f"page {n} WARC/1.0\r\nContent-Length: {length}\r\n\r\nrest {'é' * n}") for n, length in enumerate(lengths)]
    path = scratch_dir + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    found = {r.page_id: r for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    assert {n: (r.payload_bytes, r.payload_digest) for n, r in found.items()} == {
        n: (len(html.encode()), hashlib.sha256(html.encode()).hexdigest()) for n, _, html in rows}


def test_reading_in_small_splits_changes_nothing(spark, scratch_dir):
    path = scratch_dir + "/archives"
    pages = spark.range(300).selectExpr(
        "id AS page_id", "'http://x' AS url", "repeat(concat('WARC/1.0\\r\\n', id), cast(id % 40 AS int)) AS html")
    warc.write_archives(pages.coalesce(1), path)
    whole = {tuple(r) for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        split = {tuple(r) for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == whole and len(whole) == 300


def test_no_pages(spark, scratch_dir):
    path = scratch_dir + "/archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.page_records(warc.read_archives(spark, path)).count() == 0
