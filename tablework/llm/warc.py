"""WARC archives: written and read by Spark in splits of any size.

A reader that starts in the middle of an archive finds record beginnings by
their magic, but a payload may contain the same bytes.  So every candidate only
states where its successor would begin; jumping along these links from the
start of the file, twice as far each time, reaches exactly the true records.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.common import stored

MAGIC = "WARC/1.0\r\n"
_GAP = "\r\n\r\n"
#: Payloads below this many bytes are stored in full each time.
LEAST_REVISIT = 100


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines for the fields that have a value; line breaks in a value become spaces."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
                                 for name, value in lines])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every page (``page_id``, ``url``, ``html``) to WARC files in folder ``path``.

    Of pages with equal payloads of at least 100 bytes, those with the smallest
    page_id hold it and the others refer there.  A NULL html is an empty
    payload; a NULL page_id or url leaves its header out.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                         F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    # only payloads that occur again; stored, so that a short list is sent to the pages and not they to it
    firsts = stored(named.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"), "warc-firsts")
    known = named.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.col("size").cast("string"), F.lit(_GAP))
    block = F.when(revisit, reply).otherwise(F.concat(reply, "html"))
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", page(F.col("page_id"))),
        ("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Refers-To", F.when(revisit, page(F.col("first")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    # a record ends with two line breaks, which the writer puts after every row
    known.select(F.concat(F.lit(MAGIC), head, F.lit(_GAP), block)).write.option("lineSep", _GAP).text(path)


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _length(head: Column, most: Column | int) -> Column:
    """The stated content length, at most ``most``; NULL unless it is a number from 0 on."""
    stated = F.when(_field(head, "Content-Length").rlike("^[0-9]+[ \t]*$"), _field(head, "Content-Length"))
    # more digits than a long has are certainly too many
    return F.when(stated.isNotNull(), F.least(F.coalesce(stated.try_cast("long"), F.lit(most)), F.lit(most)))


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the records on each file's chain from offset 0.

    ``links`` has ``file``, ``at`` and ``next`` (offsets) of all candidates.
    Every round doubles the length of the jumps and of the chain known so far.
    The tables are as long as the archives have records, but compress so well
    that the planner takes them for small; hence the hints.
    """
    now = stored(links.select("file", "at", F.col("next").alias("jump"), (F.col("at") == 0).alias("seen")), "warc-jumps")
    while now.where("seen AND jump IS NOT NULL").limit(1).count():
        a, b = now.alias("a"), now.alias("b")
        hit = now.where("seen").select("file", F.col("jump").alias("at"), F.lit(True).alias("hit")).alias("h")
        now = stored(
            a.join(b.hint("merge"), (F.col("a.file") == F.col("b.file")) & (F.col("a.jump") == F.col("b.at")), "left")
            .join(hit.hint("merge"), (F.col("a.file") == F.col("h.file")) & (F.col("a.at") == F.col("h.at")), "left")
            .select("a.file", "a.at", F.col("b.jump").alias("jump"),
                    (F.col("a.seen") | F.coalesce("h.hit", F.lit(False))).alias("seen")), "warc-jumps")
    return now.where("seen").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``head`` (header lines) and binary ``block`` of every record below ``path``.

    Files are split at the magic and hence read in parallel.  A last record cut
    short has what there is of its block.  Quoted headers in payloads may state
    any length, or none that makes sense.
    """
    body = F.col("value").cast("binary")
    head = F.substring_index("value", _GAP, 1)
    pieces = stored(spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), F.octet_length("value").cast("long").alias("size"),
        F.octet_length(head).cast("long").alias("head_size"),
        _length(head, F.col("_metadata.file_size")).alias("length"), body.alias("body")), "warc-pieces")
    # where each piece begins: its place in the split, after all earlier splits
    order = Window.partitionBy("file", "split").orderBy("seq")
    width = F.col("size") + len(MAGIC)
    splits = pieces.groupBy("file", "split").agg(F.sum(width).alias("width"))
    before = F.sum("width").over(Window.partitionBy("file").orderBy("split")) - F.col("width")
    splits = splits.select("file", "split", before.alias("before"))
    placed = pieces.select("file", "split", "seq", "size", "head_size", "length", (
        F.sum(width).over(order) - width - len(MAGIC)).alias("inner")).join(splits, ["file", "split"])
    at = F.col("before") + F.col("inner")
    whole = F.col("head_size") + F.col("length") + 2 * len(_GAP)
    placed = stored(placed.select("file", "seq", at.alias("at"), (at + len(MAGIC) + whole).alias("next"),
                                  (F.col("size") == whole).alias("whole")), "warc-places")
    true = reachable(placed.where("at >= 0 AND next IS NOT NULL").select("file", "at", "next"))
    marked = placed.join(true.withColumn("true", F.lit(True)).hint("merge"), ["file", "at"], "left")
    in_file = Window.partitionBy("file").orderBy("at")
    is_true = F.coalesce("true", F.lit(False))
    # pieces that aren't records belong to the record before them, as far as it reaches
    owner = F.last(F.when(is_true, F.struct("at", "next")), ignorenulls=True).over(in_file)
    alone = is_true & (F.coalesce("whole", F.lit(False)) | F.coalesce(F.lead(is_true).over(in_file), F.lit(True)))
    others = stored(marked.select("seq", "file", "at", owner.alias("owner"), alone.alias("alone")).where("NOT alone").select(
        "seq", "file", "at", F.when(F.col("at") < F.col("owner.next"), F.col("owner.at")).alias("owner")), "warc-parts")
    parts = pieces.select("seq", "path", "body").join(others.where("owner IS NOT NULL"), "seq").groupBy("path", "owner").agg(
        F.array_sort(F.collect_list(F.struct("at", F.col("body").cast("string").alias("text")))).alias("parts"))
    joined = parts.select("path", F.array_join(F.transform("parts", lambda x: x["text"]), MAGIC).cast("binary").alias("body"))
    records = pieces.join(others, "seq", "left_anti").select("path", "body").unionByName(joined)
    head = F.substring_index(F.col("body").cast("string"), _GAP, 1)
    length = _length(F.col("head"), (1 << 31) - 1).cast("int")
    return records.withColumn("head", head).select(F.col("path").alias("file"), "head", F.substring(
        F.col("body"), F.octet_length("head") + len(_GAP) + 1, length).alias("block"))


def page_records(records: DataFrame) -> DataFrame:
    """Page, type and full payload's size and digest of records that hold or refer to web pages."""
    head, reply = F.col("head"), F.substring_index(F.col("block").cast("string"), _GAP, 1)
    page = lambda name: F.regexp_extract(_field(head, name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    payload = F.substring(F.col("block"), F.octet_length(reply) + len(_GAP) + 1, F.octet_length("block"))
    held = _field(head, "WARC-Type") == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(held, F.octet_length(payload)).otherwise(_length(reply, (1 << 63) - 1)).cast("long").alias("payload_bytes"),
        F.when(held, F.sha2(payload, 256)).otherwise(
            F.substring_index(_field(head, "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        _field(head, "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
