"""Merkle fingerprints of documents.

A text is cut into sections (lines) and those into paragraphs (sentences), with
no character lost.  Every paragraph, section and whole text gets a digest of
what lies below it, so equal roots mean equal texts, and two trees are compared
from the top: only sections whose digests differ can hold an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.common import let, stored

#: Cuts after a line's end, and after a sentence's stop; both are zero-width and keep every character.
SECTION_CUT = r"(?<=\n)"
PARAGRAPH_CUT = r"(?<=[.!?\n])(?![.!?\n])"
#: Paragraphs that most texts have, such as what follows a last stop; they say nothing about likeness.
BLANKS = ("", " ", "\n", " \n", "\r\n")


def merkle_tree(text: Column) -> Column:
    """Struct of ``root`` and ``sections``; each section has a ``digest`` and its paragraphs' short ``leaves``.

    NULL and empty text have the same tree: one section with one empty paragraph.
    """
    def section(part: Column) -> Column:
        digests = F.transform(F.split(part, PARAGRAPH_CUT), lambda p: F.sha2(p, 256))
        return let(digests, lambda d: F.struct(
            F.sha2(F.array_join(d, ""), 256).alias("digest"),
            F.transform(d, lambda x: F.substring(x, 1, 8)).alias("leaves"),
        ))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_CUT), section)
    return let(sections, lambda s: F.struct(
        F.sha2(F.array_join(F.transform(s, lambda x: x["digest"]), ""), 256).alias("root"),
        F.transform(s, lambda x: F.struct(
            F.substring(x["digest"], 1, 8).alias("digest"), x["leaves"].alias("leaves"))).alias("sections"),
    ))


def fingerprint_text(tree: Column) -> Column:
    """The tree as one string: root, then ``section=leaf,leaf`` branches."""
    branches = F.transform(
        tree["sections"], lambda s: F.concat(s["digest"], F.lit("="), F.array_join(s["leaves"], ",")))
    return F.concat(tree["root"], F.lit(":"), F.array_join(branches, ";"))


def _leaves(tree: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(tree["sections"], lambda s: s["leaves"])))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger tree's distinct paragraphs, blank ones aside, that both trees have; 1 for equal roots."""
    blank = F.array(*[F.substring(F.sha2(F.lit(b), 256), 1, 8) for b in BLANKS])
    written = lambda tree: F.array_except(_leaves(tree), blank)
    shared = let(written(a), lambda x: let(written(b), lambda y: (
        F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y), F.lit(1)))))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(shared)


def changed_sections(old: Column, new: Column) -> Column:
    """Where the branches of ``new`` differ: section number and its paragraphs that ``old`` lacks.

    Sections whose digest occurs in ``old`` are unchanged and never opened.
    """
    known = F.transform(old["sections"], lambda s: s["digest"])
    numbered = F.transform(new["sections"], lambda s, i: F.struct(
        i.alias("section"), s["digest"].alias("digest"), s["leaves"].alias("leaves")))
    unknown = let(F.array_except(F.transform(new["sections"], lambda s: s["digest"]), known), lambda fresh: F.filter(
        numbered, lambda s: F.array_contains(fresh, s["digest"])))
    return let(_leaves(old), lambda had: F.transform(unknown, lambda s: F.struct(
        s["section"].alias("section"), F.array_except(s["leaves"], had).alias("paragraphs"))))


def with_next_document(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``tree`` of every document beside ``next`` (text and tree) in descending doc_id.

    The first document follows the last.  NULL ids come last; equal ids are
    ordered by a hash of their text.  Documents are dealt by ranges of their
    ids, and every range also gets a copy of the first document of the range
    below it, so each text is shuffled once.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.where("doc_id IS NOT NULL").approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    bounds = sorted({int(b) for b in bounds or [] if b is not None})
    text = F.coalesce(docs["text"], F.lit(""))
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b < docs["doc_id"]))
    placed = docs.select(
        bucket.alias("bucket"), docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"),
        text.alias("text"))
    # one row per range: its first document, and the range that comes before it
    firsts = placed.groupBy("bucket").agg(F.max(F.struct("doc_id", "tie")).alias("first")).select(
        "bucket", "first.*", F.coalesce(
            F.min("bucket").over(Window.orderBy("bucket").rowsBetween(1, 1)),
            F.min("bucket").over(Window.partitionBy(F.lit(0)))).alias("before"))
    firsts = stored(firsts, "range-firsts").alias("f")
    heads = placed.alias("p").join(F.broadcast(firsts), (
        (F.col("p.bucket") == F.col("f.bucket")) & F.col("p.doc_id").eqNullSafe(F.col("f.doc_id"))
        & (F.col("p.tie") == F.col("f.tie")))).select(
            F.col("f.before").alias("bucket"), "p.doc_id", "p.tie", "p.text", F.lit(True).alias("guest"))
    ordered = placed.withColumn("guest", F.lit(False)).unionByName(heads).withColumn("tree", merkle_tree(F.col("text")))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())
    return ordered.withColumn("next", F.lead(F.struct("text", "tree")).over(order)).where("NOT guest").select(
        "doc_id", "text", "tree", "next")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and say how alike they and the next document are.

    The edited copy ends in the beginning of the next document: a third of its
    code points (rounded down), or fewer if the next text is shorter.
    """
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = with_next_document(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), "tree", F.col("next.tree").alias("next_tree"),
        F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next.text"), F.lit(1), cut)).alias("edited"),
    )
    return edited.withColumn("edited_tree", let(F.col("edited"), merkle_tree))
