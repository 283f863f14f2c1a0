"""One job per corpus operator: read a stored table, apply the operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import (
    alignment,
    bpe,
    fingerprints,
    licenses,
    line_dedup,
    main_text,
    mixing,
    pii,
    quality,
    simhash,
    token_files,
    warc,
    whitening,
)
from tablework.session import work_path
from tablework.sources.tables import read_table


def document_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    docs = read_table(spark, base_dir, "documents")
    return quality.assess_quality(docs, carry=["doc_id"]).select("row.doc_id", "quality.*")


def document_fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and how alike they are."""
    found = fingerprints.fingerprint_edits(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("tree")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_tree")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        fingerprints.likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
        F.size(fingerprints.changed_sections(F.col("tree"), F.col("edited_tree"))).alias("n_changed_sections"),
    )


def document_licenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences whose notices stand in every document, and the notice sentences that show it."""
    docs = read_table(spark, base_dir, "documents")
    return licenses.scan_licenses(docs, carry=["doc_id"]).select("row.doc_id", "sentence_ids", "licenses")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near duplicates."""
    docs = read_table(spark, base_dir, "documents").withColumn("uid", F.monotonically_increasing_id())
    return simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_deduplication_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the remaining text's hash after shared lines are left to their first document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def source_mixture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mixture by source weights takes from every document, repeats counted."""
    docs = read_table(spark, base_dir, "documents").withColumn("uid", F.monotonically_increasing_id())
    return mixing.mixed_copies(docs, weights=(5, 2, 1), most=3.0).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_roundtrip_job(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    with open(vocabulary or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        saved = file.read()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, saved), saved)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and ``base_sha256`` cover what is written plainly; ``spans``
    and ``n_disguised`` also have what was disguised.
    """
    found = pii.find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"))


def page_archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and describe every page's record."""
    path = work_path(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def token_files_job(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to coded files, read these back, and describe every document."""
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        saved = file.read()
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, saved, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article's text of every page, without what surrounds it."""
    found = main_text.extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_whitening_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first sixteen whitened coordinates of every embedding, and how exact they are."""
    found = whitening.whiten(read_table(spark, base_dir, "embeddings"), components=16, carry=["vec_id"])
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def tokenizer_alignment_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    with open(tokenizer_file("byte_bpe_50k.json", folder), encoding="utf-8") as file:
        first = file.read()
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as file:
        second = file.read()
    found = alignment.align_tokens(read_table(spark, base_dir, "documents"), first, second, carry=["doc_id"])
    return found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                        "count_sum", "groups_sha256")
