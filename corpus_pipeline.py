"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept, and its decisions
take effect.  Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import bpe, line_dedup, mixing, quality, simhash
from tablework.llm.common import numbered, stored
from tablework.llm.jobs import tokenizer_file
from tablework.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.assess_quality(docs).where("quality.kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has; ``n_chars`` follows the text."""
    found = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.col("kept"), "n_chars": F.coalesce(F.length("kept"), F.lit(0)).cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    rows = numbered(docs, "near-duplicates")
    groups = simhash.near_duplicate_groups(rows.select("uid", "row.doc_id", "row.text"), shingle_words=3, max_bits=2)
    others = stored(groups.where("NOT first").select("uid"), "near-duplicate-copies")
    return rows.join(others.hint("merge"), "uid", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them: not at all, once or repeatedly."""
    rows = numbered(docs, "mixture")
    copies = mixing.mixed_copies(rows.select("uid", "row.doc_id", "row.source", "row.text"), weights=(5, 2, 1), most=3.0)
    taken = rows.join(copies.where("copies > 0").select("uid", "copies").hint("merge"), "uid")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary), vocabulary)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mixture", mix_sources),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns what the last one makes."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
