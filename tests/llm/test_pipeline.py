"""Every stage of the corpus pipeline on small, odd documents made up for the test."""

import pytest

import corpus_pipeline

LONG = " ".join(f"word{n % 97} of sentence {n}" for n in range(60))
ROWS = [
    (1, LONG, "en", "a", 1), (2, LONG, "en", "a", 1), (3, LONG + " end", "en", "b", 1), (3, LONG + " end", "en", "b", 1),
    (4, None, "en", "a", 0), (5, "", None, None, 0), (None, "a shared line of text\nand another line here", "de", "b", 1),
    (6, "a shared line of text\nbut the rest of it is different from all", "de", None, 1), (7, "short", "en", "a", 1),
    (8, "the same words again and again " * 40, "en", "a", 1), (9, "x " * 20_000, "en", "c", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def outputs(spark):
    """What each stage makes of the documents that the one before it kept, and of none."""
    found, docs = {}, spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        found[name] = docs.collect(), out.collect(), out.columns
        docs = out
    return found


def test_stages_keep_the_columns_and_only_known_documents(outputs):
    for before, after, columns in list(outputs.values())[:-1]:
        assert columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in after} <= {r.doc_id for r in before}


def test_bad_documents_go(outputs):
    assert {r.doc_id for r in outputs["quality_rules"][1]} & {4, 5, 7, 8, 9} == set()
    assert {1, 2, 3} <= {r.doc_id for r in outputs["quality_rules"][1]}


def test_shared_lines_stay_once(outputs):
    before, after, _ = outputs["line_dedup"]
    assert len(before) == len(after) and sum(LONG == r.text for r in after) == 1
    assert all(r.n_chars == len(r.text or "") for r in after)


def test_one_of_each_group_of_near_duplicates_stays(outputs):
    before, after, _ = outputs["near_duplicates"]
    texts = [r.text for r in after]
    assert len(texts) == len(set(texts)) and {t for t in texts} <= {r.text for r in before}


def test_documents_decode_to_their_text(outputs):
    before, after, _ = outputs["bpe"]
    assert sorted(r.decoded for r in after) == sorted(r.text or "" for r in before)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_no_documents(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
