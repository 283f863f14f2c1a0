"""Operators over documents, against plain Python over small rows made up for the tests."""

import random
import re
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablework.llm import fingerprints, licenses, line_dedup, mixing, pii, quality, simhash, token_files
from tablework.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, uid string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [rng.choice("abcdefgh") * rng.randint(1, 4) + str(n % 7) for n in range(60)]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += texts[:10] + [t.upper() + " end" for t in texts[10:20]]  # copies and near copies
    texts += [None, "", " \n\t ", "word", "A shared line of text\nother", "a SHARED line of text \nmore", "x y " * 5000]
    made = [(n, t, ["en", None, "de"][n % 3], ["a", "b", None][n % 3], "clash", "clash") for n, t in enumerate(texts)]
    return made + [made[3], (None, texts[5], "en", "a", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, rows, none):
    want = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        again = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)] += 1
    found = quality.assess_quality(docs, min_rows=5).select("row.doc_id", "quality.*").collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    assert all(not r.kept for r in found if r.base_failed or r.n_words < 10)
    assert quality.assess_quality(none).count() == 0


def test_sketch_quantiles_stay_within_their_error(spark):
    values = spark.range(1, 10001).selectExpr("id % 2 AS g", "double(id) AS v")
    sketch = quality.quantile_sketches(values, ["g"], "v")
    for r in quality.sketch_quantiles(sketch, ["g"], {"q": 0.25, "m": 0.5}).collect():
        assert abs(r.q / 2500 - 1) < 0.02 and abs(r.m / 5000 - 1) < 0.02


def test_equal_texts_have_equal_roots_and_edits_are_located(spark):
    old = "One here. Two here.\nThree here. Four here.\nFive."
    new = old.replace("Three", "3")
    pair = spark.createDataFrame([(old, new)], "a string, b string").select(
        fingerprints.merkle_tree(F.col("a")).alias("a"),
        fingerprints.merkle_tree(F.col("b")).alias("b"))
    r = pair.select("a", "b", fingerprints.changed_sections(F.col("a"), F.col("b")).alias("changed"),
                    fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).first()
    assert r.a.root != r.b.root and 0.5 < r.near < 1
    assert [(c.section, len(c.paragraphs)) for c in r.changed] == [(1, 1)]


def test_edits_and_likeness_by_hand(spark):
    texts = ["One here. Two here.\nThree here.\n", "Other words. More of them.\n", "", "One here. Something else. \n", None, "é no stop at all", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    likeness = lambda a, b: fingerprints.likeness(F.col(a), F.col(b)).alias(b)
    found = fingerprints.fingerprint_edits(docs).select("doc_id", "n_chars", "edited", likeness("tree", "edited_tree"), likeness("tree", "next_tree")).collect()

    def parts(text):
        return {p for line in text.splitlines(keepends=True) for p in re.split(r"(?<=[.!?\n])(?![.!?\n])", line) if p.strip()}

    def alike(a, b):
        return 1.0 if a == b else len(parts(a) & parts(b)) / max(len(parts(a)), len(parts(b)), 1)

    assert len(found) == len(texts)
    for r in found:
        text, after = texts[r.doc_id] or "", texts[r.doc_id - 1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited) == (len(text), edited)
        assert (r.edited_tree, r.next_tree) == (alike(text, edited), alike(text, after)), r.doc_id


def test_every_document_meets_the_next(docs, rows, none):
    found = fingerprints.with_next_document(docs, buckets=7).selectExpr("doc_id", "text", "next.text AS after").collect()
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id not in (None, 0, 3, 4):  # neighbours of repeated and unnamed rows may be those
            assert r.after == texts[r.doc_id - 1]
    assert fingerprints.with_next_document(none).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    texts = ["Prose.\n# Licensed under the\n# Apache License, Version 2.0.\nMore.", "no stop\nReleased under the MIT License.\nx",
             "A b. C d.", "D e. B b. A b.", None, ""]
    known, rules = [("a", "A b."), ("c", "C d.")], [("AC", ["a", "c"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("row.doc_id").collect()] == [["Apache-2.0"], ["MIT"], [], [], [], []]
    own = licenses.scan_licenses(docs, sentences=known, rules=rules).orderBy("row.doc_id").collect()
    assert [r.licenses for r in own] == [[], [], ["AC"], [], [], []]


@pytest.mark.parametrize("mark", [" *", "#", "//"])
@pytest.mark.parametrize("between", [True, False])
def test_licences_in_commented_headers(spark, mark, between):
    wording = dict(reversed(licenses.SENTENCES))
    notices = {"Apache-2.0": ["apache-grant"], "MIT": ["mit-grant", "", "mit-notice"], "GPL-3.0": ["gpl-grant", "", "gpl-no-warranty"]}
    texts = []
    for ids in notices.values():
        lines = ["Copyright 2020 The Foo Authors", *[""] * between]  # made up
        for name in ids:
            lines += textwrap.wrap(wording[name], 60) if name else [""]
        texts.append("\n".join(f"{mark} {line}".rstrip() for line in lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("row.doc_id").collect()] == [[name] for name in notices]


def test_common_licences_and_the_longer_notice_first(spark):
    wording = dict(licenses.SENTENCES)
    two = "\n\n".join(wording[x] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    three = two + "\n * Neither the name of Foo Inc. " + wording["bsd-endorse"]  # made up
    cases = [(two, ["BSD-2-Clause"]), (three, ["BSD-3-Clause"]), (two + "\n\n" + three, ["BSD-2-Clause", "BSD-3-Clause"]),
             (wording["isc-grant"], ["ISC"]), (wording["mpl-grant"] + " 2.0. If a copy", ["MPL-2.0"]),
             ("Licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
             (wording["gpl2-grant"] + "\n" + wording["gpl-no-warranty"], ["GPL-2.0"]),
             (wording["lgpl21-grant"] + "\n" + wording["gpl-no-warranty"], ["LGPL-2.1"]),
             (wording["unlicense-grant"], ["Unlicense"]), (wording["cc0-grant"], ["CC0-1.0"])]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("row.doc_id").collect()] == [want for _, want in cases]


def test_shared_lines_stay_in_the_first_document(docs, rows, none):
    holders = defaultdict(set)
    last = 1 << 62
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[line.strip().lower()].add(last if i is None else i)
    want = Counter()
    for i, t, *_ in rows:
        keep = [x for x in (t or "").split("\n") if len(k := x.strip().lower()) < 10 or min(holders[k]) == (last if i is None else i)]
        want[i, "\n".join(keep)] += 1
    found = line_dedup.drop_repeated_lines(docs).select("row.doc_id", "kept").collect()
    assert Counter((r.doc_id, r.kept or "") for r in found) == want
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_near_duplicate_groups_equal_all_pairs(docs, rows, none):
    def own(text):
        words = (text or "").lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    numbered = docs.select("doc_id", "text").withColumn("uid", F.monotonically_increasing_id())
    for bits in (2, 6):
        values = [own(t) for _, t, *_ in rows]
        group = list(range(len(rows)))
        for a in range(len(rows)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= bits and group[a] != group[b]:
                    group = [group[b] if g == group[a] else g for g in group]
        least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
        found = simhash.near_duplicate_groups(numbered, max_bits=bits).collect()
        assert Counter((r.doc_id, r.component_id) for r in found) == Counter((r[0], least[g]) for r, g in zip(rows, group))
        assert sum(r.first for r in found) == len(set(group))
    assert simhash.near_duplicate_groups(none.drop("uid").withColumn("uid", F.lit(1).cast("long"))).count() == 0


def test_component_roots_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {n: 0 for n in range(1, 201)} | {501: 500}


def test_mixture_meets_its_targets(docs, rows, none):
    numbered = docs.drop("uid").withColumn("uid", F.monotonically_increasing_id())
    found = mixing.mixed_copies(numbered).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    targets = {(r.source_size, r.target) for r in found}
    assert abs(sum(t for _, t in targets) - sum(s for s, _ in targets)) < 1e-6
    assert all(t <= 3 * s + 1e-9 for s, t in targets)
    assert mixing.mixed_copies(none.drop("uid").withColumn("uid", F.lit(1).cast("long"))).count() == 0


def test_rounding_keeps_sums_and_expectations():
    size = np.random.default_rng(1).integers(1, 50, 300).astype(float)
    taken = np.zeros(300)
    for seed in range(400):
        part = np.full(300, 0.3)
        assert mixing.pivotal_round(size, part, np.random.default_rng(seed), True) is None
        assert set(part) <= {0.0, 1.0} and abs((size * part).sum() - 0.3 * size.sum()) <= 25
        taken += part
    assert abs(taken.mean() / 400 - 0.3) < 0.02 and abs(taken / 400 - 0.3).max() < 0.15


@pytest.mark.parametrize("text,found", [
    ("to jane.doe at example dot com now", "jane.doe at example dot com"),  # all made up
    ("x jane [at] example (dot) org.", "jane [at] example (dot) org"),
    ("plus four nine one five one two three four five six seven eight", "plus four nine one five one two three four five six seven eight"),
    ("jаne@exаmple.com", "jаne@exаmple.com"),
    ("jаne@example.com", "jаne@example.com"), ("jane@example.cоm", "jane@example.cоm"),
    ("jane dot doe@example.com", "jane dot doe@example.com"), ("jane@example.com, а", None),
    ("write to jane at example.com", "jane at example.com"), ("an anecdote: read more at example.com", None),
    ("call +1 415 five five five 0123 now", "+1 415 five five five 0123"), ("10 dot 0 dot zero dot 1", "10 dot 0 dot zero dot 1"),
    ("10.0.0.1 one of two", None), ("jane at example dot dev", "jane at example dot dev"),
    ("me at jane dot doe at example dot pl", "jane dot doe at example dot pl"),
    ("write at jane dot doe@example.com", "jane dot doe@example.com"),
    ("look at the dot there", None), ("", None),
    ("sign up at example.com", None), ("prices start at example.com", None), ("They work at example.com", None),
    ("arrive at noon dot the train", None), ("mail jane at example.com", "jane at example.com"),
    ("ask jane_d at example.com", "jane_d at example.com"), ("0" * 5000 + ".1.1.1", None),
])
def test_disguises_are_found_at_their_source_place(text, found):
    assert [text[a:b] for _, a, b, hidden in pii.find_spans(text) if hidden] == ([found] if found else [])


def test_plain_spans_are_those_of_the_patterns():
    def digits(found, least, most):
        return least <= sum(c.isdigit() for c in found) <= most

    def luhn(found):
        values = [int(c) for c in found if c.isdigit()][::-1]
        return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0

    wanted = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda f: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda f: all(int(p) < 256 for p in f.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda f: digits(f, 13, 19) and luhn(f)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: digits(f, 9, 15)),
    }
    rng = random.Random(2)
    parts = ["@", ".", "a", "b-c", "1", "25", "255", "4111 1111 1111 1111", "+1", "-", " ", "(", "é", "\n", "000", "example.com", "a@b.c"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        expected = {k: [m.span() for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in wanted.items()}
        assert pii.plain_spans(text) == expected, text


def test_time_grows_with_the_number_of_addresses():
    def seconds(n):
        text = "jane dot doe@example.com, jane@example.org; " * n
        start = time.perf_counter()
        assert len(pii.find_spans(text)) == 3 * n
        return time.perf_counter() - start

    seconds(1000)
    assert min(seconds(16000) for _ in range(3)) < 8 * min(seconds(4000) for _ in range(3))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 20000])
def test_range_coder_round_trip_and_checksum(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49408).astype("<u4")
    block = token_files.encode_block(ids, 49408)
    assert (token_files.decode_block(block) == ids).all()
    if n > 500:
        assert len(block) < 4 * n
        damaged = bytearray(block)
        damaged[-200] ^= 255
        with pytest.raises(ValueError):
            token_files.decode_block(bytes(damaged))
