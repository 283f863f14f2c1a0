import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablework.llm import alignment, bpe

# Texts made up for the test: special tokens as plain text, runs that only one of the tokenizers joins, other scripts.
PARTS = ["the ", "council ", "bridge", "s", "'ll ", "  ", "        ", "\n", "\n\n", "été ", "中文字", "👩‍👧", "12", "3456 ", "<s>", "<|endoftext|>",
         "<0x41>", "--", "-----", "ﬁ", "\t", "\x00", "a", "b ", ". ", "Łódź "]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def by_hand(texts, files):
    """The expected columns, token by token, with the tokenizers library for A."""
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = bpe.byte_letters()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    docs, count = [], Counter()
    for text in texts:
        groups = []
        if text:
            left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, piece(i)) for i in b.encode(text)]
            whole = (" " + text).encode()
            if b"".join(x for _, x in left) == whole == b"".join(x for _, x in right):
                ends = []
                for side in (left, right):
                    at, found = 0, {}
                    for i, x in side:
                        at += len(x)
                        found[at] = i
                    ends.append(found)
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [tuple([i for at, i in side.items() if low < at <= high] for side in ends) for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        count.update(set(links))
        docs.append((groups, links))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    joined = lambda ids: ",".join(map(str, ids))
    for groups, links in docs:
        written = ";".join(f"{joined(xs)}|{joined(ys)}" for xs, ys in groups)
        yield (sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "",
               sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links))


@pytest.mark.parametrize("frequent", [1 << 16, 5, 0])
def test_alignment_agrees_with_one_by_hand(spark, files, frequent):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "▁ is no space", "the bridge", "the bridge", " " * 5000 + "x", "\n" * 300]
    rows = [(n, t, "x", 7) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, uid int").repartition(5)
    found = alignment.align_tokens(docs, *files, carry=["doc_id", "row", "uid"], frequent=frequent).select(
        "row.*", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert len(found) == len(texts) and {(r[1], r[2]) for r in found} == {("x", 7)}
    expected = list(by_hand(texts, files))
    for r in found:
        assert tuple(r)[3:] == expected[r.doc_id], repr(texts[r.doc_id])


def test_no_documents(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
