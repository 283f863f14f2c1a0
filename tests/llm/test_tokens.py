import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablework.llm import bpe, token_files
from tablework.llm.jobs import tokenizer_file

TEXTS = [
    "", None, "a", "aaaa" * 50, "<|endoftext|>x <|endoftext|>", "  \n\n x\t  y ", "don't I'LL we've", "日本語 🙂🙂 ñandú", "\x00\x01",
    "x" * 5000, "1234567 89", "a  b", " a b ", "\n a", "x \t y  z ", " ", "The end.\nThe END",
]


def _read(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def test_byte_bpe_equals_the_library_and_decodes(spark):
    saved = _read("byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = bpe.decode_ids(bpe.encode_texts(docs, saved), saved).orderBy("doc_id").collect()
    library = Tokenizer.from_str(saved)
    for r, text in zip(found, TEXTS, strict=True):
        assert r.ids == library.encode(text or "", add_special_tokens=False).ids
        assert r.decoded == (text or "")


def test_word_tokens_equal_the_library():
    saved = _read("word_bpe_49k.json")
    library, pick = Tokenizer.from_str(saved), random.Random(3)
    latin = [chr(c) for c in range(0x250)]
    odd = latin + list("ΣσςΟ日本🙂ᄀ가\u0301\u0308\u2003\u212b") + ["<|endoftext|>", "'s", "'LL"]
    texts = ["".join(latin), *(f"a{c}b {c}" for c in latin), "ΟΔΟΣ ΟΔΟΣ"]
    texts += ["".join(pick.choices(odd if n % 2 else latin, k=pick.randint(0, 60))) for n in range(1000)]
    encoder = token_files.WordTokens(saved, remembered=500)
    for at in range(0, len(texts), 100):
        found = encoder.encode(texts[at:at + 100])
        for text, start, size in zip(texts[at:at + 100], found.starts, found.sizes, strict=True):
            assert found.flat[start:start + size].tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_are_cut_where_the_tokenizer_cuts_them():
    cut, counts = token_files.cut_latin(["Don't!'s 42", "", "É²''ll'Re x'", "'"])
    assert cut.to_pylist() == ["don", "'t", "!'", "s", "4", "2", "é", "²", "''", "ll", "'re", "x", "'", "'"]
    assert counts.tolist() == [6, 0, 7, 1]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 60_000])
@pytest.mark.parametrize("vocabulary", [1, 50, 49_408])
def test_blocks_give_back_their_ids(n, vocabulary):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, vocabulary, n), np.zeros(n, np.int64), draw.zipf(1.2, n) % vocabulary):
        assert (token_files.decode_block(token_files.encode_block(ids, vocabulary)) == ids).all()


def test_a_damaged_block_is_noticed():
    data = bytearray(token_files.encode_block(np.arange(5000) % 77, 100))
    data[-9] ^= 5
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(bytes(data))


def test_token_files_hold_all_documents_in_order(spark, scratch_dir):
    saved, path = _read("word_bpe_49k.json"), os.path.join(scratch_dir, "ids")
    docs = spark.createDataFrame([(50 - n, t) for n, t in enumerate(TEXTS)] + [(None, "unnamed")], "doc_id long, text string")
    token_files.write_token_files(docs.repartition(4), path, saved, end_id=2)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    library, at = Tokenizer.from_str(saved), 0
    for r, (doc_id, text) in zip(found, [*reversed([(50 - n, t) for n, t in enumerate(TEXTS)]), (None, "unnamed")], strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (doc_id, at, zlib.crc32(ids))
        at += len(ids)
