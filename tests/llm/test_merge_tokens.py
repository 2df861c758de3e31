"""The tokenizer against the sentencepiece library, on made-up strings."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from vitalflow.llm import merge_tokens

SIGNS = ["the ", "  ", " ", "▁", "a", "in", "ing", "\n", "\t", "é", "ß", "漢字", "😀", "\x00", "<s>", "</s>", "1", "23",
         "token", "=", " " * 17, "!!", "***", "zzz", "ñ", "́", "²."]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library_ids(model_file, text):
    return sentencepiece.SentencePieceProcessor(model_file=model_file).encode(text, add_bos=True, add_eos=True)


def test_encodes_and_decodes_as_the_library(model_file):
    with open(model_file, "rb") as file:
        own = merge_tokens.MergeTokenizer(merge_tokens.read_vocabulary(file.read()))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pick = random.Random(7)
    texts = ["", *("".join(pick.choices(SIGNS, k=pick.randrange(14))) for _ in range(5000)),
             *("".join(chr(pick.randrange(1, 0xD7FF)) for _ in range(20)) for _ in range(300)),
             "x" * 5000, "abracadabra" * 700]
    for text in texts:
        packed = own.encode(text)
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert list(memoryview(packed).cast("I")) == ids, text
        assert own.decode(packed) == library.decode(ids), text


def test_documents(spark, model_file):
    rows = [(1, "Two words", "x"), (2, None, None), (None, "", "y"), (1, "Two words", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    out = merge_tokens.encode_documents(docs, model_file)
    assert out.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    found = sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in out.collect())
    n = len(library_ids(model_file, "Two words"))
    assert found == [(0, 2, ""), (1, n, "Two words"), (1, n, "Two words"), (2, 2, "")]
    assert merge_tokens.encode_documents(docs.limit(0), model_file).count() == 0
