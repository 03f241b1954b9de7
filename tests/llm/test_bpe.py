"""Byte-pair encoding against the tokenizers library and a plain merge loop."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

from logsift.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")

TEXTS = [
    None, "", " \t\n", "It's a test, isn't it? We'LL see.", "x" * 50_000, "ab" * 20_000, "ΑΣ ΣΑΣ ΟΔΟΣ", "İstanbul Ǆ",
    "été été", "日本語のテキスト 123 ٣٤", "a<|endoftext|>b <|startoftext|><|nothing|>", "  \u0085\u001c​",
    "🙂🙂👩‍👩‍👧", "...!!!---", "a\x00b", "﻿bom", "same", "same",
]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    vocabulary = bpe.read_vocabulary(PATH)
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table, vocabulary), vocabulary).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want, text
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text_is_encoded_as_by_the_library(text):
    one = test_any_text_is_encoded_as_by_the_library
    if not hasattr(one, "pair"):
        one.pair = bpe.Tokenizer(bpe.read_vocabulary(PATH)), Library.from_file(PATH)
    own, library = one.pair
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_an_empty_table_gives_an_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(table, bpe.read_vocabulary(PATH)).count() == 0
