"""Parity with the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.llm.sentencepieces import PieceCodec, decode_documents, encode_documents, parse_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a SentencePiece model in TOKENIZER_DIR")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(parse_model(file.read()))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\tabethnE.,<>s/é▁漢😀\x00"), st.characters(exclude_categories=["Cs"])))))
def test_any_text_has_the_same_ids(codec, library, texts):
    assert [x.tolist() for x in codec.encode(texts)] == library.encode(texts)
    assert all(codec.decode(x) == t for t, x in zip(texts, codec.encode(texts)) if "▁" not in t)


def test_whole_table(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    encoded = encode_documents(docs, MODEL)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = encoded.collect()
    assert len(rows) == len(texts) and all(r.lossless and r.n_tokens == len(r.tokens) for r in rows)
    assert [r.tokens for r in rows] == library.encode([texts[r.doc_id] for r in rows])
    assert {r.doc_id: r.text for r in decode_documents(encoded, MODEL).collect()} == texts


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "a"), (2, "b " * 300_000)]).selectExpr("*", "1 AS tokens")
    rows = sorted(encode_documents(docs, MODEL).collect(), key=lambda r: r.n_tokens)
    assert [r.n_tokens for r in rows[:3]] == [0, 0, 1] and rows[3].n_tokens >= 300_000
    assert {tuple(r.tokens) if r.tokens is not None else None for r in rows[:2]} == {None, ()}
    assert encode_documents(documents([]), MODEL).count() == 0
