import os

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecraft.llm.pieces import PieceVocabulary, decode_pieces, documents_in_pieces, encode_pieces, marked_words
from lakecraft.llm.tokenizing import WordCache

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY, VOCABULARY = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceVocabulary(MODEL)


def encode(texts):
    return [np.frombuffer(b, "<u4").tolist() for b in WordCache(marked_words, VOCABULARY.encode_words).encode(texts)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("  \n\tetaoinshrdluéß▁\0中ⱥ😀."), st.characters(exclude_categories=["Cs"])), max_size=50), max_size=5))
def test_pieces_are_those_of_the_library(texts):
    assert encode(texts) == LIBRARY.encode(texts)
    assert [VOCABULARY.decode(ids) for ids in encode(texts)] == [t.replace("▁", " ") for t in texts]


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in documents_in_pieces(spark, tables).collect()}
    assert {i: r.decoded for i, r in rows.items()} == texts
    assert [rows[i].pieces for i in texts] == LIBRARY.encode(list(texts.values()))


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "a" * 100_000, 2), (3, " " * 5000, 2)], "doc_id long, text string, pieces int")
    rows = decode_pieces(encode_pieces(df, MODEL), MODEL).collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(1, ""), (1, ""), (None, "a" * 100_000), (3, " " * 5000)]
    assert rows[2].pieces == LIBRARY.encode("a" * 100_000) and rows[3].pieces == LIBRARY.encode(" " * 5000)
    assert encode_pieces(df.limit(0), MODEL).count() == 0
