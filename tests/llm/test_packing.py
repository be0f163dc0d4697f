import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecraft.llm import packing
from lakecraft.llm.packing import best_fit, documents_packed, improve, pack, pack_documents
from lakecraft.llm.tokenizing import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BY_WORD, WHOLE = WordEncoder(VOCABULARY), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t a'sB1.　\0\x1c"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=4))
def test_words_encode_like_whole_texts(texts):
    texts = texts + ["x <|endoftext|> y", "a<|endoftext|>"]
    assert [np.frombuffer(b, "<u4").tolist() for b in BY_WORD.encode(texts)] == [WHOLE.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=30))
def test_search_keeps_items_and_never_adds_bins(lengths):
    first = best_fit(lengths, 20)
    before = len(first)
    after = improve(first, lengths, 20)
    assert sorted(i for b in after for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 20 for b in after) and len(after) <= before


def test_search_empties_a_bin_that_best_fit_leaves():
    lengths = [7, 6, 3, 3, 3, 4, 4]
    first = [[0], [1, 2], [3, 4, 5], [6]]
    after = improve([list(b) for b in first], lengths, 10)
    assert len(after) == 3 and all(sum(lengths[i] for i in b) <= 10 for b in after)


def check(rows, texts, column="ids"):
    """Whole documents, exact ids, gapless sequences."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {i for i, _ in texts}
    for i, text in texts:
        ids = np.array(WHOLE.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 2048 for r in pieces[1:])
        for r in pieces:
            expected = ids[r.start:r.start + r.length].tobytes()
            assert r[column] == (zlib.crc32(expected) if column == "ids_crc32" else expected)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: (r.offset, r.length)):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    return len(by_sequence)


def test_documents_are_packed_whole(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice(["alpha", "beta", "né", "12"]) for _ in range(rng.choice([0, 5, 300, 900, 5000])))) for i in range(120)]
    texts += [(500, None), (501, ""), (None, "one"), (503, "x" * 9000)]
    docs = spark.createDataFrame([(i, t, 5, "s") for i, t in texts], "doc_id long, text string, length int, offset string")
    rows = pack_documents(docs, VOCABULARY).collect()
    sequences = check(rows, texts)
    assert sequences <= len(best_fit([r.length for r in rows], 2048))


def test_many_groups_waste_little(spark):
    rows = spark.range(30_000).select((F.pmod(F.xxhash64("id"), F.lit(1500)) + 1).alias("length"), F.lit("kept").alias("offset"), F.col("id").alias("group"))
    got = pack(rows).groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    total = sum(r.fill for r in got)
    assert all(r.fill == r.end <= 2048 for r in got) and total == rows.agg(F.sum("length")).first()[0]
    assert len(got) <= 1.001 * total / 2048


def test_no_rows_and_odd_lengths(spark):
    assert pack(spark.createDataFrame([], "length long")).count() == 0
    rows = pack(spark.createDataFrame([(None,), (0,), (5000,)], "length long")).collect()
    assert len(rows) == 3 and {r.offset for r in rows} == {0}


def test_small_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    check(documents_packed(spark, tables).collect(), [tuple(r) for r in docs], "ids_crc32")


def test_long_white_space_is_encoded_like_any_other_text():
    runs = [" " * 2_000_000, "\n" * 2_000_000, "x" + " " * 5000 + "y", "x" + " " * 5000, "\u3000" * 3000 + "\n" * 3000 + "'s", "\x1c" * 3000 + "\t" * 1000 + " a" + " \n" * 2000 + "\nb"]
    assert [np.frombuffer(b, "<u4").tolist() for b in BY_WORD.encode(runs)] == [WHOLE.encode(t, add_special_tokens=False).ids for t in runs]


def test_levels_go_on_while_they_save_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 100)
    rows = spark.range(800).select(F.when(F.col("id") % 8 == 0, 900).otherwise(1100).alias("length"))
    found = pack(rows).groupBy("sequence_id").agg(F.sum("length").alias("fill")).agg(F.count("*"), F.max("fill")).first()
    assert tuple(found) == (700, 2000)  # each short row shares a long one's sequence, all other long ones are alone
