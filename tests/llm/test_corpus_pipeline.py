import os
import random

import corpus_pipeline
from lakecraft.llm.personal_data import strict_spans
from lakecraft.llm.tokenizing import WordEncoder


def test_stages_keep_clean_documents_and_act_on_the_others(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    toxic = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").select("doc_id")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        seen[name] = (docs, stage(spark, docs, tables).cache())
        docs = seen[name][1]
    before, after = seen["toxicity"]
    assert after.columns == before.columns
    removed = before.join(after, "doc_id", "left_anti")
    assert removed.join(toxic, "doc_id").count() > 0.7 * toxic.count()
    before, after = seen["near_duplicates"]
    assert after.columns == before.columns and 0 < after.count() < before.count()
    before, after = seen["personal_data"]
    assert after.columns == before.columns and after.count() == before.count()
    rows = after.collect()
    assert not any(strict_spans(r.text or "") for r in rows)
    old = {r.doc_id: r for r in before.collect()}
    assert all(r == old[r.doc_id] for r in rows if not strict_spans(old[r.doc_id].text or ""))
    before, after = seen["packing"]
    assert {r.doc_id for r in after.select("doc_id").collect()} == {r.doc_id for r in rows}


def test_run_on_rows_with_nulls_and_ties(spark, tmp_path):
    rng = random.Random(1)
    text = " ".join(f"w{rng.randrange(50)}" for _ in range(60))  # made-up words
    rows = [(1, text), (2, text), (3, None), (4, ""), (5, "write to a@b.cd")]
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {1, 3, 5}
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for i, kept in ((1, text), (3, ""), (5, "write to [EMAIL]")):
        assert [bytes(r.ids) for r in out if r.doc_id == i] == [next(iter(encoder.encode([kept]))) + bytes(4)]


def test_stages_judge_rows_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(2)
    words = lambda: " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(60))  # made-up words
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    frame = lambda rows: spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], schema)
    left = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, frame(rows), str(tmp_path)).collect()), key=repr)

    marked = [(i, words() + (" grubzak" * 5 if i % 2 else "")) for i in range(200)]
    spark.createDataFrame([(i, 1, i % 2) for i, _ in marked], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    toxic, clean = words() + " grubzak" * 5, words()
    rows = left(corpus_pipeline.drop_toxic, [*marked, (None, toxic), (None, clean), (900, toxic), (900, clean)])
    assert [r for r in rows if r[0] in (None, 900)] == [(900, clean), (None, clean)]

    a, b, c, d = (words() for _ in range(4))
    assert left(corpus_pipeline.drop_near_duplicates, [(None, a), (None, b), (3, b), (4, c), (4, c), (4, d), (None, d)]) == sorted(
        [(None, a), (3, b), (4, c), (4, d)], key=repr)

    # The address is made up.
    assert left(corpus_pipeline.redact_personal_data, [(None, "to a@b.cd"), (7, "or a@b.cd"), (7, "a@b.cd"), (7, "none")]) == sorted(
        [(None, "to [EMAIL]"), (7, "or [EMAIL]"), (7, "[EMAIL]"), (7, "none")], key=repr)
