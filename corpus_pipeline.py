"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns a DataFrame, which is written
and read again before the next stage begins. All but the last return the columns of ``documents``.
Each row is judged by itself, also if its ``doc_id`` is null or repeated.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm.packing import pack_documents
from lakecraft.llm.personal_data import find_personal_data, fit_span_model
from lakecraft.llm.simhash_join import near_duplicates
from lakecraft.llm.storage import checkpoint_dir, keep_compressed
from lakecraft.llm.toxicity import fit_toxicity, score_toxicity


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs``, kept with a ``row_key`` that is unique and never null."""
    return keep_compressed(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = with_row_key(docs)
    scores = score_toxicity(rows, fit_toxicity(docs, labels), "row_key")
    return rows.join(scores.where("predicted = 1").select("row_key"), "row_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; null ids come last."""
    rows = with_row_key(docs)
    ranked = rows.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("rank"))
    kept = near_duplicates(ranked, "rank").where("rank.row_key = component_id.row_key").select("rank.row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their personal data replaced by its kind; ``n_chars`` follows the new text."""
    rows = with_row_key(docs)
    found = find_personal_data(rows, fit_span_model(docs), "row_key").where(F.size("spans") > 0).select("row_key", "redacted")
    changed = F.col("redacted").isNotNull()
    return (rows.join(found, "row_key", "left")
            .withColumn("text", F.when(changed, F.col("redacted")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.char_length("redacted").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every piece of every document, with their place in sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result kept as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
