"""Finding and redacting secrets: passwords, tokens and keys.

Strict patterns find assignments to credential names, cloud access keys and long hexadecimal strings; these are always
reported. Other values in a credential's context (``the passphrase is ...``, ``user:...@host``) may be anything, often a word
or a placeholder. They are reported if they would be hard to guess.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .guess_cost import GuessCost, vocabulary_words

#: ``value`` is what only its cost to guess gives away.
KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
#: Credential names followed by a value, either directly or, if it has a digit, after a verb; and passwords in addresses.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|(?:api|access|private|secret)[ _-]?key)["'`]?"""
                     r"""(?:\s*(?:[:=]+>?|->)\s*["'`]?|\s+(?:is|was)\s+["'`]?(?=\S*[0-9])|(?<=bearer)\s+(?=\S*[0-9]))([^\s"'`<>]+)"""
                     r"""|://[^\s/:@]+:([^\s/@]+)@""", re.I | re.A)
CLOSING = ".,;:!?)]}"
#: Bits from which a value is a secret (a million million guesses), and at which counting stops.
MIN_BITS, MOST_BITS = 40.0, 256.0


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value: tuple[int, int]


def in_order(spans: list[Secret]) -> list[Secret]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def strict_secrets(text: str) -> list[Secret]:
    """Leftmost matches of each kind that do not overlap, without those that are too short."""
    found = [Secret("assign", *m.span(), m.span(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [Secret("access", *m.span(), m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [Secret("hex", *m.span(), m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def context_values(text: str) -> Iterator[Secret]:
    """Whatever stands where a credential might stand."""
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        end = start + len(text[start:end].rstrip(CLOSING))
        if start < end:
            yield Secret("value", start, end, (start, end))


def secrets(text: str, cost: GuessCost, min_bits: float = MIN_BITS) -> list[tuple[Secret, float]]:
    """All secrets of a text in order, each with the bits of its value."""
    strict = strict_secrets(text)
    bits = lambda s: cost.bits(text[slice(*s.value)], MOST_BITS)
    found = [(s, bits(s)) for s in strict]
    ahead = 0
    furthest = 0  # end of the strict finds that begin before the value's end
    for s in context_values(text):
        while ahead < len(strict) and strict[ahead].start < s.end:
            furthest = max(furthest, strict[ahead].end)
            ahead += 1
        if furthest <= s.start and (b := bits(s)) >= min_bits:
            found.append((s, b))
    return sorted(found, key=lambda f: (f[0].start, KINDS.index(f[0].kind), f[0].end))


def redacted(text: str, spans: list[Secret]) -> str:
    """``text`` with the value of each secret replaced by ``[SECRET]``; values that overlap are replaced as one."""
    parts, end = [], 0
    for start, stop in sorted(s.value for s in spans):
        if start >= end:
            parts += [text[end:start], "[SECRET]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find_secrets(docs: DataFrame, words_path: str, min_bits: float = MIN_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``spans`` (kind, start, end and the value's bits) and ``redacted``.

    Starts and ends count code points, ends exclusive; spans are in the order of their start and then kind. Kinds other than
    ``value`` are the strict finds. Bits are counted up to ``MOST_BITS``. Whole texts are searched; a null text counts as empty.
    ``words_path`` names a tokenizer's file of ranks, whose words guessers try first; every executor must have it.
    Other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = GuessCost(vocabulary_words(words_path))
        for batch in batches:
            spans, texts = [], []
            for text in batch.column(1).to_pylist():
                found = secrets(text, cost, min_bits)
                spans.append([{"kind": s.kind, "start": s.start, "end": s.end, "bits": bits} for s, bits in found])
                texts.append(redacted(text, [s for s, _ in found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span), pa.array(texts, pa.string())], ["id", "spans", "redacted"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    spans = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("bits", "double")
    schema = T.StructType().add(rows.schema["id"]).add("spans", T.ArrayType(spans)).add("redacted", "string")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the strict finds.

    ``tokenizers`` is the folder of vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    words = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"), words)
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    is_kind = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter("spans", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    strict = F.filter("spans", lambda s: s["kind"] != "value")
    return found.select("doc_id", *counts, F.sha2(as_text(strict), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
