"""Finding and redacting personal data: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with checks (number ranges, the Luhn checksum) find data in its usual form; these
spans are always redacted. Generators of high recall propose further, overlapping spans: numbers
in other groupings, addresses written as ``name (at) host (dot) org``. Gradient-boosted trees judge
those by their format and context, and a threshold per kind, set on held-back examples, selects
what is redacted as well.

The trees learn from the corpus itself: strict finds, rewritten into the looser styles in their
own surroundings, are the positive examples, and what the generators propose elsewhere in the
same texts (order numbers, digests, versions) are the negative ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .boosting import BoostedTrees, fit_boosted_trees_to_table
from .storage import keep_compressed

KINDS = ("email", "ip", "card", "phone")
NUMBERS = ("card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run: later ones would see the same text after them.
STRICT_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
STRICT_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: What may stand between the digit groups of a number.
BETWEEN = " ()./_-"
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ()./_-]{0,2}[0-9])+")
LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|[\[(]dot[\])]| dot )[0-9]{1,3}){3}(?![0-9])", re.I)
LOOSE_AT = re.compile(r" ?[(\[{] ?at ?[)\]}] ?| at (?=[A-Za-z0-9-]+ dot )| @ ?|@ ", re.I)
LOOSE_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[{] ?dot ?[)\]}] ?| dot )[A-Za-z0-9-]+)+", re.I)

#: Words that tend to stand before each kind of data.
CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
        "card": ("card", "visa", "credit", "pay"), "phone": ("phone", "tel", "call", "fax", "mobile")}
CONTEXT = 40
#: The precision that a threshold must keep, and the steps between 0 and 1 that it is chosen from.
MIN_PRECISION, STEPS = 0.98, 8192


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _strict_emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
            free = host.end()
        at = text.find("@", free if host else at + 1)


def strict_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap, without those that fail their kind's check."""
    found = list(_strict_emails(text))
    if DIGIT.search(text):
        for m in STRICT_IP.finditer(text):
            parts = [part.lstrip("0") for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append(("ip", *m.span()))
        for m in STRICT_CARD.finditer(text):
            digits = only_digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in STRICT_PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return in_order(found)


def _loose_numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """All runs of whole digit groups within a longer run that have as many digits as a card or phone number."""
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    for i, (first, _) in enumerate(groups):
        first -= text[first - 1:first] == "("
        first -= text[first - 1:first] == "+"
        n = 0
        for a, b in groups[i:i + 19]:
            n += b - a
            if n > 19:
                break
            if text[b:b + 1].isalnum():
                continue
            if n >= 12:
                yield "card", first, b
            if 7 <= n <= 15:
                yield "phone", first, b


def loose_spans(text: str) -> Iterator[Span]:
    """What might be personal data in an unusual form. Spans may overlap."""
    for m in LOOSE_AT.finditer(text):
        start = m.start()
        while start and text[start - 1] in LOCAL:
            start -= 1
        host = LOOSE_HOST.match(text, m.end()) if start < m.start() else None
        if host:
            yield "email", start, host.end()
    if DIGIT.search(text):
        yield from (("ip", *m.span()) for m in LOOSE_IP.finditer(text))
        for m in LOOSE_NUMBER.finditer(text):
            yield from _loose_numbers(text, *m.span())


class Covered:
    """The characters of a text that lie in spans."""

    def __init__(self, length: int, spans: list[Span]):
        self.marks = bytearray(length)
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.marks[span[1]:span[2]] = b"\1" * (span[2] - span[1])

    def overlaps(self, span: Span) -> bool:
        return self.marks.find(1, span[1], span[2]) >= 0


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + 1]
    digits = only_digits(body)
    groups = [len(g) for g in re.findall("[0-9]+", body)] or [0]
    lower = before.lower()
    return [KINDS.index(kind), len(body), len(digits), len(digits) / len(body), len(groups), max(groups), min(groups), groups[-1],
            len(set(digits)), luhn(digits) if digits else 0, int(digits[:1] or -1), body.count("."), body.count("-"), body.count(" "),
            body.count("/") + body.count("_"), "(" in body, sum(c.isalpha() for c in body),
            before.rstrip(BETWEEN)[-1:].isdigit(), text[end:end + 3].lstrip(BETWEEN)[:1].isdigit(),
            before[-1:].isspace() or not before, before[-1:] in set("\"'=:#"), after.isspace() or not after,
            *(any(cue in lower for cue in CUES[k]) for k in KINDS)]


def rewritten(kind: str, body: str) -> str:
    """A strict find in one of the looser styles, chosen by a hash of its text."""
    pick = zlib.crc32(body.encode("utf-8", "replace"))
    if kind == "email":
        name, _, host = body.partition("@")
        return name + (" (at) ", " [at] ", " at ", " @ ")[pick % 4] + host.replace(".", (" (dot) ", " [dot] ", " dot ", ".")[pick % 4])
    if kind == "ip":
        return body.replace(".", ("[.]", "(.)", "[dot]", " dot ")[pick % 4])
    digits = only_digits(body)
    if kind == "card":
        return (".", "/", "_", "  ")[pick % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return (f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits[:-10]} {area} {first} {last}")[pick % 4]


def settings(kind: str, body: str) -> Iterator[tuple[str, str, str]]:
    """Forms of a strict find that the strict patterns miss, each with what stands before and after it.

    One is a looser style; numbers also stand in a usual form beside another number, chosen by a hash.
    """
    yield "", rewritten(kind, body), ""
    if kind in NUMBERS:
        pick = zlib.crc32(body.encode("utf-8", "replace"))
        other = (f"{1990 + pick % 40}-{pick % 12 + 1:02}-{pick % 28 + 1:02}", str(pick % 10 ** 6),
                 f"{pick % 223}.{pick % 251}.{pick % 241}.{pick % 239}")[pick % 3]
        if kind == "card":
            digits = only_digits(body)
            body = ("", " ", "-")[pick // 3 % 3].join(digits[i:i + 4] for i in range(0, len(digits), 4))
        yield (f"{other} ", body, "") if pick & 64 else ("", body, f" {other}")


def examples(text: str) -> Iterator[tuple[int, list[float]]]:
    """Labelled spans of a text: strict finds in other forms (1), and proposals apart from them (0).

    A proposal that holds only a part of a number, more than it, or its neighbour is a negative example.
    One that the strict patterns would find if it stood alone is none.
    """
    strict = strict_spans(text)
    for kind, start, end in strict:
        left, right = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        for before, body, after in settings(kind, text[start:end]):
            at, number = len(left + before), kind in NUMBERS
            inside, changed = (kind, at, at + len(body)), left + before + body + after + right
            for s in loose_spans(changed):
                if (s[0] in NUMBERS if number else s[0] == kind) and s[1] < inside[2] + len(after) and len(left) < s[2]:
                    yield int(s == inside or not number), features(changed, s)
    covered = Covered(len(text), strict)
    for s in loose_spans(text):
        if not covered.overlaps(s) and (s[0], 0, s[2] - s[1]) not in strict_spans(text[s[1]:s[2]]):
            yield 0, features(text, s)


@dataclass
class SpanModel:
    """Trees that judge proposed spans, and the probability from which each kind is redacted."""

    trees: BoostedTrees | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Selected spans that overlap neither a strict one nor a likelier (or as likely but longer) selected one."""
        if self.trees is None:
            return []
        covered, likely = Covered(len(text), strict), []
        proposed = (s for s in loose_spans(text) if s[0] in self.thresholds and not covered.overlaps(s))
        for some in batched(proposed, 4096):
            p = self.trees.probability(np.array([features(text, s) for s in some], float)).tolist()
            likely += [(-x, s[1] - s[2], s) for x, s in zip(p, some) if x >= self.thresholds[s[0]]]
        taken: list[Span] = []
        for _, _, s in sorted(likely):
            if not covered.overlaps(s):
                taken.append(s)
                covered.add(s)
        return taken


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def labelled_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The distinct examples of all texts: ``x`` (features), ``y`` (label), ``held`` and how often each occurs, ``n``.

    Those of a fifth of the texts, chosen by a hash of the text, are ``held`` back from the trees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = ((zlib.crc32(text.encode("utf-8", "replace")) % 5 == 0, *example) for text in batch.column(0).to_pylist() for example in examples(text))
            for found in batched(labelled, 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([held for held, _, _ in found]), pa.array([y for _, y, _ in found], pa.int32()),
                     pa.array([[float(v) for v in x] for _, _, x in found], pa.list_(pa.float64()))], ["held", "y", "x"])

    texts = docs.select(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "held boolean, y int, x array<double>").groupBy("held", "y", "x").agg(F.count(F.lit(1)).alias("n"))


def fit_span_model(docs: DataFrame, text_col: str = "text", min_precision: float = MIN_PRECISION) -> SpanModel:
    """Learn to judge loosely written personal data from all texts of a corpus.

    The trees are fitted to the examples that are not held back. A kind's threshold is the lowest
    probability from which the held-back examples reach ``min_precision``. A kind that never does,
    or has no positive example, is left to the strict patterns.
    """
    rows = keep_compressed(labelled_examples(docs, text_col))
    trees = fit_boosted_trees_to_table(rows.where("NOT held"))
    if trees is None:
        return SpanModel()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0].astype(np.int32)), pa.array((trees.probability(x) * STEPS).astype(np.int32)), *batch.columns[1:]],
                                                 ["kind", "step", "y", "n"])

    # At most one row for each kind and step.
    judged = (rows.where("held").select("x", "y", "n").mapInArrow(judge, "kind int, step int, y int, n long")
              .groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum(F.col("y") * F.col("n")).alias("hits")).orderBy(F.desc("step")).collect())
    thresholds = {}
    for k, kind in enumerate(KINDS):
        steps, n, hits = (np.array([r[c] for r in judged if r.kind == k], float) for c in ("step", "n", "hits"))
        good = np.flatnonzero(np.cumsum(hits) >= min_precision * np.cumsum(n))
        if len(good):
            thresholds[kind] = max(0.5, float(steps[good[-1]]) / STEPS)
    return SpanModel(trees, thresholds)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by the name of its first kind, as in ``[EMAIL]``."""
    parts, end = [], 0
    for kind, start, stop in in_order(spans):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``strict`` and ``spans`` (arrays of kind, start, end) and ``redacted``.

    Starts and ends count code points, ends exclusive. ``strict`` holds the finds of the strict patterns,
    ``spans`` also what ``model`` adds, both by start and then kind. Whole texts are searched; a null text
    counts as empty. Other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            columns: tuple[list, list, list] = [], [], []
            for text in batch.column(1).to_pylist():
                strict = strict_spans(text)
                every = in_order(strict + model.added(text, strict))
                for column, value in zip(columns, (as_rows(strict), as_rows(every), redacted(text, every))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], span), pa.array(columns[1], span), pa.array(columns[2], pa.string())],
                ["id", "strict", "spans", "redacted"])

    rows = _texts(docs, id_col, text_col)
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("strict", spans), T.StructField("spans", spans),
                           T.StructField("redacted", T.StringType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def documents_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the strict finds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_personal_data(docs, fit_span_model(docs))
    as_text = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    is_kind = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter("strict", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text("strict"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
