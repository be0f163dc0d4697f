"""Encoding and decoding with SentencePiece vocabularies of merges, by shared-prefix Viterbi.

Such an encoding is defined by merging neighbours in order of score. It can also be found from left
to right: the encoding of a prefix ends in one certain piece, and a sequence of pieces is the
encoding of its text exactly if each two neighbours are the encoding of theirs. So a forward pass over
the prefixes of a word, in which a piece scores only if it fits the piece before it, gives the same
result, and words that begin alike share the pass over their common beginning.

The distinct words of a block of texts, each with its mark for the space before it, are sorted. Going through them
in this order visits the trie of their prefixes depth first, and only the branch below the
common prefix with the previous word is computed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokenizing import WordCache

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Pairs of pieces whose fit is remembered by a task, and rows handled at once.
KNOWN_PAIRS, ROWS_AT_ONCE = 300_000, 500


def marked_words(text: str) -> list[str]:
    """``text`` with marks for spaces, one also at its start, cut before each run of marks."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or "\0" in text:
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", f"\0{SPACE}")).split("\0")


class PieceVocabulary:
    """Pieces of a model file whose type is BPE with byte fallback and whose text normalisation is the identity."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Whether an ending of a piece is itself a piece; what is missing here ends no piece.
        self.endings = {piece[k:]: piece[k:] in self.ids for piece in self.ids for k in range(len(piece))}
        self.fits: dict[tuple[str, str], bool] = {}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece spans several words")
        self.text_of = [model.id_to_piece(i).replace(SPACE, " ").encode() if not (model.is_control(i) or model.is_unknown(i)) else b"" for i in ids]
        for value, i in enumerate(self.bytes):
            self.text_of[i] = bytes([value])

    def merged(self, text: str) -> list[str]:
        """The definition: merge the neighbours whose joint piece scores highest, the leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            joint = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joint:
                return parts
            k = min(joint)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fit(self, before: str, piece: str) -> bool:
        pair = before, piece
        if pair not in self.fits:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            self.fits[pair] = self.merged(before + piece) == [part for part in pair if part]
        return self.fits[pair]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted ``words``."""
        endings, fits = self.endings, self.fits
        last = [""]  # the piece in which each prefix of the current word ends
        previous = ""
        for word in words:
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece = word[start:end]
                known = endings.get(piece)
                # A single character always stands for itself, as bytes if it is no piece; longer endings must be pieces.
                while not ((known or start == end - 1) and (fits.get((last[start], piece)) or self._fit(last[start], piece))):
                    start -= 1
                    piece = word[start:end]
                    known = endings.get(piece)
                last.append(piece)
            ids: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            yield ids[::-1]
            previous = word

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the space that every encoding begins with. Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def worker_vocabulary(model_path: str) -> PieceVocabulary:
    """The vocabulary, loaded once per Python worker. What it remembers serves the worker's later tasks too."""
    return PieceVocabulary(model_path)


@cache
def worker_encoder(model_path: str) -> WordCache:
    """An encoder whose known words serve a Python worker's later tasks too."""
    return WordCache(marked_words, worker_vocabulary(model_path).encode_words, known_words=450_000)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``pieces``, the ids of its whole text. A null text has none.

    Other columns are ignored. ``model_path`` must be readable by every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model_path)
        for batch in (whole.slice(k, ROWS_AT_ONCE) for whole in batches for k in range(0, len(whole), ROWS_AT_ONCE)):
            encoded = list(encoder.encode(batch.column(1).to_pylist()))
            offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            values = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "pieces"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text of ``pieces_col``; a null list has an empty text. A column named ``decoded`` is replaced."""
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(model_path)
        for batch in batches:
            # In parts, because ids take many times their space as Python numbers.
            parts = (batch.column(at).slice(k, ROWS_AT_ONCE).to_pylist() for k in range(0, len(batch), ROWS_AT_ONCE))
            texts = [vocabulary.decode(ids or []) for part in parts for ids in part]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    at = kept.columns.index(pieces_col)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def documents_in_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded, and their texts decoded again.

    ``tokenizers`` is the folder of vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    model_path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return decode_pieces(encode_pieces(spark.read.parquet(f"{tables}/documents.parquet"), model_path), model_path)
