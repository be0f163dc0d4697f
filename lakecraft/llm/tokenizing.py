"""Token ids of whole texts, with one encoding per distinct word rather than per occurrence."""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import tiktoken

#: How the vocabulary's texts are split before merging, and the text of its special token, whose id follows the others.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words kept by a task, and characters of text handled at once.
KNOWN_WORDS, BLOCK_CHARS = 300_000, 1 << 20
#: White space next to a space: there the space does not simply open the next word.
RUN_OF_SPACE = re.compile(r" \s|\s ")
#: White space that the split pattern would search back and forth for too long.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
WORD_BREAK = re.compile(r"(?<=\S)(?= \S)")


def words(text: str) -> list[str]:
    """``text`` cut before each single space between words.

    Byte-level vocabularies never merge across such a cut, so the words may be encoded one by one.
    """
    if "\0" in text or RUN_OF_SPACE.search(text):
        return WORD_BREAK.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordCache:
    """Encodes texts word by word, each distinct word once while it is remembered.

    ``split`` cuts a text into words, and ``encode_words`` gives the ids of new words, in the order asked for.
    The last ``known_words`` words, or up to twice as many, are remembered.
    """

    def __init__(self, split: Callable[[str], list[str]], encode_words: Callable[[list[str]], Iterable[Iterable[int]]],
                 known_words: int = KNOWN_WORDS):
        self.split, self.encode_words, self.known_words = split, encode_words, known_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        block: list[list[str]] = []
        size = 0
        for text in texts:
            block.append(self.split(text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > self.known_words:
            self.known, self.older = {}, self.known  # words that are still in use move over again
        missing = set().union(*block).difference(self.known)
        self.known.update((word, self.older[word]) for word in missing.intersection(self.older))
        new = sorted(missing.difference(self.older))
        for word, encoded in zip(new, self.encode_words(new)):
            ids = array("I", encoded)
            if sys.byteorder == "big":
                ids.byteswap()
            self.known[word] = ids.tobytes()
        for text in block:
            yield b"".join(map(self.known.__getitem__, text))


class WordEncoder(WordCache):
    """Encodes with a byte-level vocabulary, given as a file of ranks (base 64 of the bytes, then the id).

    The text that stands for a special token is encoded as that token, wherever it occurs.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        super().__init__(words, lambda new: map(self._encode_word, new))

    def _encode_word(self, word: str) -> list[int]:
        if len(word) < 1000:
            return self._encode_text(word)
        ids, at = [], 0
        for run in LONG_SPACE.finditer(word):
            # A run is merged by itself, but for its last character, which belongs to what follows.
            stop = run.end() - (run.end() < len(word))
            ids += self._encode_text(word[at:run.start()]) + self.encoding._encode_single_piece(word[run.start():stop])
            at = stop
        return ids + self._encode_text(word[at:])

    def _encode_text(self, word: str) -> list[int]:
        return self.encoding.encode(word, allowed_special="all") if END_OF_TEXT in word else self.encoding.encode_ordinary(word)
