"""How hard a password is to guess: the cheapest way to spell it, by dynamic programming.

A guesser who knows how people choose passwords tries words, dates, repeats and walks on the keyboard before random
characters. A value is cut into such spans so that the sum of their costs, in bits (the logarithm of the number of
guesses), is lowest. What is left over costs as much as trying all characters of its kind.
"""

from __future__ import annotations

import base64
import math
import re

KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
#: Characters that often stand for letters.
SWAPPED = str.maketrans("@4301!$57", "aaeoiisst")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01]))?"
                  r"|(?:0[1-9]|[12][0-9]|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)[0-9]{2}", re.A)
#: Bits to name a year of a lifetime, a day in it, the first key of a walk, a step in a new direction, a further step, and how far back a repeat reaches.
YEAR, DAY, FIRST_KEY, TURN, STEP, REPEAT = math.log2(120), math.log2(120 * 366), math.log2(47), 3.0, 0.2, 4.0
LONGEST_WORD, LONGEST_PERIOD = 20, 8


def _single(char: str) -> float:
    """Bits of one character that nothing explains, by how many there are of its kind."""
    if "0" <= char <= "9":
        return math.log2(10)
    return math.log2(26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 1000)


def _directions() -> dict[tuple[str, str], tuple[int, int]]:
    """Direction of the step between neighbouring keys."""
    place = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys) if key != " "}
    return {(a, b): (y - v, x - u) for a, (v, u) in place.items() for b, (y, x) in place.items() if abs(y - v) <= 1 and abs(x - u) <= 1 and a != b}


DIRECTIONS = _directions()


def _direction(a: str, b: str):
    """How ``b`` follows ``a`` on the keyboard or in the alphabet; None if it doesn't."""
    if a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1:
        return ord(b) - ord(a)
    return DIRECTIONS.get((a, b))


class GuessCost:
    """Bits of values, given the words that guessers try, most frequent first."""

    def __init__(self, words: list[str]):
        self.words: dict[str, float] = {}
        for rank, word in enumerate(words, 2):
            self.words.setdefault(word.lower(), math.log2(rank))

    def _word(self, text: str, lower: str, plain: str) -> float | None:
        """Bits of a word as written, in lower case, and with letters for the characters that stand for them."""
        if lower in self.words:
            return self.words[lower] + (text != lower)
        if plain in self.words:
            return self.words[plain] + (text != lower) + sum(a != b for a, b in zip(lower, plain))
        return None

    def bits(self, value: str, enough: float = math.inf) -> float:
        """Cost of the cheapest spelling of ``value``, or ``enough`` if it costs that or more. The time grows with the length only."""
        best = [0.0]
        walk, last = math.inf, None  # the cheapest spelling that ends in a walk, and the walk's direction
        repeats = [math.inf] * (LONGEST_PERIOD + 1)
        lower = value.lower() if len(value.lower()) == len(value) else value
        plain, dates, words = lower.translate(SWAPPED), {}, self.words
        for end, char in enumerate(lower, 1):
            start = end - 1
            if "0" <= char <= "9" and (date := DATE.match(value, start)):
                for stop, bits in {start + 4: YEAR, date.end(): YEAR if date.end() == start + 4 else DAY}.items():
                    if stop == date.end() or value[start:start + 2] in ("19", "20"):
                        dates[stop] = min(dates.get(stop, math.inf), best[start] + bits)
            cost = min(best[start] + _single(char), dates.pop(end, math.inf))
            for first in range(max(0, end - LONGEST_WORD), end - 2):
                if plain[first:end] in words or lower[first:end] in words:
                    cost = min(cost, best[first] + self._word(value[first:end], lower[first:end], plain[first:end]))
            direction = _direction(lower[start - 1], char) if start else None
            if direction is None:
                walk = math.inf
            else:
                walk = min(walk + (STEP if direction == last else TURN), best[start - 1] + FIRST_KEY + TURN)
            last = direction
            cost = min(cost, walk)
            for period in range(1, min(LONGEST_PERIOD, start) + 1):
                same = lower[start - period] == char
                repeats[period] = min(repeats[period], best[start] + REPEAT) if same else math.inf
                cost = min(cost, repeats[period])
            best.append(cost)
            if min(best[-LONGEST_WORD:]) >= enough:
                return enough
        return min(best[-1], enough)


def vocabulary_words(path: str) -> list[str]:
    """Words of three letters or more in a tokenizer's file of ranks (base 64 of the bytes, then the rank), which puts frequent ones first."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    words = (token.decode("utf-8", "ignore").strip() for _, token in ranked)
    return [word for word in words if len(word) > 2 and word.isalpha()]
