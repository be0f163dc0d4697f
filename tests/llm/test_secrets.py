import hashlib
import math
import os
import random
import re

import pytest

from lakecraft.llm import guess_cost
from lakecraft.llm.guess_cost import GuessCost, vocabulary_words
from lakecraft.llm.secrets import document_secrets, find_secrets, secrets, strict_secrets

# All credentials in this file are made up for the tests.
WORDS = ["the", "password", "horse", "correct", "staple", "battery", "monkey", "change"]


@pytest.fixture(scope="module")
def cost():
    return GuessCost(vocabulary_words(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


def plain_strict(text):
    """The patterns as they are told, tried at every place."""
    found = []
    patterns = {"assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for rank, (kind, (pattern, group, least)) in enumerate(patterns.items()):
        at, compiled = 0, re.compile(pattern)
        while at < len(text):
            m = compiled.match(text, at)
            if m and len(m[group]) >= least:
                found.append((m.start(), rank, m.end(), kind))
            at = m.end() if m else at + 1
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_strict_finds_match_the_patterns():
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "toKen", "ſecret", '"', "'", " ", "  ", ":", "=", "AKIA", "AKI", "0123456789abcdef", "deadbeef", "Z9", "abcdefghijkl", "é", "\n", "A1B2C3D4E5F6G7H8"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert [s[:3] for s in strict_secrets(text)] == plain_strict(text)


def cheapest(value, cost):
    """Every way to cut a value, span by span."""
    best = [0.0] + [math.inf] * len(value)
    for end in range(1, len(value) + 1):
        for start in range(end):
            part, lower = value[start:end], value[start:end].lower()
            options = [sum(map(guess_cost._single, lower))]
            word = cost._word(part, lower, lower.translate(guess_cost.SWAPPED))
            if 3 <= len(part) <= 20 and word is not None:
                options.append(word)
            if guess_cost.DATE.fullmatch(part):
                options.append(guess_cost.YEAR if len(part) == 4 else guess_cost.DAY)
            steps = [guess_cost._direction(a, b) for a, b in zip(lower, lower[1:])]
            if steps and None not in steps:
                options.append(guess_cost.FIRST_KEY + guess_cost.TURN + sum(guess_cost.STEP if a == b else guess_cost.TURN for a, b in zip(steps, steps[1:])))
            for period in range(1, min(8, start) + 1):
                if all(value[i].lower() == value[i - period].lower() for i in range(start, end)):
                    options.append(guess_cost.REPEAT)
            best[end] = min(best[end], best[start] + min(options))
    return best[-1]


def test_cost_is_that_of_the_cheapest_cut():
    rng, cost = random.Random(4), GuessCost(WORDS)
    parts = [*WORDS, "H0rse", "M0nk3y", "2019", "1999-12-31", "31.12.1999", "19991231", "qwerty", "zaq1", "4321", "abcd", "aaaa", "xy", "x9", "&", "É", "7"]
    for _ in range(400):
        value = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 6)))
        assert cost.bits(value) == pytest.approx(cheapest(value, cost)), value
        assert cost.bits(value, 25.0) == pytest.approx(min(25.0, cheapest(value, cost)))


def test_guessable_values_are_left_alone(cost):
    found = lambda text: [text[s.start:s.end] for s, _ in secrets(text, cost)]
    assert found("Your pwd: changeme, the passphrase is required. Secret = monkey2019! token economy; password -> qwertyuiop123456") == []
    assert found("The passphrase is kV8#tq2!Lm9z.") == ["kV8#tq2!Lm9z"]
    assert found("see ftp://backup:w9$Gh2-pQx7L@files.example.com/a and http://example.com:8080/") == ["w9$Gh2-pQx7L"]
    assert found("Authorization: Bearer u8K2mQ0xZt5VbN1r") == ["u8K2mQ0xZt5VbN1r"]


def test_odd_rows_and_long_texts(spark):
    key = "0123456789abcdef"
    texts = [None, "", f"x token='{key}' y", "pwd=" + "7fK/" * 50_000, "password" + " " * 1_000_000 + "= " + key, "secret is " * 100_000, "É" * 1000 + key]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, key, 2), (None, key, 2)], "doc_id long, text string, spans int")
    rows = find_secrets(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").collect()
    by_id = {r.doc_id: r for r in rows}
    spans = lambda i: [(s.kind, s.start, s.end) for s in by_id[i].spans]
    assert len(rows) == 9 and spans(0) == spans(1) == spans(5) == [] and by_id[0].redacted == ""
    assert spans(2) == [("assign", 2, 25), ("hex", 9, 25)] and by_id[2].redacted == "x token='[SECRET]' y"
    assert spans(3) == []  # a repeat, however long
    assert spans(4) == [("assign", 0, 1_000_026), ("hex", 1_000_010, 1_000_026)]
    assert spans(6) == spans(None)[:0] + [("hex", 1000, 1016)]


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = document_secrets(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_strict(texts[r.doc_id])
        joined = ",".join(":".join(map(str, s)) for s in expected)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and set(joined.split(",")) <= set(r.spans.split(","))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in expected) for kind in ("assign", "access", "hex")]
