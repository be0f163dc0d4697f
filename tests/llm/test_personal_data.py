import hashlib
import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecraft.llm.boosting import fit_boosted_trees, fit_boosted_trees_to_table
from lakecraft.llm.personal_data import documents_personal_data, examples, find_personal_data, fit_span_model, labelled_examples, loose_spans, luhn, redacted, strict_spans

# All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("0123456789+-. ()@aé%\n"), max_size=60))
def test_strict_spans_are_the_plain_matches(text):
    expected = [(kind, *m.span()) for kind, (pattern, good) in PLAIN.items() for m in re.finditer(pattern, text)
                if good(m[0], re.sub("[^0-9]", "", m[0]))]
    assert strict_spans(text) == sorted(expected, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and luhn("0")


def test_long_runs_stay_fast():
    for text in ("9" * 400_000, "a" * 400_000 + "@", "1 " * 200_000 + "x", "1." * 200_000, "+(" * 200_000, "@" * 400_000):
        strict_spans(text)


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_boosted_trees(x[:1500], y[:1500])
    assert ((model.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def card_numbers(rng):
    def card(valid):
        while True:
            digits = "4" + "".join(rng.choice("0123456789") for _ in range(15))
            if luhn(digits) == valid:
                return digits
    return card


def test_loose_styles_are_added_and_order_numbers_left_alone(spark):
    rng = random.Random(2)
    card = card_numbers(rng)
    word = lambda: "".join(rng.choice("aeiourtn") for _ in range(5))
    texts = []
    for _ in range(900):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
        kinds = [f"{word()}.{rng.randrange(99)}@mail.example.com", f"10.{rng.randrange(255)}.3.{rng.randrange(255)}", card(True), phone, card(False), word()]
        texts.append(f"{word()} {word()} {rng.choice(kinds)} {word()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_span_model(docs)
    probe = spark.createDataFrame([
        (1, "oura (642) 555-0137 tetra"), (2, f"torn {card(False)} rain"), (3, "from ann.4 (at) mail (dot) example (dot) com or"),
        (4, None), (5, ""), (None, "tone b@c.de ü"), (5, "é +1 (642) 555-0137 b@c.de")], "doc_id long, text string").selectExpr("*", "'x' spans", "1 id")
    rows = [(r.doc_id, [s.kind for s in r.strict], [tuple(s) for s in r.spans], r.redacted) for r in find_personal_data(probe, model).collect()]
    assert sorted(rows, key=repr) == sorted([
        (1, [], [("phone", 5, 19)], "oura [PHONE] tetra"), (2, [], [], probe.where("doc_id = 2").first().text),
        (3, [], [("email", 5, 44)], "from [EMAIL] or"), (4, [], [], ""), (5, [], [], ""),
        (None, ["email"], [("email", 5, 11)], "tone [EMAIL] ü"), (5, ["phone", "email"], [("phone", 2, 19), ("email", 20, 26)], "é [PHONE] [EMAIL]")], key=repr)


def test_numbers_beside_others_are_found(spark):
    rng = random.Random(3)
    card = card_numbers(rng)
    word = lambda: "".join(rng.choice("aeiourtn") for _ in range(5))
    texts = []
    for _ in range(900):
        kinds = [card(True), f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}", card(False), word()]
        texts.append(f"{word()} {word()} {rng.choice(kinds)} {word()}")
    model = fit_span_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for text, expected in (("oura +1 (826) 555-4081 190.137.223.204 tetra", "oura [PHONE] [IP] tetra"),
                           ("torn 2024-05-01 4111 1111 1111 1111 rain", "torn 2024-05-01 [CARD] rain")):
        strict = strict_spans(text)
        assert redacted(text, strict + model.added(text, strict)) == expected


def test_every_text_is_learned_from(spark):
    rng = random.Random(4)
    texts = [f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04} or {rng.randrange(10**8)}" for _ in range(300)]
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    model = fit_span_model(docs)
    assert redacted("call (642) 555-0137", model.added("call (642) 555-0137", [])) == "call [PHONE]"
    assert labelled_examples(docs).selectExpr("sum(n)").first()[0] == sum(len(list(examples(text))) for text in texts)


def test_a_table_gives_the_trees_of_its_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (3000, 2)).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 2)).astype(int)
    table = spark.createDataFrame([(row, label, 1) for row, label in zip(x.tolist(), y.tolist())], "x array<double>, y int, n long")
    expected = fit_boosted_trees(x, y.astype(float), trees=2).probability(x)
    for few_rows in (0, 1000):
        assert np.array_equal(fit_boosted_trees_to_table(table, trees=2, few_rows=few_rows).probability(x), expected)


def test_proposals_grow_with_the_text_only():
    few, many = (sum(1 for _ in loose_spans("1 22 " * n)) for n in (1_000, 10_000))
    assert 0 < many < 11 * few


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, fit_span_model(docs)).count() == 0


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    rows = documents_personal_data(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        spans = strict_spans(docs[r.doc_id])
        listed = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert set(listed) <= set(r.spans.split(",") if r.spans else [])
