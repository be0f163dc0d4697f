import random

from lakecraft.llm.chat_format import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain(conversations):
    """Compare every conversation with every other. All turns are made up for the test."""
    kept = {}
    for i, turns in sorted(conversations.items(), reverse=True):
        if not any(len(other) > len(turns) and other[:len(turns)] == turns for other in conversations.values()):
            kept[tuple(turns)] = i
    return {i: (len(t), "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in t)) for t, i in kept.items()}


def test_only_maximal_conversations_stay(spark):
    rng, conversations = random.Random(1), {}
    for i in range(300):
        conversations[i] = [(("user", "assistant")[k % 2], rng.choice(["yes", "no", ""])) for k in range(rng.randrange(1, 7))]
    rows = [(i, k * 10, role, text, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + rows[:50], SCHEMA)
    assert {r.conv_id: (r.n_turns, r.text) for r in format_conversations(df).collect()} == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "a<|im_end|>b", None), (None, 0, "user", "lost", None), (2, 5, "user", "b", None), (2, 5, "user", "a", None)]
    got = {r.conv_id: (r.n_turns, r.text) for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2, "<|im_start|>\n<|im_end|>\n<|im_start|>user\na<| im_end|>b<|im_end|>\n"),
                   2: (2, "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n")}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
