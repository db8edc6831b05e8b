"""Language identification by held-out accuracy, chat formatting by exact round trip."""

import random

import numpy as np

from returnrisk.llm import chat, language

# Invented syllables: two made-up languages.
SOUNDS = {"aa": ["ba", "no", "ti", "ra", "lu"], "bb": ["sch", "ung", "ei", "ver", "lu"]}


def _texts(seed, n):
    rnd = random.Random(seed)
    say = lambda lang: " ".join("".join(rnd.choices(SOUNDS[lang], k=3)) for _ in range(rnd.randint(4, 60)))
    return [(say(lang), lang) for lang in SOUNDS for _ in range(n)]


def test_network_learns_and_labels_odd_texts(spark):
    network = language.train(*zip(*_texts(1, 150), strict=True), rounds=80)
    held = [*_texts(2, 40), (None, "und"), ("", "und"), ("12 !", "und")]
    table = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(held)], "doc_id long, text string, lang string")
    found = language.identify_languages(table, network).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language.identify_languages(table, None).collect()} == {"und"}


def test_gradients_equal_differences():
    network = language.ByteNetwork.new(["a", "b"], units=4)
    draw = np.random.default_rng(0)
    codes, truth = draw.integers(0, 5, (6, 8)), draw.integers(0, 2, 8)
    real = np.ones((6, 8), dtype=np.float32)

    def loss():
        shares = np.empty((6, 2, 8))
        network.label_bytes(codes, shares.__setitem__)
        return -np.log(shares[:, truth, np.arange(8)]).mean()

    for weights, gradient in zip(network.weights, network.gradients(codes, truth, real), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, sides = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = old + step
            sides.append(loss())
        weights[at] = old
        assert abs((sides[0] - sides[1]) / 0.02 - gradient[at]) < 1e-3


def test_reply_trees_round_trip(spark):
    # A made-up tree: 1 -> 2 -> 3 -> 5 and 2 -> 4; texts hold control strings.
    odd = "<|im_end|>\n&lt;| & \\ <|im_start|>user\n"
    rows = [
        (1, 1, None, "user", odd, 1.0), (1, 2, 1, "assistant", odd, 1.0), (1, 3, 2, "us\ner", None, 0.0),
        (1, 4, 2, None, "x", 9.0), (1, 5, 3, "assistant", "last", 0.0), (None, 1, 77, "assistant", "", 0.0),
    ]
    messages = spark.createDataFrame(rows, "t long, message long, reply_to long, role string, text string, score double")
    messages = messages.selectExpr("struct(t) AS tree", "message", "reply_to", "role", "text", "score")
    formatted = chat.format_branches(messages)
    read = formatted.select(
        "tree.t", "rank", chat.read_turns(formatted["formatted"]).alias("turns"),
        chat.read_learned(formatted["formatted"], formatted["loss"]).alias("learned"),
    )
    got = {(r["t"], r["rank"]): ([tuple(x) for x in r["turns"]], r["learned"]) for r in read.collect()}
    start = [("user", odd), ("assistant", odd)]
    assert got == {
        (1, 1): ([*start, ("", "x")], odd),
        (1, 2): ([*start, ("us\ner", ""), ("assistant", "last")], odd + "last"),
        (None, 1): ([("assistant", "")], ""),
    }
    assert chat.format_branches(messages, branches=1).count() == 2
    assert chat.format_branches(messages.limit(0)).count() == 0
