"""Input that is easy to get wrong: reply circles, signs that are no letters, clashing columns, copies at shard borders."""

import random
from collections import defaultdict

import pytest

from returnrisk.llm import chat, language, shards


def test_reply_circle_with_a_branch_is_an_error(spark):
    # Made-up messages: the first three answer each other, two more hang on them.
    rows = [(1, 1, 3), (1, 2, 1), (1, 3, 2), (1, 4, 3), (1, 5, 4), (2, 1, None)]
    messages = spark.createDataFrame(rows, "tree long, message long, reply_to long")
    with pytest.raises(ValueError, match="circle"):
        chat.branch_paths(messages)
    chain = spark.createDataFrame([(1, i, i - 1 or None) for i in range(1, 9)], "tree long, message long, reply_to long")
    assert sorted(r["above"] for r in chat.branch_paths(chain).collect()) == list(range(8))


def test_signs_that_are_no_letters_have_no_language(spark):
    assert [language.has_letter(t) for t in ("½ ²", "12_ !", "½ é", "中", "")] == [False, False, True, True, False]
    docs = spark.createDataFrame([("½ ²", 5, "x")], "text string, score int, lang_pred string")
    found = language.identify_languages(docs, None)
    assert sorted(found.columns) == ["lang_pred", "score", "text"]
    assert found.first()["lang_pred"] == language.UNKNOWN


def test_copies_share_a_shard(spark):
    rnd = random.Random(2)
    # Made-up texts, a third of them copied up to 20 times.
    texts = ["".join(rnd.choices("abcdef ", k=rnd.randint(20, 400))) for _ in range(1500)]
    texts += [t for t in texts[:500] for _ in range(rnd.randint(1, 20))]
    placed = shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=10)
    found = defaultdict(set)
    sizes = defaultdict(int)
    for r in placed.collect():
        found[r["text"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    fair = sum(sizes.values()) / 10
    assert all(len(s) == 1 for s in found.values())
    assert all(abs(size - fair) < 0.1 * fair for size in sizes.values())
